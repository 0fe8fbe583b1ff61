"""Code lists per operating entity (OE) and the checks against them.

A code-list table has three text columns: ``global_ref_data_name`` (the
domain), ``loc_code`` (an allowed local code) and ``oe_name_short`` (the OE).
OE names are trimmed and upper-cased, and the long forms GER, FRA, ITA, AUT
and ESP count as DE, FR, IT, AT and ES. NULL codes and repeated rows are
ignored; codes keep their exact text.

Code lists are a dimension: each code rule looks its values up by a left join
on (domain, OE, code), which Spark plans by size. All rules share one table of
keys, so it is broadcast once. The text that lists an OE's codes is joined to
failing rows only.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.parsing import ident, sql_string
from tablegate.operators.rules import ReferenceCodeRule, Rule, UnusableRule

# Long OE names in code lists and the short codes they stand for.
LONG_OE_NAMES = {"GER": "DE", "FRA": "FR", "ITA": "IT", "AUT": "AT", "ESP": "ES"}

# The eleven domains that deliveries are checked against.
CHECKED_DOMAINS = (
    "settlement_type",
    "damage_specification",
    "product_line",
    "line_of_business",
    "customer_segment",
    "business_area",
    "loss_type",
    "claim_assessment_method",
    "claim_status",
    "claim_process_method",
    "sales_channel",
)

_SEP = "\u0000"
_HIT = "__code_hit_"


def row_oe(c: Column) -> Column:
    """The OE of a data row: its OE code trimmed and upper-cased."""
    return F.upper(F.trim(c))


def list_oe(c: Column) -> Column:
    """The OE of a code-list row, long names mapped to short codes."""
    u = F.upper(F.trim(c))
    out = u
    for long_name, short in LONG_OE_NAMES.items():
        out = F.when(u == long_name, F.lit(short)).otherwise(out)
    return out


def oe_parameter(oe: str) -> str:
    """Normalise an OE given as a parameter, in any case, short or long."""
    u = oe.strip().upper()
    return LONG_OE_NAMES.get(u, u)


def normalized_codes(ref_codes: DataFrame) -> DataFrame:
    """Distinct (domain, oe, code) rows with NULLs dropped."""
    return (
        ref_codes.select(
            F.col("global_ref_data_name").alias("domain"),
            list_oe(F.col("oe_name_short")).alias("oe"),
            F.col("loc_code").cast("string").alias("code"),
        )
        .where(F.col("domain").isNotNull() & F.col("oe").isNotNull() & F.col("code").isNotNull())
        .distinct()
    )


def load_reference_codes(
    ref_codes: DataFrame, oe: str, domains: tuple[str, ...] = CHECKED_DOMAINS
) -> DataFrame:
    """Distinct (domain, code) pairs of one OE for the checked domains."""
    return (
        normalized_codes(ref_codes)
        .where((F.col("oe") == oe_parameter(oe)) & F.col("domain").isin(list(domains)))
        .select(
            F.col("domain").alias("global_ref_data_name"),
            F.col("code").alias("loc_code"),
        )
    )


def _listed(codes: DataFrame, *keys: str) -> DataFrame:
    """One row per list: its key and its codes sorted ascending, comma-joined."""
    text = F.array_join(F.array_sort(F.collect_set("code")), ",")
    return codes.groupBy(F.concat_ws(_SEP, *keys).alias("__list")).agg(text.alias("__listed"))


@dataclass(frozen=True)
class CodeContext:
    """Code lists bound for validation.

    ``codes`` holds distinct (domain, oe, code) rows; ``oe_column`` names the
    data column with each row's OE.
    """

    codes: DataFrame
    oe_column: str = "cim_oe_id"

    @classmethod
    def from_table(cls, ref_codes: DataFrame, **kw) -> CodeContext:
        return cls(normalized_codes(ref_codes), **kw)

    def list_sql(self, domain: str) -> str:
        """Key of the row's code list: domain and OE, NULL without an OE."""
        return f"concat({sql_string(domain + _SEP)}, upper(trim({ident(self.oe_column)})))"

    def require_oe(self, schema: T.StructType) -> None:
        if self.oe_column not in schema.fieldNames():
            raise UnusableRule(f"column {self.oe_column!r} with the row's OE is missing")

    @staticmethod
    def found_sql(domain: str, column: str) -> str:
        """Whether the value is a code of the row's OE, on rows from :meth:`looked_up`."""
        return f"({ident(f'{_HIT}{domain}_{column}')} IS NOT NULL)"

    def looked_up(self, df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
        """``df`` with one helper column per code rule: the key of the code found, or NULL."""
        keys = self.codes.select(F.concat_ws(_SEP, "domain", "oe", "code").alias("key"))
        wanted = {(r.domain, r.column) for r in rules if isinstance(r, ReferenceCodeRule) and {r.column, self.oe_column} <= set(df.columns)}
        for domain, column in sorted(wanted):
            hit = f"{_HIT}{domain}_{column}"
            value = F.expr(f"concat({self.list_sql(domain)}, {sql_string(_SEP)}, CAST({ident(column)} AS STRING))")
            df = df.join(keys.select(F.col("key").alias(hit)), value == F.col(f"`{hit}`"), "left")
        return df

    @staticmethod
    def without_lookups(df: DataFrame) -> DataFrame:
        return df.drop(*[c for c in df.columns if c.startswith(_HIT)])

    def with_listed_codes(self, violations: DataFrame, *keys: str) -> DataFrame:
        """Append to ``error_text`` the codes of the list that ``__list`` names by ``keys``, and drop that column."""
        listed = violations.join(_listed(self.codes, *keys), "__list", "left")
        text = F.concat("error_text", F.coalesce("__listed", F.lit("")))
        return listed.withColumn("error_text", text).select(*[c for c in violations.columns if c != "__list"])
