"""Single-pass validation of a table against a rule suite.

The violations of every rule come out of one scan of the input, which is not
shuffled: the plan explodes an array holding one struct per broken rule (NULL
for a rule the row keeps) and drops the NULLs, all inside one
whole-stage-codegen span. A row failing k rules yields k violation rows;
repeated input rows repeat.

Rules are analysed against the schema first. A rule whose column is missing
or of an unfit type would fail the whole plan, so it is diverted: it yields one
``wrong column type`` row per table instead, and its table accepts no row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.parsing import ident, sql_string
from tablegate.operators.codes import CodeContext
from tablegate.operators.rules import ReferenceCodeRule, Rule, UnusableRule

VIOLATION_COLUMNS = (
    "identifier",
    "field_name",
    "field_value",
    "error_type",
    "error_text",
    "error_criticality",
)
VIOLATION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in VIOLATION_COLUMNS])
WRONG_COLUMN_TYPE = "wrong column type"


@dataclass(frozen=True)
class CompiledRule:
    """A rule's SQL against one table: failure flag and reported value."""

    rule: Rule
    bad: str
    value: str


@dataclass(frozen=True)
class Plan:
    """Rules split by usability against one table."""

    prepared: DataFrame
    identifier: str
    usable: tuple[CompiledRule, ...]
    unusable: tuple[Rule, ...]
    codes: CodeContext | None = None


def compile_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    identifier: str,
    codes: CodeContext | None = None,
) -> Plan:
    """Analyse every rule against ``df``; nothing runs on executors."""
    prepared = codes.looked_up(df, rules) if codes is not None else df
    schema = prepared.schema
    if identifier not in schema.fieldNames():
        return Plan(prepared, "CAST(NULL AS STRING)", (), tuple(rules))
    ident_sql = f"CAST({ident(identifier)} AS STRING)"
    candidates, unusable = [], []
    for rule in rules:
        try:
            candidates.append(CompiledRule(rule, rule.bad_sql(schema, codes), rule.value_sql(schema)))
        except UnusableRule:
            unusable.append(rule)
    if _resolves(prepared, candidates):
        usable = candidates
    else:
        usable = []
        for c in candidates:
            if _resolves(prepared, [c]):
                usable.append(c)
            else:
                unusable.append(c.rule)
    order = {id(r): i for i, r in enumerate(rules)}
    unusable.sort(key=lambda r: order[id(r)])
    return Plan(prepared, ident_sql, tuple(usable), tuple(unusable), codes)


def _resolves(df: DataFrame, compiled: Sequence[CompiledRule]) -> bool:
    """Whether the rules' expressions analyse on ``df`` (no job runs)."""
    if not compiled:
        return True
    exprs = [f"{e} AS `_{i}`" for i, e in enumerate(x for c in compiled for x in (c.bad, c.value))]
    try:
        df.selectExpr(*exprs).schema
    except AnalysisException:
        return False
    return True


def any_bad_sql(plan: Plan) -> str:
    """True when the row breaks at least one usable rule."""
    if not plan.usable:
        return "false"
    return "(" + " OR ".join(c.bad for c in plan.usable) + ")"


def any_bad(plan: Plan) -> Column:
    return F.expr(any_bad_sql(plan))


def violation_struct_sql(plan: Plan, c: CompiledRule) -> str:
    rule = c.rule
    listed = plan.codes.list_sql(rule.domain) if isinstance(rule, ReferenceCodeRule) else "CAST(NULL AS STRING)"
    return (
        f"CASE WHEN {c.bad} THEN named_struct("
        f"'identifier', {plan.identifier}, "
        f"'field_name', {sql_string(rule.field_name)}, "
        f"'field_value', {c.value}, "
        f"'error_type', {sql_string(rule.error_type)}, "
        f"'error_text', {sql_string(rule.static_text())}, "
        f"'error_criticality', {sql_string(rule.error_criticality)}, '__list', {listed}) END"
    )


def usable_violations(plan: Plan) -> DataFrame:
    """Violations of the usable rules: one scan, no exchange of its rows while code lists fit a broadcast."""
    if not plan.usable:
        spark = plan.prepared.sparkSession
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    structs = ", ".join(violation_struct_sql(plan, c) for c in plan.usable)
    # No row pre-filter on "any rule broken": pushed below the typing
    # projection, its large OR makes the optimizer's constraint inference
    # grow with every typed alias it mentions. Exploding first and dropping
    # the NULL structs keeps one scan, no exchange and one codegen stage.
    found = plan.prepared.selectExpr(f"explode(array({structs})) AS v").where("v IS NOT NULL").select("v.*")
    if any(isinstance(c.rule, ReferenceCodeRule) for c in plan.usable):
        return plan.codes.with_listed_codes(found, "domain", "oe")
    return found.drop("__list")


def unusable_rows(
    spark: SparkSession, rules: Sequence[Rule], codes: CodeContext | None = None
) -> DataFrame:
    """One ``wrong column type`` row per unusable rule."""
    rows = [
        (
            WRONG_COLUMN_TYPE,
            r.field_name,
            WRONG_COLUMN_TYPE,
            r.error_type,
            r.static_text(),
            r.error_criticality,
            getattr(r, "domain", None),
        )
        for r in rules
    ]
    found = spark.createDataFrame(rows, T.StructType([*VIOLATION_SCHEMA, T.StructField("__list", T.StringType())]))
    if codes is not None and any(isinstance(r, ReferenceCodeRule) for r in rules):
        return codes.with_listed_codes(found, "domain")
    return found.drop("__list")


def run_checks(
    df: DataFrame,
    rules: Sequence[Rule],
    identifier: str,
    codes: CodeContext | None = None,
) -> DataFrame:
    """All violations of ``rules`` on ``df``, as the six violation columns."""
    plan = compile_rules(df, rules, identifier, codes)
    out = usable_violations(plan)
    if plan.unusable:
        out = out.unionByName(unusable_rows(df.sparkSession, plan.unusable, codes))
    return out


def unusable_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    identifier: str,
    codes: CodeContext | None = None,
) -> DataFrame:
    """Only the ``wrong column type`` rows: rules that cannot run on ``df``."""
    plan = compile_rules(df, rules, identifier, codes)
    return unusable_rows(df.sparkSession, plan.unusable, codes)


def flag_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    identifier: str,
    codes: CodeContext | None = None,
    flag: str = "__passes",
) -> tuple[DataFrame, Plan]:
    """``df`` with a boolean column, true for rows that break no rule.

    When any rule is unusable no row passes. Helper join columns, if any, are
    dropped so the output keeps the input's columns plus ``flag``.
    """
    plan = compile_rules(df, rules, identifier, codes)
    passes = "false" if plan.unusable else f"NOT {any_bad_sql(plan)}"
    out = plan.prepared.selectExpr("*", f"{passes} AS {ident(flag)}")
    return (codes.without_lookups(out) if codes is not None else out), plan
