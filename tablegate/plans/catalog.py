"""Catalogue of insurance-claims entities: schemas, rule suites and routing.

Deliveries follow a Data Vault layout: hubs hold business keys, links pair a
claim with another key, and satellites hold timestamped versions of
attributes. Each delivered table name is routed to a canonical entity, which
fixes both the schema it must conform to and the rule suite that checks it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.operators import rules as R

S, TS, D, DBL, INT = T.StringType(), T.TimestampType(), T.DateType(), T.DoubleType(), T.IntegerType()

BASE = (("cim_src_sys_id", S), ("cim_oe_id", S), ("cim_invalid_ts", TS))
HUB = (("bk", S),) + BASE
SAT = HUB + (("biz_eff_from_ts", TS), ("cim_last_modification_ts", TS), ("cim_load_from_ts", TS))


def _link(other_key: str) -> tuple:
    return (("bk_claim", S), (other_key, S)) + BASE


CLAIM_PART_ATTRIBUTES = (
    ("claim_part_identifier", S),
    ("total_loss_flag", S),
    ("lc_settlement_type_cd", S),
    ("lc_loss_type_cd", S),
    ("lc_business_area_cd", S),
    ("lc_line_of_business_cd", S),
    ("lc_product_line_cd", S),
    ("lc_customer_segment_cd", S),
    ("lc_damage_specification_cd", S),
    ("lc_claim_assessment_method_cd", S),
    ("lc_currency_cd", S),
    ("settlement_amount", DBL),
    ("indemnity_amount", DBL),
    ("paid_alae_amount", DBL),
    ("recovery_amount", DBL),
    ("salvage_amount", DBL),
)

# Entity columns by canonical name.
ENTITY_COLUMNS: dict[str, tuple[tuple[str, T.DataType], ...]] = {
    "claims_hub": HUB,
    "clm_part_hub": HUB,
    "loss_event_hub": HUB,
    "policy_hub": HUB,
    "telephony_hub": HUB,
    "fte_hub": HUB,
    "survey_hub": HUB,
    "clm_part_lnk": _link("bk_claim_part"),
    "loss_event_lnk": _link("bk_loss_event"),
    "policy_lnk": _link("bk_policy"),
    "telephony_lnk": _link("bk_telephony"),
    "survey_lnk": _link("bk_survey"),
    "claims_sat": SAT
    + (
        ("claim_identifier", S),
        ("claim_open_date", D),
        ("claim_reopen_date", D),
        ("claim_close_date", D),
        ("date_of_final_settlement", D),
        ("loss_date", D),
        ("lc_claim_status_cd", S),
        ("lc_claim_process_method_cd", S),
        ("lc_currency_cd", S),
        ("notification_date", D),
        ("proven_claim_fraud", S),
        ("fraud_savings_amount", DBL),
    ),
    "clm_part_sat": SAT + CLAIM_PART_ATTRIBUTES,
    "loss_event_sat": SAT
    + (
        ("loss_event_identifier", S),
        ("catastrophe_flag", S),
        ("lc_loss_event_status_cd", S),
        ("loss_event_date_from", D),
        ("loss_event_date_to", D),
        ("loss_event_name", S),
        ("lc_loss_event_cause_cd", S),
    ),
    "policy_sat": SAT + (("policy_identifier", S), ("lc_sales_channel_cd", S)),
    "telephony_sat": SAT
    + (
        ("call_identifier", S),
        ("call_date", D),
        ("call_incoming_calls", S),
        ("call_answered_flag", S),
        ("call_ring_duration", S),
        ("call_purpose", S),
        ("service_number", S),
    ),
    "fte_sat": SAT
    + (
        ("claims_internal_fte_count", INT),
        ("claims_external_fte_count", INT),
        ("claims_voluntarily_leavers_count", INT),
    ),
    "survey_sat": SAT
    + (
        ("survey_identifier", S),
        ("survey_purpose", S),
        ("date_of_survey", D),
        ("date_of_submission", D),
        ("five_star_rating", S),
    ),
}

# France delivers claim-part versions with three claim dates more.
FRANCE_CLAIM_PART_COLUMNS = SAT + CLAIM_PART_ATTRIBUTES + (
    ("claim_open_date", D),
    ("claim_reopen_date", D),
    ("claim_close_date", D),
)


def entity_schema(canonical: str, oe: str | None = None) -> T.StructType:
    cols = ENTITY_COLUMNS[canonical]
    if canonical == "clm_part_sat" and oe is not None and oe.strip().lower() == "fr":
        cols = FRANCE_CLAIM_PART_COLUMNS
    return T.StructType([T.StructField(n, t) for n, t in cols])


# --- rule suites -----------------------------------------------------------

AUDIT = (
    R.timestamp("cim_load_from_ts", required=True),
    R.timestamp("cim_invalid_ts"),
    R.string("cim_oe_id", 4, required=True),
    R.string("cim_src_sys_id", 4, required=True),
)


def _head(key: str = "bk") -> tuple[R.Rule, ...]:
    return (
        R.string(key, 255, required=True),
        R.timestamp("cim_load_from_ts", required=True),
        R.timestamp("cim_last_modification_ts"),
        R.timestamp("cim_invalid_ts"),
        R.string("cim_oe_id", 4, required=True),
        R.string("cim_src_sys_id", 4, required=True),
    )


def _link_suite(other_key: str) -> tuple[R.Rule, ...]:
    return (
        R.string("bk_claim", 255, required=True),
        R.string(other_key, 255, required=True),
    ) + AUDIT


HUB_SUITE = (R.string("bk", 255, required=True),) + AUDIT

SUITES: dict[str, tuple[R.Rule, ...]] = {
    "hub": HUB_SUITE,
    "claim_part_link": _link_suite("bk_claim_part"),
    "loss_event_link": _link_suite("bk_loss_event"),
    "policy_link": _link_suite("bk_policy"),
    "telephony_link": _link_suite("bk_telephony"),
    "survey_link": _link_suite("bk_survey"),
    "fte_sat": _head() + (R.date_range("biz_eff_from_ts", required=True),),
    "policy_sat": _head()
    + (
        R.date_range("biz_eff_from_ts", required=True),
        R.string("policy_identifier", 50, required=True),
        R.codes("lc_sales_channel_cd", "sales_channel"),
    ),
    "loss_event_sat": _head()
    + (
        R.date_range("biz_eff_from_ts", required=True),
        R.string("loss_event_identifier", 50, required=True),
        R.string("catastrophe_flag", 50),
        R.string("lc_loss_event_status_cd", 50, required=True),
        R.string("loss_event_name", 50),
    ),
    "survey_sat": _head()
    + (
        R.date_range("biz_eff_from_ts", required=True),
        R.string("survey_identifier", 100, required=True),
        R.string("survey_purpose", 50),
        R.timestamp("date_of_survey", required=True),
        R.timestamp("date_of_submission", required=True),
    ),
    "telephony_sat": _head()
    + (
        R.date_range("biz_eff_from_ts", required=True),
        R.string("call_identifier", 40, required=True),
        R.timestamp("call_date", required=True),
        R.string("call_incoming_calls", 1, required=True),
        R.string("call_answered_flag", 1, required=True),
        R.string("call_ring_duration", 8),
        R.string("call_purpose", 250, required=True),
        R.string("service_number", 16),
    ),
    "claim_sat": _head()
    + (
        R.timestamp("biz_eff_from_ts", required=True),
        R.string("claim_identifier", 40, required=True),
        R.timestamp("claim_open_date", required=True),
        R.timestamp("claim_close_date"),
        R.timestamp("claim_reopen_date"),
        R.timestamp("date_of_final_settlement"),
        R.timestamp("loss_date"),
        R.codes("lc_claim_status_cd", "claim_status", required=True),
        R.string("lc_currency_cd", 3, required=True),
        R.timestamp("notification_date", required=True),
        R.string("proven_claim_fraud", 1),
        R.decimal("fraud_savings_amount"),
    ),
    "claim_part_sat": _head()
    + (
        R.date_range("biz_eff_from_ts", required=True),
        R.string("claim_part_identifier", 40, required=True),
        R.string("total_loss_flag", 3),
        R.string("lc_currency_cd", 3, required=True),
        R.decimal("settlement_amount"),
        R.decimal("indemnity_amount"),
        R.decimal("paid_alae_amount"),
        R.decimal("recovery_amount"),
        R.decimal("salvage_amount"),
        R.string("lc_damage_specification_cd", 255, required=True),
        R.string("lc_claim_assessment_method_cd", 255),
        R.codes("lc_settlement_type_cd", "settlement_type"),
        R.codes("lc_product_line_cd", "product_line", required=True),
        R.codes("lc_line_of_business_cd", "line_of_business", required=True),
        R.codes("lc_customer_segment_cd", "customer_segment", required=True),
        R.codes("lc_business_area_cd", "business_area", required=True),
        R.codes("lc_loss_type_cd", "loss_type", required=True),
    ),
}


@dataclass(frozen=True)
class Entity:
    canonical: str
    suite: str
    identifier: str

    @property
    def rules(self) -> tuple[R.Rule, ...]:
        return SUITES[self.suite]


ENTITIES: dict[str, Entity] = {
    name: Entity(name, "hub", "bk")
    for name in (
        "claims_hub",
        "clm_part_hub",
        "loss_event_hub",
        "policy_hub",
        "telephony_hub",
        "fte_hub",
        "survey_hub",
    )
}
ENTITIES.update(
    {
        "clm_part_lnk": Entity("clm_part_lnk", "claim_part_link", "bk_claim"),
        "loss_event_lnk": Entity("loss_event_lnk", "loss_event_link", "bk_claim"),
        "policy_lnk": Entity("policy_lnk", "policy_link", "bk_claim"),
        "telephony_lnk": Entity("telephony_lnk", "telephony_link", "bk_claim"),
        "survey_lnk": Entity("survey_lnk", "survey_link", "bk_claim"),
        "claims_sat": Entity("claims_sat", "claim_sat", "bk"),
        "clm_part_sat": Entity("clm_part_sat", "claim_part_sat", "bk"),
        "loss_event_sat": Entity("loss_event_sat", "loss_event_sat", "bk"),
        "policy_sat": Entity("policy_sat", "policy_sat", "bk"),
        "telephony_sat": Entity("telephony_sat", "telephony_sat", "bk"),
        "fte_sat": Entity("fte_sat", "fte_sat", "bk"),
        "survey_sat": Entity("survey_sat", "survey_sat", "bk"),
    }
)

# --- routing -----------------------------------------------------------------

# Accepted table-name patterns per canonical entity, tried in this order, as
# regular expressions; \w* is any run of letters, digits and underscores. The
# whole name must match and case is ignored.
ROUTES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("loss_event_sat", (r"loss_event_sat\w*", r"s_cim_loss_event\w*")),
    ("policy_sat", (r"policy_sat\w*", r"s_cim_policy\w*")),
    ("telephony_sat", (r"telephony_sat\w*", r"s_cim_telephony\w*")),
    ("clm_part_sat", (r"claim_part_sat\w*", r"clm_part_sat\w*", r"s_cim_claim_part\w*")),
    ("claims_sat", (r"claim_sat\w*", r"claims_sat\w*", r"s_cim_claim_\d+", r"s_cim_claim[_at]*")),
    ("clm_part_lnk", (r"l_claim_claim_part\w*", r"clm_part_lnk\w*", r"clm_part_link\w*")),
    ("loss_event_lnk", (r"l_claim_loss_event\w*", r"loss_event_lnk\w*", r"loss_event_link\w*")),
    ("policy_lnk", (r"l_claim_policy\w*", r"l_policy\w*", r"policy_lnk\w*", r"policy_link\w*")),
    ("telephony_lnk", (r"l_claim_telephony\w*", r"l_telephony\w*", r"telephony_lnk\w*", r"telephony_link\w*")),
    ("survey_lnk", (r"survey_lnk\w*", r"survey_link\w*")),
    ("fte_sat", (r"fte_sat\w*",)),
    ("survey_sat", (r"survey_sat\w*",)),
    ("clm_part_hub", (r"h_claim_part\w*", r"claim_part_hub\w*", r"clm_part_hub\w*")),
    ("claims_hub", (r"h_claim\w*", r"claims_hub\w*", r"claim_hub\w*")),
    ("loss_event_hub", (r"h_loss_event\w*", r"loss_event_hub\w*")),
    ("policy_hub", (r"h_policy\w*", r"policy_hub\w*")),
    ("telephony_hub", (r"h_telephony\w*", r"telephony_hub\w*")),
    ("fte_hub", (r"h_fte\w*", r"fte_hub\w*")),
    ("survey_hub", (r"survey_hub\w*",)),
)


def _regex(patterns: tuple[str, ...]) -> str:
    return rf"(?i)^(?:{'|'.join(patterns)})\z"


ROUTE_REGEXES = tuple((canonical, _regex(pats)) for canonical, pats in ROUTES)


def route_column(name: Column) -> Column:
    """Canonical entity of a table-name column; NULL when no route accepts it."""
    out = F.lit(None).cast("string")
    for canonical, regex in reversed(ROUTE_REGEXES):
        out = F.when(name.rlike(regex), F.lit(canonical)).otherwise(out)
    return out


def route_name(name: str) -> str | None:
    """The same routing for a single name held by the caller."""
    import re

    for canonical, patterns in ROUTES:
        if re.fullmatch("|".join(patterns), name, flags=re.IGNORECASE | re.ASCII):
            return canonical
    return None


def route_entities(manifest: DataFrame, name_column: str = "table_name") -> DataFrame:
    """Add ``canonical`` to every manifest row (NULL when rejected)."""
    return manifest.withColumn("canonical", route_column(F.col(name_column)))


# --- conformance ---------------------------------------------------------------

_NUMERIC_ORDER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def can_widen(source: T.DataType, target: T.DataType) -> bool:
    """Whether ``source`` values widen to ``target`` without loss."""
    if source == target:
        return True
    if isinstance(target, T.StringType):
        return not isinstance(source, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.DateType, T.TimestampNTZType))
    if isinstance(target, T.DoubleType):
        return isinstance(source, (*_NUMERIC_ORDER, T.DecimalType))
    if isinstance(target, T.IntegerType):
        return isinstance(source, (T.ByteType, T.ShortType))
    return False


def missing_columns(schema: T.StructType, target: T.StructType) -> list[str]:
    """Entity columns absent from ``schema`` or not widenable, sorted."""
    have = {f.name: f.dataType for f in schema.fields}
    out = [f.name for f in target.fields if f.name not in have or not can_widen(have[f.name], f.dataType)]
    return sorted(out)


class NonConformingTable(ValueError):
    """A table lacks columns of its entity schema."""


def conform(df: DataFrame, canonical: str, oe: str | None = None) -> DataFrame:
    """Assert the entity schema; keeps every column, extra ones included."""
    missing = missing_columns(df.schema, entity_schema(canonical, oe))
    if missing:
        raise NonConformingTable(f"{canonical}: missing or unfit columns {missing}")
    return df
