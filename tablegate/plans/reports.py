"""Ready-made jobs over a folder of delivered tables.

Each function takes a ``SparkSession`` and the folder holding the delivered
tables as ``<name>.parquet``, and returns a DataFrame. They read the whole
tables and leave the physical plan to Spark. Jobs that must write (sinks,
gates, streams) write under a fresh run folder inside the session's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.operators import claims, development, fraud, graph, integrity, profiling, repair, submissions
from tablegate.operators import rules as R
from tablegate.operators.codes import CodeContext, load_reference_codes, normalized_codes
from tablegate.operators.normalize import (
    normalize,
    normalize_amounts,
    normalize_counts,
    normalize_dates,
    normalize_names,
    normalize_timestamps,
)
from tablegate.operators.validate import run_checks, unusable_rules
from tablegate.operators.versions import CurrentStateTable, change_log, latest_versions, validity_intervals
from tablegate.plans import catalog, delivery, quality
from tablegate.plans.workspace import run_folder
from tablegate.sources import files, ledger

# The entity tables of a delivery, by delivered name.
ENTITY_TABLES = (
    "claims_hub",
    "claims_sat",
    "clm_part_sat",
    "clm_part_lnk",
    "policy_sat",
    "policy_lnk",
    "loss_event_sat",
    "telephony_sat",
    "survey_sat",
    "fte_sat",
)
SATELLITES = ("claims_sat", "clm_part_sat", "policy_sat", "loss_event_sat", "telephony_sat", "survey_sat", "fte_sat")
LINKS = ("clm_part_lnk", "policy_lnk")

# Coded claim-part columns and their code-list domains.
CLAIM_PART_CODED = {
    "lc_settlement_type_cd": "settlement_type",
    "lc_loss_type_cd": "loss_type",
    "lc_business_area_cd": "business_area",
    "lc_line_of_business_cd": "line_of_business",
    "lc_product_line_cd": "product_line",
    "lc_customer_segment_cd": "customer_segment",
}

# Claim columns whose changes are logged.
LOGGED_CLAIM_COLUMNS = (
    "claim_identifier",
    "claim_open_date",
    "claim_reopen_date",
    "claim_close_date",
    "date_of_final_settlement",
    "loss_date",
    "lc_claim_status_cd",
    "lc_claim_process_method_cd",
    "lc_currency_cd",
    "notification_date",
    "proven_claim_fraud",
    "fraud_savings_amount",
)

DELIVERY_OE = "de"
RUN_DATE = "2025-01-15"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def typed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return normalize(raw(spark, tables_dir, name))


def code_context(spark: SparkSession, tables_dir: str) -> CodeContext:
    return CodeContext.from_table(raw(spark, tables_dir, "ref_codes"))


def raw_delivery(spark, tables_dir, names=ENTITY_TABLES) -> dict[str, DataFrame]:
    return {n: raw(spark, tables_dir, n) for n in names}


def typed_delivery(spark, tables_dir, names=ENTITY_TABLES) -> dict[str, DataFrame]:
    return {n: typed(spark, tables_dir, n) for n in names}


def key_of(name: str) -> str:
    return "bk_claim" if name in LINKS else "bk"


# --- typing -------------------------------------------------------------------------


def typed_claim_parts(spark, tables_dir):
    """The claim-part satellite typed by naming convention."""
    return typed(spark, tables_dir, "clm_part_sat")


def claim_timestamps(spark, tables_dir):
    df = normalize_timestamps(raw(spark, tables_dir, "claims_sat"))
    return df.select("bk", "cim_invalid_ts", "biz_eff_from_ts", "cim_last_modification_ts", "cim_load_from_ts")


def claim_dates(spark, tables_dir):
    df = normalize_dates(raw(spark, tables_dir, "claims_sat"))
    return df.select(
        "bk", "claim_open_date", "claim_reopen_date", "claim_close_date",
        "date_of_final_settlement", "loss_date", "notification_date",
    )


def claim_part_amounts(spark, tables_dir):
    df = normalize_amounts(raw(spark, tables_dir, "clm_part_sat"))
    return df.select(
        "bk", "settlement_amount", "indemnity_amount", "paid_alae_amount",
        "recovery_amount", "salvage_amount", "reserves",
    )


def fte_counts(spark, tables_dir):
    df = normalize_counts(raw(spark, tables_dir, "fte_sat"))
    return df.select("bk", "claims_internal_fte_count", "claims_external_fte_count", "claims_voluntarily_leavers_count")


def survey_with_renamed_rating(spark, tables_dir):
    return normalize_names(raw(spark, tables_dir, "survey_sat"))


def delivery_conformance(spark, tables_dir):
    return quality.conformance(typed_delivery(spark, tables_dir))


# --- single checks --------------------------------------------------------------------


def telephony_length_violations(spark, tables_dir):
    """Text length rules on call-centre rows."""
    rules = (
        R.string("call_purpose", 250, required=True),
        R.string("service_number", 16),
        R.string("call_ring_duration", 8),
    )
    return run_checks(typed(spark, tables_dir, "telephony_sat"), rules, "bk")


def claim_raw_timestamp_violations(spark, tables_dir):
    """Timestamp-mask rules on claim versions as delivered (untyped text)."""
    rules = (
        R.timestamp("cim_load_from_ts", required=True),
        R.timestamp("biz_eff_from_ts", required=True),
        R.timestamp("cim_last_modification_ts"),
    )
    return run_checks(raw(spark, tables_dir, "claims_sat"), rules, "bk")


def claim_part_amount_violations(spark, tables_dir):
    """decimal(18,2) rules on the five claim-part amounts."""
    rules = tuple(
        R.decimal(c)
        for c in ("settlement_amount", "indemnity_amount", "paid_alae_amount", "recovery_amount", "salvage_amount")
    )
    return run_checks(typed(spark, tables_dir, "clm_part_sat"), rules, "bk")


def claim_status_violations(spark, tables_dir):
    """Claim status against a literal list, in the caller's order."""
    rules = (R.allowed("lc_claim_status_cd", ("OPE", "CLO", "REO"), required=True),)
    return run_checks(typed(spark, tables_dir, "claims_sat"), rules, "bk")


def policy_effective_range_violations(spark, tables_dir):
    """The default business-time range on policy versions."""
    rules = (R.date_range("biz_eff_from_ts", required=True),)
    return run_checks(typed(spark, tables_dir, "policy_sat"), rules, "bk")


def claim_close_before_open_violations(spark, tables_dir):
    """A caller's condition: a claim closed before it opened."""
    rule = R.predicate(
        "claim_close_date",
        "claim_close_date < claim_open_date",
        error_type=R.BUSINESS,
        message="The claim_close_date column should not be before claim_open_date",
    )
    return run_checks(typed(spark, tables_dir, "claims_sat"), (rule,), "bk")


def claim_part_loss_type_violations(spark, tables_dir):
    """Loss types against the code list of each row's OE."""
    rules = (R.codes("lc_loss_type_cd", "loss_type", required=True),)
    return run_checks(typed(spark, tables_dir, "clm_part_sat"), rules, "bk", code_context(spark, tables_dir))


def survey_rules_unusable_on_claims_hub(spark, tables_dir):
    """Survey rules that cannot run on the claim hub, one row each."""
    entity = catalog.ENTITIES["survey_sat"]
    return unusable_rules(typed(spark, tables_dir, "claims_hub"), entity.rules, entity.identifier)


# --- suites ---------------------------------------------------------------------------


def entity_violations(df: DataFrame, canonical: str, codes: CodeContext | None) -> DataFrame:
    entity = catalog.ENTITIES[canonical]
    return run_checks(df, entity.rules, entity.identifier, codes)


def _suite(spark, tables_dir, name, canonical=None, codes=False):
    ctx = code_context(spark, tables_dir) if codes else None
    return entity_violations(typed(spark, tables_dir, name), canonical or name, ctx)


def claims_hub_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "claims_hub")


def claim_part_link_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "clm_part_lnk")


def policy_link_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "policy_lnk")


def fte_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "fte_sat")


def policy_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "policy_sat", codes=True)


def loss_event_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "loss_event_sat")


def survey_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "survey_sat")


def telephony_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "telephony_sat")


def claim_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "claims_sat", codes=True)


def claim_part_violations(spark, tables_dir):
    return _suite(spark, tables_dir, "clm_part_sat", codes=True)


# --- delivery-wide quality ------------------------------------------------------------


def delivery_violations(spark, tables_dir):
    return quality.delivery_violations(typed_delivery(spark, tables_dir), code_context(spark, tables_dir))


def delivery_verdicts(spark, tables_dir):
    return quality.verdicts(typed_delivery(spark, tables_dir), code_context(spark, tables_dir))


def delivery_distinct_failures(spark, tables_dir):
    return quality.distinct_failures(delivery_violations(spark, tables_dir))


def rule_failure_rates(spark, tables_dir):
    """Per table and rule: rows checked, rows breaking the rule and the share."""
    return quality.rule_failure_rates(typed_delivery(spark, tables_dir), code_context(spark, tables_dir))


def pass_rates_by_oe(spark, tables_dir):
    return quality.scorecard_by_oe(typed_delivery(spark, tables_dir), code_context(spark, tables_dir))


def failing_rows_by_load_month(spark, tables_dir):
    return quality.trend_by_load_month(typed_delivery(spark, tables_dir), code_context(spark, tables_dir))


def delivery_submissions(spark, tables_dir, oe=DELIVERY_OE, run_date=RUN_DATE):
    return delivery.submission_info(raw_delivery(spark, tables_dir), oe, run_date)


def dashboard_error_rollup(spark, tables_dir, oe=DELIVERY_OE, run_date=RUN_DATE):
    subs = delivery.submission_info(raw_delivery(spark, tables_dir), oe, run_date)
    return quality.error_rollup(delivery_violations(spark, tables_dir), subs)


def error_log_append(spark, tables_dir, oe=DELIVERY_OE, run_date=RUN_DATE):
    """Append every violation with its table's submission key to a new error log."""
    subs = delivery.submission_info(raw_delivery(spark, tables_dir), oe, run_date).select("source", "hk")
    tagged = delivery_violations(spark, tables_dir).join(
        F.broadcast(subs.withColumnRenamed("source", "table_name")), "table_name"
    )
    path = run_folder(spark, "error_log") + "error_log"
    ledger.append_error_log(tagged, F.col("hk"), path)
    return spark.read.parquet(path)


# --- manifests and code lists ---------------------------------------------------------


def manifest_routes(spark, tables_dir):
    m = raw(spark, tables_dir, "delivery_files")
    return catalog.route_entities(m).select("file_id", "table_name", "canonical")


def manifest_oes(spark, tables_dir):
    m = raw(spark, tables_dir, "delivery_files")
    return delivery.resolve_oe(m).select("file_id", "oe", "organization_id")


def manifest_acceptance(spark, tables_dir):
    return delivery.validate_manifest(raw(spark, tables_dir, "delivery_files"))


def reference_codes_of_oe(spark, tables_dir, oe=DELIVERY_OE):
    return load_reference_codes(raw(spark, tables_dir, "ref_codes"), oe)


# --- profiles ---------------------------------------------------------------------------


def null_profile(spark, tables_dir):
    return profiling.column_null_profile(raw_delivery(spark, tables_dir))


def duplicate_rows(spark, tables_dir):
    return profiling.exact_duplicates(raw_delivery(spark, tables_dir))


def busiest_keys(spark, tables_dir):
    return profiling.top_keys({n: (raw(spark, tables_dir, n), key_of(n)) for n in ENTITY_TABLES})


def distinct_key_estimates(spark, tables_dir):
    return profiling.approx_distinct_keys({n: (raw(spark, tables_dir, n), key_of(n)) for n in ENTITY_TABLES})


def settlement_quantiles(spark, tables_dir):
    return profiling.amount_quantiles(typed(spark, tables_dir, "clm_part_sat"))


def claim_part_code_profile(spark, tables_dir):
    codes = normalized_codes(raw(spark, tables_dir, "ref_codes"))
    prof = profiling.code_value_profile(raw(spark, tables_dir, "clm_part_sat"), CLAIM_PART_CODED, codes)
    return prof.drop("domain")


def claim_part_code_suggestions(spark, tables_dir):
    codes = normalized_codes(raw(spark, tables_dir, "ref_codes"))
    prof = profiling.code_value_profile(raw(spark, tables_dir, "clm_part_sat"), CLAIM_PART_CODED, codes)
    return profiling.code_fix_suggestions(prof, codes)


# --- referential integrity ------------------------------------------------------------------


def claims_missing_hub(spark, tables_dir):
    return integrity.claims_without_hub(raw(spark, tables_dir, "claims_sat"), raw(spark, tables_dir, "claims_hub"))


def claim_parts_missing_link(spark, tables_dir):
    return integrity.claim_parts_without_link(
        raw(spark, tables_dir, "clm_part_sat"), raw(spark, tables_dir, "clm_part_lnk")
    )


def claim_part_links_missing_claim(spark, tables_dir):
    return integrity.orphan_claim_part_links(raw(spark, tables_dir, "clm_part_lnk"), raw(spark, tables_dir, "claims_hub"))


def policy_links_missing_policy(spark, tables_dir):
    return integrity.orphan_policy_links(raw(spark, tables_dir, "policy_lnk"), raw(spark, tables_dir, "policy_sat"))


def link_key_coverage(spark, tables_dir):
    """Per link table: rows, rows whose every key exists in its parent, and the share.

    Both links carry ``bk_claim`` (parent: the claims hub) and one other key,
    named in ``other_key``: ``bk_claim_part`` (parent: claim-part satellite)
    or ``bk_policy`` (parent: policy satellite).
    """
    hub = raw(spark, tables_dir, "claims_hub")
    claim_parts = integrity.link_key_coverage(
        "clm_part_lnk",
        raw(spark, tables_dir, "clm_part_lnk"),
        [("bk_claim", hub, "bk"), ("bk_claim_part", raw(spark, tables_dir, "clm_part_sat"), "bk")],
    )
    policies = integrity.link_key_coverage(
        "policy_lnk",
        raw(spark, tables_dir, "policy_lnk"),
        [("bk_claim", hub, "bk"), ("bk_policy", raw(spark, tables_dir, "policy_sat"), "bk")],
    )
    columns = ["link_table", "link_rows", "claim_key_found_rows", "other_key_found_rows", "covered_rows", "coverage"]
    out = claim_parts.toDF(*columns).withColumn("other_key", F.lit("bk_claim_part")).unionByName(
        policies.toDF(*columns).withColumn("other_key", F.lit("bk_policy"))
    )
    return out.select("link_table", "other_key", *columns[1:])


def repeated_claim_hub_keys(spark, tables_dir):
    return integrity.duplicate_hub_keys(raw(spark, tables_dir, "claims_hub"))


def claims_linked_by_policies(spark, tables_dir):
    return graph.claim_components(raw(spark, tables_dir, "policy_lnk"))


# --- versions and claims analytics --------------------------------------------------------


def current_claim_parts(spark, tables_dir):
    return latest_versions(typed(spark, tables_dir, "clm_part_sat"))


def current_claims(spark, tables_dir):
    """Merge the claim versions into a current-state table, twice (idempotent)."""
    batch = typed(spark, tables_dir, "claims_sat")
    table = CurrentStateTable(spark, run_folder(spark, "claims_current"))
    table.merge(batch)
    return table.merge(batch)


def claim_part_intervals(spark, tables_dir):
    return validity_intervals(typed(spark, tables_dir, "clm_part_sat"))


def claim_cycle_times(spark, tables_dir):
    return claims.cycle_times(latest_versions(typed(spark, tables_dir, "claims_sat")))


def claim_totals(spark, tables_dir):
    return claims.claim_financials(raw(spark, tables_dir, "clm_part_lnk"), current_claim_parts(spark, tables_dir))


def settlement_outliers(spark, tables_dir):
    return claims.amount_outliers(current_claim_parts(spark, tables_dir))


def claim_fraud_features(spark, tables_dir):
    return fraud.claim_features(
        latest_versions(typed(spark, tables_dir, "claims_sat")), claim_totals(spark, tables_dir)
    )


def open_claim_fraud_scores(spark, tables_dir):
    """Train on proven-fraud labels and score every open claim."""
    return fraud.score_open_claims(claim_fraud_features(spark, tables_dir))


def late_satellite_rows(spark, tables_dir):
    return claims.late_arrivals({n: typed(spark, tables_dir, n) for n in SATELLITES})


def telephony_kpis(spark, tables_dir):
    return claims.telephony_daily(typed(spark, tables_dir, "telephony_sat"))


def survey_ratings_by_month(spark, tables_dir):
    return claims.survey_ratings(typed(spark, tables_dir, "survey_sat"))


def head_counts_by_month(spark, tables_dir):
    return claims.fte_monthly(typed(spark, tables_dir, "fte_sat"))


def loss_triangle(spark, tables_dir, last_year=2024):
    """Incurred cost per OE and loss year at each year-end."""
    return development.loss_triangle(
        latest_versions(typed(spark, tables_dir, "claims_sat")),
        raw(spark, tables_dir, "clm_part_lnk"),
        typed(spark, tables_dir, "clm_part_sat"),
        last_year,
    )


def duplicate_claim_candidates(spark, tables_dir):
    """Claims on one policy with nearly the same loss date."""
    return development.duplicate_claims(
        latest_versions(typed(spark, tables_dir, "claims_sat")), raw(spark, tables_dir, "policy_lnk")
    )


def claim_change_log(spark, tables_dir):
    """Which column of a claim changed from one version to the next, and how."""
    return change_log(typed(spark, tables_dir, "claims_sat"), LOGGED_CLAIM_COLUMNS)


def claims_mart(spark, tables_dir):
    """The reporting table of claims, written as a table of its own."""
    mart = claims.claims_mart(
        latest_versions(typed(spark, tables_dir, "claims_sat")),
        claim_totals(spark, tables_dir),
        raw(spark, tables_dir, "policy_lnk"),
        latest_versions(typed(spark, tables_dir, "policy_sat")),
    )
    path = run_folder(spark, "claims_mart") + "claims_mart"
    files.save_parquet(mart, path)
    return spark.read.parquet(path)


def repaired_claim_parts(spark, tables_dir):
    """Claim parts with mistyped codes repaired; the changes and what still fails are written beside them."""
    rows = typed(spark, tables_dir, "clm_part_sat")
    root = run_folder(spark, "repaired_claim_parts")
    repair.with_repairs(rows, claim_part_code_suggestions(spark, tables_dir), CLAIM_PART_CODED).write.parquet(root + "rows")
    repaired = spark.read.parquet(root + "rows")
    repair.repair_log(repaired).write.parquet(root + "repairs")
    repaired = repaired.drop("repairs")
    entity_violations(repaired, "clm_part_sat", code_context(spark, tables_dir)).write.parquet(root + "violations")
    return repaired


# --- deliveries over time ---------------------------------------------------------------------


def submission_history(spark, tables_dir):
    """Stored submissions, their logged errors and whether the table passed later."""
    stored = (raw(spark, tables_dir, n) for n in ("dq_submission_info", "dq_error", "published_folders"))
    return submissions.submission_history(*stored)


def violation_carryover(spark, tables_dir):
    """What became of each table's violations from one submission to the next."""
    return submissions.violation_carryover(raw(spark, tables_dir, "dq_submission_info"), raw(spark, tables_dir, "dq_error"))


def missing_monthly_deliveries(spark, tables_dir):
    """Months in which an OE did not deliver an entity table it had delivered before."""
    manifest = raw(spark, tables_dir, "delivery_files")
    return submissions.missing_months(catalog.route_entities(delivery.resolve_oe(manifest)))


# --- gates and sinks ------------------------------------------------------------------------


def _job(spark, tables_dir, mode, purpose):
    root = run_folder(spark, purpose)
    return delivery.DeliveryJob(
        tables=raw_delivery(spark, tables_dir),
        codes=code_context(spark, tables_dir),
        oe=DELIVERY_OE,
        run_date=RUN_DATE,
        lake_root=root + "lake/",
        ledger_root=root + "ledger/",
        work_root=root + "work/",
        mode=mode,
    )


def gate_delivery(spark, tables_dir):
    """Reject-dataset gate: publish every table only when all pass."""
    return _job(spark, tables_dir, delivery.REJECT_DATASET, "gate").run().verdicts()


def report_only_delivery(spark, tables_dir):
    return _job(spark, tables_dir, delivery.REPORT_ONLY, "report_only").run().verdicts()


def skip_rows_delivery(spark, tables_dir):
    return _job(spark, tables_dir, delivery.SKIP_ROW, "skip_row").run().row_split()


def accepted_claim_parts(spark, tables_dir):
    """Claim-part rows that break no rule; rejected rows go to quarantine."""
    root = run_folder(spark, "skip_row_claim_parts")
    return delivery.split_rows(
        typed(spark, tables_dir, "clm_part_sat"), "clm_part_sat", code_context(spark, tables_dir), root
    )


def reported_claim_parts(spark, tables_dir):
    """Every claim-part row, with its violations written beside it."""
    root = run_folder(spark, "report_only_claim_parts")
    df = typed(spark, tables_dir, "clm_part_sat")
    entity_violations(df, "clm_part_sat", code_context(spark, tables_dir)).write.parquet(root + "violations")
    df.write.parquet(root + "rows")
    return spark.read.parquet(root + "rows")


def publish_checked_delivery(spark, tables_dir, stamp="20250115093000"):
    root = run_folder(spark, "publish")
    return delivery.publish_tables(
        typed_delivery(spark, tables_dir), root + "lake/", DELIVERY_OE, stamp, report_root="lake/"
    )


def _roundtrip(spark, tables_dir, fmt):
    """Write the typed claim parts twice (overwriting), then read the folder back."""
    df = typed(spark, tables_dir, "clm_part_sat")
    target = run_folder(spark, f"{fmt}_sink") + "target"
    options = files.default_options(fmt)
    files.save_table(df, target, fmt, options=options)
    files.save_table(df, target, fmt, options=options)
    return spark.read.format(fmt).options(**options).schema(df.schema).load(target)


def claim_parts_parquet_roundtrip(spark, tables_dir):
    return _roundtrip(spark, tables_dir, "parquet")


def claim_parts_json_roundtrip(spark, tables_dir):
    return _roundtrip(spark, tables_dir, "json")


def claim_parts_csv_roundtrip(spark, tables_dir):
    return _roundtrip(spark, tables_dir, "csv")
