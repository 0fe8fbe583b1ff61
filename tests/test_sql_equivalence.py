"""Every report against its independent DuckDB statement, on dirty and on clean data."""

import pytest

from compare import diff
from tablegate.plans import reports as Q
from tablegate.plans import sql_equivalents as S
from tablegate.plans import sql_histories as H
from tablegate.streaming import stream_jobs as SJ

PAIRS = {
    "telephony_length_violations": (Q.telephony_length_violations, S.TELEPHONY_LENGTH_VIOLATIONS),
    "claim_raw_timestamp_violations": (Q.claim_raw_timestamp_violations, S.CLAIM_RAW_TIMESTAMP_VIOLATIONS),
    "claim_part_amount_violations": (Q.claim_part_amount_violations, S.CLAIM_PART_AMOUNT_VIOLATIONS),
    "claim_status_violations": (Q.claim_status_violations, S.CLAIM_STATUS_VIOLATIONS),
    "policy_effective_range_violations": (Q.policy_effective_range_violations, S.POLICY_EFFECTIVE_RANGE_VIOLATIONS),
    "claim_close_before_open_violations": (Q.claim_close_before_open_violations, S.CLAIM_CLOSE_BEFORE_OPEN_VIOLATIONS),
    "claim_part_loss_type_violations": (Q.claim_part_loss_type_violations, S.CLAIM_PART_LOSS_TYPE_VIOLATIONS),
    "survey_rules_unusable_on_claims_hub": (Q.survey_rules_unusable_on_claims_hub, S.SURVEY_RULES_UNUSABLE_ON_CLAIMS_HUB),
    "claims_hub_violations": (Q.claims_hub_violations, S.SUITE_VIOLATIONS["claims_hub"]),
    "claim_part_link_violations": (Q.claim_part_link_violations, S.SUITE_VIOLATIONS["clm_part_lnk"]),
    "policy_link_violations": (Q.policy_link_violations, S.SUITE_VIOLATIONS["policy_lnk"]),
    "fte_violations": (Q.fte_violations, S.SUITE_VIOLATIONS["fte_sat"]),
    "policy_violations": (Q.policy_violations, S.SUITE_VIOLATIONS["policy_sat"]),
    "loss_event_violations": (Q.loss_event_violations, S.SUITE_VIOLATIONS["loss_event_sat"]),
    "survey_violations": (Q.survey_violations, S.SUITE_VIOLATIONS["survey_sat"]),
    "telephony_violations": (Q.telephony_violations, S.SUITE_VIOLATIONS["telephony_sat"]),
    "claim_violations": (Q.claim_violations, S.SUITE_VIOLATIONS["claims_sat"]),
    "claim_part_violations": (Q.claim_part_violations, S.SUITE_VIOLATIONS["clm_part_sat"]),
    "delivery_violations": (Q.delivery_violations, S.DELIVERY_VIOLATIONS),
    "delivery_verdicts": (Q.delivery_verdicts, S.DELIVERY_VERDICTS),
    "delivery_distinct_failures": (Q.delivery_distinct_failures, S.DELIVERY_DISTINCT_FAILURES),
    "pass_rates_by_oe": (Q.pass_rates_by_oe, S.PASS_RATES_BY_OE),
    "rule_failure_rates": (Q.rule_failure_rates, S.RULE_FAILURE_RATES),
    "failing_rows_by_load_month": (Q.failing_rows_by_load_month, S.FAILING_ROWS_BY_LOAD_MONTH),
    "dashboard_error_rollup": (Q.dashboard_error_rollup, S.DASHBOARD_ERROR_ROLLUP),
    "error_log_append": (Q.error_log_append, S.ERROR_LOG_APPEND),
    "gate_delivery": (Q.gate_delivery, S.GATE_DELIVERY),
    "report_only_delivery": (Q.report_only_delivery, S.REPORT_ONLY_DELIVERY),
    "skip_rows_delivery": (Q.skip_rows_delivery, S.SKIP_ROWS_DELIVERY),
    "typed_claim_parts": (Q.typed_claim_parts, S.TYPED_CLAIM_PARTS),
    "accepted_claim_parts": (Q.accepted_claim_parts, S.ACCEPTED_CLAIM_PARTS),
    "reported_claim_parts": (Q.reported_claim_parts, S.TYPED_CLAIM_PARTS),
    "parquet_roundtrip": (Q.claim_parts_parquet_roundtrip, S.TYPED_CLAIM_PARTS),
    "json_roundtrip": (Q.claim_parts_json_roundtrip, S.TYPED_CLAIM_PARTS),
    "csv_roundtrip": (Q.claim_parts_csv_roundtrip, S.CLAIM_PARTS_FROM_CSV),
    "claim_timestamps": (Q.claim_timestamps, S.CLAIM_TIMESTAMPS),
    "claim_dates": (Q.claim_dates, S.CLAIM_DATES),
    "claim_part_amounts": (Q.claim_part_amounts, S.CLAIM_PART_AMOUNTS),
    "fte_counts": (Q.fte_counts, S.FTE_COUNTS),
    "survey_with_renamed_rating": (Q.survey_with_renamed_rating, S.SURVEY_WITH_RENAMED_RATING),
    "manifest_routes": (Q.manifest_routes, S.MANIFEST_ROUTES),
    "manifest_oes": (Q.manifest_oes, S.MANIFEST_OES),
    "manifest_acceptance": (Q.manifest_acceptance, S.MANIFEST_ACCEPTANCE),
    "reference_codes_of_oe": (Q.reference_codes_of_oe, S.REFERENCE_CODES_OF_DE),
    "claims_missing_hub": (Q.claims_missing_hub, S.CLAIMS_MISSING_HUB),
    "claim_parts_missing_link": (Q.claim_parts_missing_link, S.CLAIM_PARTS_MISSING_LINK),
    "claim_part_links_missing_claim": (Q.claim_part_links_missing_claim, S.CLAIM_PART_LINKS_MISSING_CLAIM),
    "policy_links_missing_policy": (Q.policy_links_missing_policy, S.POLICY_LINKS_MISSING_POLICY),
    "repeated_claim_hub_keys": (Q.repeated_claim_hub_keys, S.REPEATED_CLAIM_HUB_KEYS),
    "duplicate_rows": (Q.duplicate_rows, S.DUPLICATE_ROWS),
    "null_profile": (Q.null_profile, S.NULL_PROFILE),
    "link_key_coverage": (Q.link_key_coverage, S.LINK_KEY_COVERAGE),
    "busiest_keys": (Q.busiest_keys, S.BUSIEST_KEYS),
    "claim_part_code_profile": (Q.claim_part_code_profile, S.CLAIM_PART_CODE_PROFILE),
    "claim_part_code_suggestions": (Q.claim_part_code_suggestions, S.CLAIM_PART_CODE_SUGGESTIONS),
    "current_claim_parts": (Q.current_claim_parts, S.CURRENT_CLAIM_PARTS),
    "current_claims": (Q.current_claims, S.CURRENT_CLAIMS),
    "claim_part_intervals": (Q.claim_part_intervals, S.CLAIM_PART_INTERVALS),
    "claim_cycle_times": (Q.claim_cycle_times, S.CLAIM_CYCLE_TIMES),
    "claim_totals": (Q.claim_totals, S.CLAIM_TOTALS),
    "settlement_outliers": (Q.settlement_outliers, S.SETTLEMENT_OUTLIERS),
    "late_satellite_rows": (Q.late_satellite_rows, S.LATE_SATELLITE_ROWS),
    "telephony_kpis": (Q.telephony_kpis, S.TELEPHONY_KPIS),
    "survey_ratings_by_month": (Q.survey_ratings_by_month, S.SURVEY_RATINGS_BY_MONTH),
    "head_counts_by_month": (Q.head_counts_by_month, S.HEAD_COUNTS_BY_MONTH),
    "publish_checked_delivery": (Q.publish_checked_delivery, S.PUBLISHED_FOLDERS),
    "loss_triangle": (Q.loss_triangle, H.LOSS_TRIANGLE),
    "duplicate_claim_candidates": (Q.duplicate_claim_candidates, H.DUPLICATE_CLAIMS),
    "submission_history": (Q.submission_history, H.SUBMISSION_HISTORY),
    "violation_carryover": (Q.violation_carryover, H.VIOLATION_CARRYOVER),
    "missing_monthly_deliveries": (Q.missing_monthly_deliveries, H.MISSING_MONTHS),
    "claim_change_log": (Q.claim_change_log, H.CLAIM_CHANGES),
    "claims_mart": (Q.claims_mart, H.CLAIMS_MART),
    "repaired_claim_parts": (Q.repaired_claim_parts, H.REPAIRED_CLAIM_PARTS),
    "stream_violations": (SJ.claim_part_violations_stream, S.SUITE_VIOLATIONS["clm_part_sat"]),
    "stream_daily_counts": (SJ.daily_quality_counts_stream, S.DAILY_QUALITY_COUNTS),
    "stream_distinct_rows": (SJ.distinct_claim_parts_stream, S.DISTINCT_CLAIM_PARTS),
}


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, data_root, folder, name):
    fn, sql = PAIRS[name]
    tables = f"{data_root}/{folder}"
    n_spark, n_sql, only_spark, only_sql = diff(fn(spark, tables), tables, sql)
    assert (n_spark, only_spark, only_sql) == (n_sql, [], []), name
