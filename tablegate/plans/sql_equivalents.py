"""Plain-SQL statements of what the reports compute, for DuckDB.

Each constant is one SQL query over the delivered tables, registered as views
under their own names, stating the same result as a Spark report in a second,
independent form: every rule is its own ``UNION ALL`` branch (where the Spark
plan validates in one pass), the rule lists are written out here in a short
notation rather than taken from the catalogue, and Spark's lenient typing is
spelled out with regular expressions and calendar arithmetic. Tests run both
and compare the results.

Rule notation: ``column KIND[!]`` with KIND one of ``S<n>`` (at most n
characters), ``T`` (timestamp; on typed values only the NULL check bites),
``X`` (raw text in the mask yyyy-MM-dd HH:mm:ss), ``N`` (fits decimal(18,2)),
``R`` (default business-time range), ``L(domain)`` (OE code list) and
``A(v1|v2)`` (literal list); ``!`` marks a required column.
"""

from __future__ import annotations

# Columns of the delivered tables, in file order.
TABLE_COLUMNS = {
    "claims_hub": "bk cim_src_sys_id cim_oe_id cim_invalid_ts cim_load_from_ts",
    "claims_sat": "bk cim_src_sys_id cim_oe_id cim_invalid_ts biz_eff_from_ts cim_last_modification_ts "
    "cim_load_from_ts claim_identifier claim_open_date claim_reopen_date claim_close_date "
    "date_of_final_settlement loss_date lc_claim_status_cd lc_claim_process_method_cd lc_currency_cd "
    "notification_date proven_claim_fraud fraud_savings_amount",
    "clm_part_sat": "bk cim_src_sys_id cim_oe_id cim_invalid_ts biz_eff_from_ts cim_last_modification_ts "
    "cim_load_from_ts claim_part_identifier total_loss_flag lc_settlement_type_cd lc_loss_type_cd "
    "lc_business_area_cd lc_line_of_business_cd lc_product_line_cd lc_customer_segment_cd "
    "lc_damage_specification_cd lc_claim_assessment_method_cd lc_currency_cd settlement_amount "
    "indemnity_amount paid_alae_amount recovery_amount salvage_amount reserves claim_incident_flag "
    "claim_open_date claim_reopen_date claim_close_date",
    "clm_part_lnk": "bk_claim bk_claim_part cim_src_sys_id cim_oe_id cim_load_from_ts cim_invalid_ts",
    "policy_sat": "bk cim_src_sys_id cim_oe_id cim_invalid_ts biz_eff_from_ts cim_last_modification_ts "
    "cim_load_from_ts policy_identifier lc_sales_channel_cd",
    "policy_lnk": "bk_claim bk_policy cim_src_sys_id cim_oe_id cim_load_from_ts cim_invalid_ts",
    "loss_event_sat": "bk cim_src_sys_id cim_oe_id cim_invalid_ts biz_eff_from_ts cim_last_modification_ts "
    "cim_load_from_ts loss_event_identifier catastrophe_flag lc_loss_event_status_cd loss_event_date_from "
    "loss_event_date_to loss_event_name lc_loss_event_cause_cd",
    "telephony_sat": "bk cim_src_sys_id cim_oe_id cim_invalid_ts biz_eff_from_ts cim_last_modification_ts "
    "cim_load_from_ts call_identifier call_date call_incoming_calls call_answered_flag call_ring_duration "
    "call_purpose service_number",
    "survey_sat": "bk cim_src_sys_id cim_oe_id cim_invalid_ts biz_eff_from_ts cim_last_modification_ts "
    "cim_load_from_ts survey_identifier survey_purpose date_of_survey date_of_submission five_star_rating",
    "fte_sat": "bk cim_src_sys_id cim_oe_id cim_invalid_ts biz_eff_from_ts cim_last_modification_ts "
    "cim_load_from_ts claims_internal_fte_count claims_external_fte_count claims_voluntarily_leavers_count",
}
ENTITY_TABLES = tuple(TABLE_COLUMNS)
LINK_TABLES = ("clm_part_lnk", "policy_lnk")

# Suites per delivered table, in the notation above.
_AUDIT = "cim_load_from_ts T!, cim_invalid_ts T, cim_oe_id S4!, cim_src_sys_id S4!"
_HEAD = "bk S255!, cim_load_from_ts T!, cim_last_modification_ts T, cim_invalid_ts T, cim_oe_id S4!, cim_src_sys_id S4!"
SUITES = {
    "claims_hub": f"bk S255!, {_AUDIT}",
    "clm_part_lnk": f"bk_claim S255!, bk_claim_part S255!, {_AUDIT}",
    "policy_lnk": f"bk_claim S255!, bk_policy S255!, {_AUDIT}",
    "fte_sat": f"{_HEAD}, biz_eff_from_ts R!",
    "policy_sat": f"{_HEAD}, biz_eff_from_ts R!, policy_identifier S50!, lc_sales_channel_cd L(sales_channel)",
    "loss_event_sat": f"{_HEAD}, biz_eff_from_ts R!, loss_event_identifier S50!, catastrophe_flag S50, "
    "lc_loss_event_status_cd S50!, loss_event_name S50",
    "survey_sat": f"{_HEAD}, biz_eff_from_ts R!, survey_identifier S100!, survey_purpose S50, "
    "date_of_survey T!, date_of_submission T!",
    "telephony_sat": f"{_HEAD}, biz_eff_from_ts R!, call_identifier S40!, call_date T!, call_incoming_calls S1!, "
    "call_answered_flag S1!, call_ring_duration S8, call_purpose S250!, service_number S16",
    "claims_sat": f"{_HEAD}, biz_eff_from_ts T!, claim_identifier S40!, claim_open_date T!, claim_close_date T, "
    "claim_reopen_date T, date_of_final_settlement T, loss_date T, lc_claim_status_cd L(claim_status)!, "
    "lc_currency_cd S3!, notification_date T!, proven_claim_fraud S1, fraud_savings_amount N",
    "clm_part_sat": f"{_HEAD}, biz_eff_from_ts R!, claim_part_identifier S40!, total_loss_flag S3, lc_currency_cd S3!, "
    "settlement_amount N, indemnity_amount N, paid_alae_amount N, recovery_amount N, salvage_amount N, "
    "lc_damage_specification_cd S255!, lc_claim_assessment_method_cd S255, "
    "lc_settlement_type_cd L(settlement_type), lc_product_line_cd L(product_line)!, "
    "lc_line_of_business_cd L(line_of_business)!, lc_customer_segment_cd L(customer_segment)!, "
    "lc_business_area_cd L(business_area)!, lc_loss_type_cd L(loss_type)!",
}

# --- Spark's lenient typing, in DuckDB SQL -----------------------------------------

_DT = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?)?$"
_NUM = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*$"


def _part(c: str, i: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{_DT}', {i}), '') AS BIGINT)"


def ts_sql(c: str) -> str:
    """Text to timestamp: yyyy-M-d[( |T)H:m:s[.f]], real calendar times only."""
    y, m, d, hh, mi, ss = (_part(c, i) for i in range(1, 7))
    frac = f"rpad(left(regexp_extract({c}, '{_DT}', 7), 6), 6, '0')"
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    mdays = f"(CASE WHEN {m} = 2 THEN (CASE WHEN {leap} THEN 29 ELSE 28 END) WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"
    valid = (
        f"regexp_full_match({c}, '{_DT[1:-1]}') AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND {mdays} "
        f"AND coalesce({hh}, 0) <= 23 AND coalesce({mi}, 0) <= 59 AND coalesce({ss}, 0) <= 59"
    )
    made = (
        f"make_timestamp({y}, {m}, {d}, coalesce({hh}, 0), coalesce({mi}, 0), coalesce({ss}, 0)) "
        f"+ to_microseconds(CAST({frac} AS BIGINT))"
    )
    return f"(CASE WHEN {valid} THEN {made} END)"


def date_sql(c: str) -> str:
    return f"CAST({ts_sql(c)} AS DATE)"


def double_sql(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_NUM[1:-1]}') THEN TRY_CAST(trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END)"


def int_sql(c: str) -> str:
    d = double_sql(c)
    return (
        f"(CASE WHEN NOT isnan({d}) AND NOT isinf({d}) AND trunc({d}) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(trunc({d}) AS INTEGER) END)"
    )


def kind_of(name: str) -> str | None:
    if name.endswith("_ts"):
        return "ts"
    if name.endswith("_date") or name.startswith("date_") or name in ("loss_event_date_from", "loss_event_date_to"):
        return "date"
    if name.endswith("_amount"):
        return "double"
    if name.endswith("_count"):
        return "int"
    return None


def typed_select(table: str, rename: bool = True) -> str:
    exprs = []
    for c in TABLE_COLUMNS[table].split():
        kind = kind_of(c)
        expr = {"ts": ts_sql, "date": date_sql, "double": double_sql, "int": int_sql}.get(kind, lambda x: x)(c)
        out = "five_star_rating" if (rename and c == "5_star_rating") else c
        exprs.append(f"{expr} AS {out}")
    return f"SELECT {', '.join(exprs)} FROM {table}"


# --- rules ---------------------------------------------------------------------------------

CODES_CTE = (
    "codes AS (SELECT DISTINCT global_ref_data_name AS domain, "
    "CASE upper(trim(oe_name_short)) WHEN 'GER' THEN 'DE' WHEN 'FRA' THEN 'FR' WHEN 'ITA' THEN 'IT' "
    "WHEN 'AUT' THEN 'AT' WHEN 'ESP' THEN 'ES' ELSE upper(trim(oe_name_short)) END AS oe, loc_code AS code "
    "FROM ref_codes WHERE global_ref_data_name IS NOT NULL AND oe_name_short IS NOT NULL AND loc_code IS NOT NULL), "
    "code_texts AS (SELECT domain, oe, string_agg(code, ',' ORDER BY code) AS txt FROM codes GROUP BY domain, oe)"
)

_STRICT_TS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def _strict_ok(c: str) -> str:
    t = ts_sql(c)
    return f"(regexp_full_match({c}, '{_STRICT_TS}') AND {t} IS NOT NULL)"


def parse_rules(spec: str) -> list[tuple[str, str, bool]]:
    out = []
    for item in spec.split(","):
        col, kind = item.split()
        required = kind.endswith("!")
        out.append((col, kind.rstrip("!"), required))
    return out


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def rule_sql(col: str, kind: str, required: bool, alias: str = "t") -> tuple[str, str, str, str]:
    """(bad condition, field value, error type, error text) of one rule."""
    c = f"{alias}.{col}"
    value = f"CAST({c} AS VARCHAR)"
    structure = "Structure & Completeness"
    if kind.startswith("S"):
        n = int(kind[1:])
        bad = f"(length(CAST({c} AS VARCHAR)) > {n})"
        body = f"have a max length of {n} characters"
        text = _q(f"The {col} column should " + ("not be null and " + body if required else body))
        etype = structure
    elif kind in ("T", "X"):
        bad = "FALSE" if kind == "T" else f"(NOT {_strict_ok(c)})"
        mask = "yyyy-MM-dd HH:mm:ss"
        text = _q(f"The {col} column should be a " + ("non null " if required else "") + f"timestamp with format {mask}")
        etype = structure
    elif kind == "N":
        bad = f"(isnan({c}) OR isinf({c}) OR abs({c}) >= 1e16)"
        body = "have a 18 precision and 2 scale"
        text = _q(f"The {col} column should " + ("not be null and " + body if required else body))
        etype = structure
    elif kind == "R":
        lo, hi = "1900-12-31 00:00:00", "9999-12-30 00:00:00"
        bad = f"(NOT ({c} BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'))"
        text = _q(f"The {col} column should " + ("not be null and " if required else "be ") + f"between {lo} and {hi}")
        etype = structure
    elif kind.startswith("L("):
        domain = kind[2:-1]
        oe = f"upper(trim({alias}.cim_oe_id))"
        bad = (
            f"(NOT EXISTS (SELECT 1 FROM codes k WHERE k.domain = {_q(domain)} AND k.oe = {oe} AND k.code = {c}))"
        )
        prefix = f"The {col} column should " + ("not be null and in " if required else "be in ")
        text = (
            f"({_q(prefix)} || coalesce((SELECT x.txt FROM code_texts x WHERE x.domain = {_q(domain)} "
            f"AND x.oe = {oe}), ''))"
        )
        etype = "Business checks"
    elif kind.startswith("A("):
        values = kind[2:-1].split("|")
        listed = ", ".join(_q(v) for v in values)
        bad = f"(CAST({c} AS VARCHAR) NOT IN ({listed}))"
        prefix = f"The {col} column should " + ("not be null and in " if required else "be in ")
        text = _q(prefix + ",".join(values))
        etype = "Business checks"
    else:
        raise ValueError(kind)
    full = f"(({c} IS NULL AND {str(required).upper()}) OR ({c} IS NOT NULL AND coalesce({bad}, FALSE)))"
    return full, value, etype, text


def violations_sql(source: str, spec: str, identifier: str, table_name: str | None = None) -> str:
    """One UNION ALL branch per rule over the CTE or table ``source``."""
    branches = []
    for col, kind, required in parse_rules(spec):
        bad, value, etype, text = rule_sql(col, kind, required)
        tn = f"{_q(table_name)} AS table_name, " if table_name else ""
        branches.append(
            f"SELECT {tn}CAST(t.{identifier} AS VARCHAR) AS identifier, {_q(col)} AS field_name, {value} AS field_value, "
            f"{_q(etype)} AS error_type, {text} AS error_text, 'critical' AS error_criticality FROM {source} t WHERE {bad}"
        )
    return "\nUNION ALL\n".join(branches)


def any_bad_sql(spec: str) -> str:
    return "(" + " OR ".join(rule_sql(c, k, r)[0] for c, k, r in parse_rules(spec)) + ")"


def key_of(table: str) -> str:
    return "bk_claim" if table in LINK_TABLES else "bk"


def _typed_ctes(tables) -> str:
    return ", ".join(f"typed_{t} AS ({typed_select(t)})" for t in tables)


def suite_sql(table: str, spec: str | None = None, rename: dict | None = None) -> str:
    spec = spec or SUITES[table]
    return f"WITH {CODES_CTE}, {_typed_ctes([table])}\n{violations_sql('typed_' + table, spec, key_of(table))}"


def all_violations_sql() -> str:
    parts = [violations_sql(f"typed_{t}", SUITES[t], key_of(t), t) for t in ENTITY_TABLES]
    return f"WITH {CODES_CTE}, {_typed_ctes(ENTITY_TABLES)}\n" + "\nUNION ALL\n".join(parts)


def _violations_cte() -> str:
    parts = [violations_sql(f"typed_{t}", SUITES[t], key_of(t), t) for t in ENTITY_TABLES]
    return f"{CODES_CTE}, {_typed_ctes(ENTITY_TABLES)}, v AS (" + "\nUNION ALL\n".join(parts) + ")"


def _flags_cte() -> str:
    parts = [
        f"SELECT {_q(t)} AS table_name, upper(trim(t.cim_oe_id)) AS oe, date_trunc('month', t.cim_load_from_ts)::DATE AS load_month, "
        f"{any_bad_sql(SUITES[t])} AS failing FROM typed_{t} t"
        for t in ENTITY_TABLES
    ]
    return f"{CODES_CTE}, {_typed_ctes(ENTITY_TABLES)}, f AS (" + "\nUNION ALL\n".join(parts) + ")"


# --- the statements -------------------------------------------------------------------------

TELEPHONY_LENGTH_VIOLATIONS = suite_sql(
    "telephony_sat", "call_purpose S250!, service_number S16, call_ring_duration S8"
)
CLAIM_RAW_TIMESTAMP_VIOLATIONS = (
    f"WITH {CODES_CTE}\n"
    + violations_sql("claims_sat", "cim_load_from_ts X!, biz_eff_from_ts X!, cim_last_modification_ts X", "bk")
)
CLAIM_PART_AMOUNT_VIOLATIONS = suite_sql(
    "clm_part_sat",
    "settlement_amount N, indemnity_amount N, paid_alae_amount N, recovery_amount N, salvage_amount N",
)
CLAIM_STATUS_VIOLATIONS = suite_sql("claims_sat", "lc_claim_status_cd A(OPE|CLO|REO)!")
POLICY_EFFECTIVE_RANGE_VIOLATIONS = suite_sql("policy_sat", "biz_eff_from_ts R!")
CLAIM_PART_LOSS_TYPE_VIOLATIONS = suite_sql("clm_part_sat", "lc_loss_type_cd L(loss_type)!")
CLAIM_CLOSE_BEFORE_OPEN_VIOLATIONS = (
    f"WITH {_typed_ctes(['claims_sat'])}\n"
    "SELECT CAST(bk AS VARCHAR) AS identifier, 'claim_close_date' AS field_name, "
    "strftime(claim_close_date, '%Y-%m-%d') AS field_value, 'Business checks' AS error_type, "
    "'The claim_close_date column should not be before claim_open_date' AS error_text, "
    "'critical' AS error_criticality FROM typed_claims_sat WHERE claim_close_date < claim_open_date"
)
SURVEY_RULES_UNUSABLE_ON_CLAIMS_HUB = "\nUNION ALL\n".join(
    f"SELECT 'wrong column type' AS identifier, {_q(c)} AS field_name, 'wrong column type' AS field_value, "
    f"'Structure & Completeness' AS error_type, {rule_sql(c, k, r)[3]} AS error_text, 'critical' AS error_criticality"
    for c, k, r in parse_rules(SUITES["survey_sat"])
    if c in ("biz_eff_from_ts", "cim_last_modification_ts", "survey_identifier", "survey_purpose", "date_of_survey", "date_of_submission")
)

SUITE_VIOLATIONS = {t: suite_sql(t) for t in ENTITY_TABLES}


DELIVERY_VIOLATIONS = all_violations_sql()

DELIVERY_VERDICTS = (
    f"WITH {_violations_cte()}, "
    "counts AS (" + " UNION ALL ".join(f"SELECT {_q(t)} AS table_name, count(*) AS row_count FROM {t}" for t in ENTITY_TABLES) + ")\n"
    "SELECT c.table_name, c.row_count, count(v.table_name) AS violation_count, count(v.table_name) = 0 AS passed "
    "FROM counts c LEFT JOIN v ON v.table_name = c.table_name GROUP BY c.table_name, c.row_count"
)

DELIVERY_DISTINCT_FAILURES = (
    f"WITH {_violations_cte()}\nSELECT DISTINCT table_name, field_name, field_value, error_text FROM v"
)

PASS_RATES_BY_OE = (
    f"WITH {_flags_cte()}\nSELECT table_name, oe, count(*) AS row_count, count_if(failing) AS failing_rows, "
    "1 - count_if(failing) / count(*) AS pass_rate FROM f GROUP BY table_name, oe"
)

FAILING_ROWS_BY_LOAD_MONTH = (
    f"WITH {_flags_cte()}\nSELECT table_name, load_month, count(*) AS rows, count_if(failing) AS failing_rows "
    "FROM f GROUP BY table_name, load_month"
)

_PERIOD = "(date_trunc('month', DATE '2025-01-15') - INTERVAL 1 MONTH)::DATE"
SUBMISSIONS_CTE = (
    "subs AS (SELECT md5('de~' || source || '~' || strftime(" + _PERIOD + ", '%a %b %d %H:%M:%S UTC %Y')) AS hk, "
    "'de' AS oe_short_name, 2 AS organization_id, 1 AS functional_area_id, source, "
    "current_timestamp AS load_timestamp, num_rows, " + _PERIOD + " AS reporting_period FROM ("
    + " UNION ALL ".join(f"SELECT {_q(t)} AS source, count(*) AS num_rows FROM {t}" for t in ENTITY_TABLES)
    + "))"
)
DELIVERY_SUBMISSIONS = f"WITH {SUBMISSIONS_CTE}\nSELECT * FROM subs"

DASHBOARD_ERROR_ROLLUP = (
    f"WITH {_violations_cte()}, {SUBMISSIONS_CTE}\n"
    "SELECT s.oe_short_name, v.table_name AS source, s.reporting_period, v.field_name, v.error_type, v.error_criticality, "
    "count(*) AS violation_count, count(DISTINCT v.identifier) AS distinct_identifiers, "
    "count(*) / any_value(s.num_rows) AS violations_per_row FROM v JOIN subs s ON s.source = v.table_name "
    "GROUP BY ALL"
)

ERROR_LOG_APPEND = (
    f"WITH {_violations_cte()}, {SUBMISSIONS_CTE}\n"
    "SELECT v.identifier, v.field_name, v.field_value, v.error_type, v.error_text, v.error_criticality, "
    "s.hk AS hk_submission FROM v JOIN subs s ON s.source = v.table_name"
)

GATE_DELIVERY = (
    f"WITH d AS ({DELIVERY_VERDICTS})\nSELECT *, bool_and(passed) OVER () AS published FROM d"
)
REPORT_ONLY_DELIVERY = f"WITH d AS ({DELIVERY_VERDICTS})\nSELECT *, row_count > 0 AS published FROM d"
SKIP_ROWS_DELIVERY = (
    f"WITH {_flags_cte()}\nSELECT table_name, count(*) AS row_count, count(*) - count_if(failing) AS accepted_rows, "
    "count_if(failing) AS rejected_rows FROM f GROUP BY table_name"
)
TYPED_CLAIM_PARTS = typed_select("clm_part_sat")
CLAIM_PARTS_FROM_CSV = "SELECT " + ", ".join(
    f"{c}" if kind_of(c) else f"NULLIF({c}, '') AS {c}" for c in TABLE_COLUMNS["clm_part_sat"].split()
) + f" FROM ({TYPED_CLAIM_PARTS})"

ACCEPTED_CLAIM_PARTS = (
    f"WITH {CODES_CTE}, {_typed_ctes(['clm_part_sat'])}\n"
    f"SELECT * FROM typed_clm_part_sat t WHERE NOT {any_bad_sql(SUITES['clm_part_sat'])}"
)

CLAIM_TIMESTAMPS = (
    "SELECT bk, "
    + ", ".join(f"{ts_sql(c)} AS {c}" for c in ("cim_invalid_ts", "biz_eff_from_ts", "cim_last_modification_ts", "cim_load_from_ts"))
    + " FROM claims_sat"
)
CLAIM_DATES = (
    "SELECT bk, "
    + ", ".join(
        f"{date_sql(c)} AS {c}"
        for c in ("claim_open_date", "claim_reopen_date", "claim_close_date", "date_of_final_settlement", "loss_date", "notification_date")
    )
    + " FROM claims_sat"
)
CLAIM_PART_AMOUNTS = (
    "SELECT bk, "
    + ", ".join(f"{double_sql(c)} AS {c}" for c in ("settlement_amount", "indemnity_amount", "paid_alae_amount", "recovery_amount", "salvage_amount"))
    + ", reserves FROM clm_part_sat"
)
FTE_COUNTS = (
    "SELECT bk, "
    + ", ".join(f"{int_sql(c)} AS {c}" for c in ("claims_internal_fte_count", "claims_external_fte_count", "claims_voluntarily_leavers_count"))
    + " FROM fte_sat"
)
SURVEY_WITH_RENAMED_RATING = "SELECT * FROM survey_sat"

# --- manifests and code lists ----------------------------------------------------------------

_ROUTES = (
    ("loss_event_sat", r"loss_event_sat\w*|s_cim_loss_event\w*"),
    ("policy_sat", r"policy_sat\w*|s_cim_policy\w*"),
    ("telephony_sat", r"telephony_sat\w*|s_cim_telephony\w*"),
    ("clm_part_sat", r"claim_part_sat\w*|clm_part_sat\w*|s_cim_claim_part\w*"),
    ("claims_sat", r"claim_sat\w*|claims_sat\w*|s_cim_claim_\d+|s_cim_claim[_at]*"),
    ("clm_part_lnk", r"l_claim_claim_part\w*|clm_part_lnk\w*|clm_part_link\w*"),
    ("loss_event_lnk", r"l_claim_loss_event\w*|loss_event_lnk\w*|loss_event_link\w*"),
    ("policy_lnk", r"l_claim_policy\w*|l_policy\w*|policy_lnk\w*|policy_link\w*"),
    ("telephony_lnk", r"l_claim_telephony\w*|l_telephony\w*|telephony_lnk\w*|telephony_link\w*"),
    ("survey_lnk", r"survey_lnk\w*|survey_link\w*"),
    ("fte_sat", r"fte_sat\w*"),
    ("survey_sat", r"survey_sat\w*"),
    ("clm_part_hub", r"h_claim_part\w*|claim_part_hub\w*|clm_part_hub\w*"),
    ("claims_hub", r"h_claim\w*|claims_hub\w*|claim_hub\w*"),
    ("loss_event_hub", r"h_loss_event\w*|loss_event_hub\w*"),
    ("policy_hub", r"h_policy\w*|policy_hub\w*"),
    ("telephony_hub", r"h_telephony\w*|telephony_hub\w*"),
    ("fte_hub", r"h_fte\w*|fte_hub\w*"),
    ("survey_hub", r"survey_hub\w*"),
)
_ROUTE_CASE = "CASE " + " ".join(
    f"WHEN regexp_full_match(table_name, '(?i)(?:{rx})') THEN '{canon}'" for canon, rx in _ROUTES
) + " END"
MANIFEST_ROUTES = f"SELECT file_id, table_name, {_ROUTE_CASE} AS canonical FROM delivery_files"

_OE = "NULLIF(regexp_extract(path, 'raw_parquet/([a-z]{2})/', 1), '')"
_ORG = "CASE oe WHEN 'fr' THEN 1 WHEN 'de' THEN 2 WHEN 'at' THEN 4 WHEN 'es' THEN 5 WHEN 'it' THEN 6 ELSE -1 END"
MANIFEST_OES = f"SELECT file_id, oe, {_ORG} AS organization_id FROM (SELECT file_id, {_OE} AS oe FROM delivery_files)"
MANIFEST_ACCEPTANCE = (
    f"WITH m AS (SELECT delivery_id, {_ROUTE_CASE} AS canonical, {_OE} AS oe FROM delivery_files)\n"
    "SELECT delivery_id, count(*) AS file_count, count_if(canonical IS NULL) AS unroutable_files, "
    "CASE WHEN count_if(oe IS NULL) = 0 AND min(oe) = max(oe) THEN min(oe) END AS oe, "
    "count_if(canonical IS NULL) = 0 AND (CASE WHEN count_if(oe IS NULL) = 0 AND min(oe) = max(oe) THEN min(oe) END) IS NOT NULL AS accepted "
    "FROM m GROUP BY delivery_id"
)
REFERENCE_CODES_OF_DE = (
    f"WITH {CODES_CTE}\nSELECT domain AS global_ref_data_name, code AS loc_code FROM codes WHERE oe = 'DE' AND domain IN "
    "('settlement_type', 'damage_specification', 'product_line', 'line_of_business', 'customer_segment', "
    "'business_area', 'loss_type', 'claim_assessment_method', 'claim_status', 'claim_process_method', 'sales_channel')"
)

# --- integrity and profiles -------------------------------------------------------------------

CLAIMS_MISSING_HUB = (
    "SELECT bk, count(*) AS sat_rows FROM claims_sat s WHERE bk IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM claims_hub h WHERE h.bk = s.bk) GROUP BY bk"
)
CLAIM_PARTS_MISSING_LINK = (
    "SELECT bk, count(*) AS sat_rows FROM clm_part_sat s WHERE bk IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM clm_part_lnk l WHERE l.bk_claim_part = s.bk) GROUP BY bk"
)
CLAIM_PART_LINKS_MISSING_CLAIM = (
    "SELECT bk_claim, bk_claim_part, count(*) AS link_rows FROM clm_part_lnk l WHERE bk_claim IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM claims_hub h WHERE h.bk = l.bk_claim) GROUP BY bk_claim, bk_claim_part"
)
POLICY_LINKS_MISSING_POLICY = (
    "SELECT bk_policy, count(*) AS link_rows, count(DISTINCT bk_claim) AS distinct_claims FROM policy_lnk l "
    "WHERE bk_policy IS NOT NULL AND NOT EXISTS (SELECT 1 FROM policy_sat s WHERE s.bk = l.bk_policy) GROUP BY bk_policy"
)
LINK_KEY_COVERAGE = "\nUNION ALL\n".join(
    f"SELECT '{link}' AS link_table, '{other}' AS other_key, count(*) AS link_rows, "
    f"count(*) FILTER (WHERE bk_claim IN (SELECT bk FROM claims_hub)) AS claim_key_found_rows, "
    f"count(*) FILTER (WHERE {other} IN (SELECT bk FROM {parent})) AS other_key_found_rows, "
    f"count(*) FILTER (WHERE bk_claim IN (SELECT bk FROM claims_hub) AND {other} IN (SELECT bk FROM {parent})) "
    f"AS covered_rows, covered_rows / nullif(link_rows, 0) AS coverage FROM {link}"
    for link, other, parent in (("clm_part_lnk", "bk_claim_part", "clm_part_sat"), ("policy_lnk", "bk_policy", "policy_sat"))
)
REPEATED_CLAIM_HUB_KEYS = (
    "SELECT bk, count(*) AS row_count, count(DISTINCT (bk, cim_src_sys_id, cim_oe_id, cim_invalid_ts, cim_load_from_ts)) "
    "AS distinct_rows FROM claims_hub WHERE bk IS NOT NULL GROUP BY bk HAVING count(*) > 1"
)
DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"SELECT {_q(t)} AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ENTITY_TABLES
)
_BLANK = r"[\s\x0B\x{85}\p{Z}]*"
NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT {_q(t)} AS table_name, {_q(c)} AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count_if(coalesce(regexp_full_match({c}, '{_BLANK}'), FALSE)) AS blank_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
    for t in ENTITY_TABLES
    for c in TABLE_COLUMNS[t].split()
)
BUSIEST_KEYS = (
    "WITH k AS ("
    + " UNION ALL ".join(
        f"SELECT {_q(t)} AS table_name, {key_of(t)} AS key_value, count(*) AS row_count FROM {t} "
        f"WHERE {key_of(t)} IS NOT NULL GROUP BY {key_of(t)}"
        for t in ENTITY_TABLES
    )
    + ")\nSELECT table_name, CAST(rank AS INTEGER) AS rank, key_value, row_count FROM (SELECT *, row_number() OVER "
    "(PARTITION BY table_name ORDER BY row_count DESC, key_value ASC) AS rank FROM k) WHERE rank <= 10"
)
_CODED = (
    ("lc_settlement_type_cd", "settlement_type"),
    ("lc_loss_type_cd", "loss_type"),
    ("lc_business_area_cd", "business_area"),
    ("lc_line_of_business_cd", "line_of_business"),
    ("lc_product_line_cd", "product_line"),
    ("lc_customer_segment_cd", "customer_segment"),
)
_PROFILE_CTE = (
    f"{CODES_CTE}, cells AS ("
    + " UNION ALL ".join(
        f"SELECT {_q(c)} AS column_name, {_q(d)} AS domain, upper(trim(cim_oe_id)) AS oe, {c} AS value FROM clm_part_sat"
        for c, d in _CODED
    )
    + "), prof AS (SELECT column_name, domain, oe, value, count(*) AS row_count, "
    "CASE WHEN value IS NULL THEN NULL ELSE EXISTS (SELECT 1 FROM codes k WHERE k.domain = c.domain AND k.oe = c.oe "
    "AND k.code = c.value) END AS in_code_list FROM cells c GROUP BY ALL)"
)
CLAIM_PART_CODE_PROFILE = f"WITH {_PROFILE_CTE}\nSELECT column_name, oe, value, row_count, in_code_list FROM prof"
_FOLD = r"upper(regexp_replace({x}, '^[\s\x0B\x{{85}}\p{{Z}}]+|[\s\x0B\x{{85}}\p{{Z}}]+$', '', 'g'))"
CLAIM_PART_CODE_SUGGESTIONS = (
    f"WITH {_PROFILE_CTE}, cand AS (SELECT domain, oe, {_FOLD.format(x='code')} AS fold, count(DISTINCT code) AS k, "
    "min(code) AS code FROM codes GROUP BY ALL)\n"
    "SELECT p.column_name, p.oe, p.value, p.row_count, CASE WHEN c.k = 1 THEN c.code END AS suggestion FROM prof p "
    f"LEFT JOIN cand c ON c.domain = p.domain AND c.oe = p.oe AND c.fold = {_FOLD.format(x='p.value')} "
    "WHERE p.value IS NOT NULL AND NOT p.in_code_list"
)

# --- versions and claims analytics --------------------------------------------------------------


def _latest_sql(table: str) -> str:
    cols = TABLE_COLUMNS[table].split()
    texts = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in cols)
    return (
        f"WITH {_typed_ctes([table])}\nSELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY bk ORDER BY "
        f"biz_eff_from_ts DESC NULLS LAST, cim_load_from_ts DESC NULLS LAST, cim_last_modification_ts DESC NULLS LAST, {texts}) AS rn "
        f"FROM typed_{table} WHERE bk IS NOT NULL) WHERE rn = 1"
    )


CURRENT_CLAIM_PARTS = _latest_sql("clm_part_sat")
CURRENT_CLAIMS = _latest_sql("claims_sat")
CURRENT_POLICIES = _latest_sql("policy_sat")

CLAIM_PART_INTERVALS = (
    f"WITH {_typed_ctes(['clm_part_sat'])}, d AS (SELECT DISTINCT * FROM typed_clm_part_sat WHERE bk IS NOT NULL "
    "AND biz_eff_from_ts IS NOT NULL)\nSELECT bk, CAST(row_number() OVER w AS INTEGER) AS version_no, biz_eff_from_ts AS valid_from, "
    "lead(biz_eff_from_ts) OVER w AS valid_to, lead(biz_eff_from_ts) OVER w IS NULL AS is_current FROM d "
    "WINDOW w AS (PARTITION BY bk ORDER BY biz_eff_from_ts, cim_load_from_ts NULLS FIRST, "
    + ", ".join(f"CAST({c} AS VARCHAR) NULLS FIRST" for c in TABLE_COLUMNS["clm_part_sat"].split())
    + ")"
)

CLAIM_CYCLE_TIMES = (
    f"WITH cur AS ({CURRENT_CLAIMS})\nSELECT upper(trim(cim_oe_id)) AS oe, count(*) AS closed_claims, "
    "avg(claim_close_date - claim_open_date) AS avg_days_to_close, CAST(max(claim_close_date - claim_open_date) AS INTEGER) "
    "AS max_days_to_close FROM cur WHERE lc_claim_status_cd = 'CLO' AND claim_open_date IS NOT NULL AND claim_close_date "
    "IS NOT NULL AND claim_close_date >= claim_open_date GROUP BY 1"
)


def _fsum(c: str) -> str:
    return f"coalesce(sum(CASE WHEN NOT isnan({c}) THEN {c} END), 0)"


CLAIM_TOTALS = (
    f"WITH cur AS ({CURRENT_CLAIM_PARTS}), pairs AS (SELECT DISTINCT bk_claim, bk_claim_part FROM clm_part_lnk "
    "WHERE bk_claim IS NOT NULL AND bk_claim_part IS NOT NULL)\n"
    f"SELECT p.bk_claim, count(*) AS parts, {_fsum('settlement_amount')} AS settlement_total, "
    f"{_fsum('indemnity_amount')} AS indemnity_total, {_fsum('recovery_amount')} AS recovery_total, "
    f"{_fsum('salvage_amount')} AS salvage_total, {_fsum('settlement_amount')} - {_fsum('recovery_amount')} - "
    f"{_fsum('salvage_amount')} AS net_incurred FROM pairs p JOIN cur c ON c.bk = p.bk_claim_part GROUP BY p.bk_claim"
)

SETTLEMENT_OUTLIERS = (
    f"WITH cur AS ({CURRENT_CLAIM_PARTS}), b AS (SELECT bk, upper(trim(cim_oe_id)) AS oe, lc_loss_type_cd, settlement_amount "
    "FROM cur WHERE settlement_amount IS NOT NULL AND NOT isnan(settlement_amount)), "
    "m AS (SELECT oe, lc_loss_type_cd, median(settlement_amount) AS group_median FROM b GROUP BY ALL), "
    "d AS (SELECT b.*, m.group_median, abs(b.settlement_amount - m.group_median) AS dev FROM b JOIN m "
    "ON b.oe IS NOT DISTINCT FROM m.oe AND b.lc_loss_type_cd IS NOT DISTINCT FROM m.lc_loss_type_cd), "
    "a AS (SELECT oe, lc_loss_type_cd, median(dev) AS group_mad FROM d GROUP BY ALL)\n"
    "SELECT d.bk, d.oe, d.lc_loss_type_cd, d.settlement_amount, d.group_median, a.group_mad FROM d JOIN a "
    "ON d.oe IS NOT DISTINCT FROM a.oe AND d.lc_loss_type_cd IS NOT DISTINCT FROM a.lc_loss_type_cd "
    "WHERE a.group_mad > 0 AND d.dev > 5 * a.group_mad"
)

_SATS = ("claims_sat", "clm_part_sat", "policy_sat", "loss_event_sat", "telephony_sat", "survey_sat", "fte_sat")
LATE_SATELLITE_ROWS = (
    f"WITH {_typed_ctes(_SATS)}\n"
    + "\nUNION ALL\n".join(
        f"SELECT {_q(t)} AS table_name, upper(trim(cim_oe_id)) AS oe, count(*) AS rows_checked, "
        "count_if((epoch_us(cim_load_from_ts) - epoch_us(biz_eff_from_ts)) / 86400e6 > 180) AS late_rows, "
        "max((epoch_us(cim_load_from_ts) - epoch_us(biz_eff_from_ts)) / 86400e6) AS max_delay_days "
        f"FROM typed_{t} WHERE cim_load_from_ts IS NOT NULL AND biz_eff_from_ts IS NOT NULL GROUP BY 2"
        for t in _SATS
    )
)

TELEPHONY_KPIS = (
    f"WITH {_typed_ctes(['telephony_sat'])}, d AS (SELECT DISTINCT * FROM typed_telephony_sat WHERE call_date IS NOT NULL)\n"
    "SELECT upper(trim(cim_oe_id)) AS oe, call_date, service_number, count(*) AS calls, "
    "count_if(coalesce(call_answered_flag = 'Y', FALSE)) AS answered, "
    "count_if(coalesce(call_answered_flag = 'Y', FALSE)) / count(*) AS answer_rate, "
    r"avg(CASE WHEN regexp_full_match(call_ring_duration, '\d{2}:[0-5]\d:[0-5]\d') THEN "
    "CAST(split_part(call_ring_duration, ':', 1) AS INTEGER) * 3600 + CAST(split_part(call_ring_duration, ':', 2) AS INTEGER) * 60 "
    "+ CAST(split_part(call_ring_duration, ':', 3) AS INTEGER) END) AS avg_ring_seconds FROM d GROUP BY 1, 2, 3"
)

SURVEY_RATINGS_BY_MONTH = (
    f"WITH {_typed_ctes(['survey_sat'])}, d AS (SELECT DISTINCT * FROM typed_survey_sat WHERE date_of_submission IS NOT NULL "
    "AND trim(five_star_rating) IN ('1', '2', '3', '4', '5'))\n"
    "SELECT upper(trim(cim_oe_id)) AS oe, date_trunc('month', date_of_submission)::DATE AS month, count(*) AS responses, "
    "avg(CAST(trim(five_star_rating) AS INTEGER)) AS avg_rating, avg(CASE WHEN trim(five_star_rating) = '5' THEN 1.0 ELSE 0.0 END) "
    "AS five_star_share FROM d GROUP BY 1, 2"
)

HEAD_COUNTS_BY_MONTH = (
    f"WITH {_typed_ctes(['fte_sat'])}, d AS (SELECT DISTINCT * FROM typed_fte_sat WHERE biz_eff_from_ts IS NOT NULL "
    "AND biz_eff_from_ts >= TIMESTAMP '2019-01-01 00:00:00' AND biz_eff_from_ts < TIMESTAMP '2025-01-01 00:00:00')\n"
    "SELECT upper(trim(cim_oe_id)) AS oe, date_trunc('month', biz_eff_from_ts)::DATE AS month, "
    "coalesce(sum(CASE WHEN claims_internal_fte_count >= 0 THEN claims_internal_fte_count END), 0) AS internal_fte, "
    "coalesce(sum(CASE WHEN claims_external_fte_count >= 0 THEN claims_external_fte_count END), 0) AS external_fte, "
    "coalesce(sum(CASE WHEN claims_voluntarily_leavers_count >= 0 THEN claims_voluntarily_leavers_count END), 0) AS leavers, "
    "count(DISTINCT bk) AS units FROM d GROUP BY 1, 2"
)

DAILY_QUALITY_COUNTS = (
    f"WITH {CODES_CTE}, {_typed_ctes(['clm_part_sat'])}\n"
    f"SELECT CAST(t.cim_load_from_ts AS DATE) AS day, count(*) AS rows, count_if({any_bad_sql(SUITES['clm_part_sat'])}) "
    "AS failing_rows FROM typed_clm_part_sat t WHERE t.cim_load_from_ts IS NOT NULL GROUP BY 1"
)
DISTINCT_CLAIM_PARTS = "SELECT DISTINCT * FROM clm_part_sat"
_CANON = {t: t for t in ENTITY_TABLES}
PUBLISHED_FOLDERS = "\nUNION ALL\n".join(
    f"SELECT {_q(z)} AS zone, {_q(t)} AS table_name, {_q(_CANON[t])} AS canonical, "
    f"'lake/{z}/de/{_CANON[t]}/20250115093000-{t}/' AS path, count(*) AS row_count FROM {t} HAVING count(*) > 0"
    for z in ("dq_passed", "clean")
    for t in ENTITY_TABLES
)

RULE_FAILURE_RATES = (
    f"WITH {CODES_CTE}, {_typed_ctes(ENTITY_TABLES)}\n"
    + "\nUNION ALL\n".join(
        f"SELECT {_q(t)} AS table_name, {_q(c)} AS field_name, {_q(rule_sql(c, k, r)[2])} AS error_type, "
        f"count(*) AS row_count, count_if({rule_sql(c, k, r)[0]}) AS failing_rows, "
        f"count_if({rule_sql(c, k, r)[0]}) / count(*) AS failure_rate FROM typed_{t} t"
        for t in ENTITY_TABLES
        for c, k, r in parse_rules(SUITES[t])
    )
)
