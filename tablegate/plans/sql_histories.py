"""Plain-SQL statements, for DuckDB, of the reports that follow claims and deliveries over time.

Like ``sql_equivalents``, each constant states one report over views named as
the delivered tables, in a form independent of the Spark plan.
"""

from __future__ import annotations

from tablegate.plans.sql_equivalents import (
    CLAIM_PART_CODE_SUGGESTIONS,
    CLAIM_TOTALS,
    CURRENT_CLAIMS,
    CURRENT_POLICIES,
    ENTITY_TABLES,
    MANIFEST_OES,
    MANIFEST_ROUTES,
    TABLE_COLUMNS,
    typed_select,
)

LOSS_TRIANGLE = f"""
WITH claims AS (
    SELECT bk, upper(trim(cim_oe_id)) AS oe, year(loss_date) AS loss_year FROM ({CURRENT_CLAIMS}) WHERE loss_date IS NOT NULL
), pairs AS (
    SELECT DISTINCT bk_claim, bk_claim_part FROM clm_part_lnk WHERE bk_claim IS NOT NULL AND bk_claim_part IS NOT NULL
), versions AS (SELECT * FROM ({typed_select("clm_part_sat")}) WHERE biz_eff_from_ts IS NOT NULL),
year_ends AS (SELECT CAST(y AS INTEGER) AS y FROM range(1800, 2025) t(y)),
in_effect AS (
    SELECT y, bk, coalesce(CASE WHEN NOT isnan(settlement_amount) THEN settlement_amount END, 0)
        - coalesce(CASE WHEN NOT isnan(recovery_amount) THEN recovery_amount END, 0)
        - coalesce(CASE WHEN NOT isnan(salvage_amount) THEN salvage_amount END, 0) AS value
    FROM year_ends JOIN versions ON year(biz_eff_from_ts) <= y
    WHERE y >= (SELECT min(loss_year) FROM claims)
    QUALIFY row_number() OVER (PARTITION BY y, bk ORDER BY biz_eff_from_ts DESC, cim_load_from_ts DESC NULLS LAST,
        cim_last_modification_ts DESC NULLS LAST, {", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in TABLE_COLUMNS["clm_part_sat"].split())}) = 1
), cells AS (
    SELECT c.oe, c.loss_year, e.y, count(DISTINCT c.bk) AS claims, CAST(sum(CAST(CAST(e.value AS VARCHAR) AS DECIMAL(38, 6))) AS DOUBLE) AS incurred
    FROM claims c JOIN pairs p ON p.bk_claim = c.bk JOIN in_effect e ON e.bk = p.bk_claim_part AND e.y >= c.loss_year GROUP BY ALL
)
SELECT g.oe, CAST(g.loss_year AS INTEGER) AS loss_year, CAST(y.y - g.loss_year AS INTEGER) AS development_year,
    coalesce(claims, 0) AS claims, coalesce(incurred, 0) AS incurred
FROM (SELECT DISTINCT oe, loss_year FROM claims) g JOIN year_ends y ON y.y >= g.loss_year
LEFT JOIN cells ON cells.oe IS NOT DISTINCT FROM g.oe AND cells.loss_year = g.loss_year AND cells.y = y.y
"""

DUPLICATE_CLAIMS = f"""
WITH losses AS (
    SELECT DISTINCT c.bk, l.bk_policy, c.loss_date FROM ({CURRENT_CLAIMS}) c JOIN policy_lnk l ON l.bk_claim = c.bk
    WHERE c.loss_date IS NOT NULL AND l.bk_policy <> 'POL-UNKNOWN'
)
SELECT a.bk AS bk_claim_a, b.bk AS bk_claim_b, CAST(abs(a.loss_date - b.loss_date) AS INTEGER) AS days_apart, count(*) AS shared_policies
FROM losses a JOIN losses b ON a.bk_policy = b.bk_policy AND a.bk < b.bk AND abs(a.loss_date - b.loss_date) <= 3 GROUP BY ALL
"""

SUBMISSION_HISTORY = r"""
WITH folders AS (
    SELECT regexp_extract(path, '/dq_passed/([^/]*)/[^/]*/(\d{14})-([^/]*)/$', ['oe', 'stamp', 'source']) AS f FROM published_folders WHERE complete
), passed AS (
    SELECT f.oe AS oe, f.source AS source, try_strptime(f.stamp || '+00', '%Y%m%d%H%M%S%z') AS passed_at FROM folders WHERE f.stamp <> ''
)
SELECT s.hk, s.oe_short_name, s.source, s.reporting_period, (SELECT count(*) FROM dq_error e WHERE e.hk_submission = s.hk) AS error_count,
    min(p.passed_at) IS NOT NULL AS later_passed, min(p.passed_at) AS passed_at
FROM dq_submission_info s LEFT JOIN passed p ON p.oe = s.oe_short_name AND p.source = s.source AND p.passed_at > s.load_timestamp
GROUP BY ALL
"""

VIOLATION_CARRYOVER = """
WITH s AS (
    SELECT *, lag(hk) OVER w AS before, lag(reporting_period) OVER w AS previous_period FROM dq_submission_info
    WINDOW w AS (PARTITION BY oe_short_name, source ORDER BY reporting_period, load_timestamp, hk)
), v AS (SELECT DISTINCT hk_submission AS hk, {'a': identifier, 'b': field_name, 'c': error_text} AS said FROM dq_error)
SELECT hk, oe_short_name, source, reporting_period, previous_period,
    (SELECT count(*) FROM v WHERE v.hk = s.hk AND NOT EXISTS (FROM v o WHERE o.hk = s.before AND o.said = v.said)) AS new_violations,
    (SELECT count(*) FROM v WHERE v.hk = s.hk AND EXISTS (FROM v o WHERE o.hk = s.before AND o.said = v.said)) AS persisting_violations,
    (SELECT count(*) FROM v WHERE v.hk = s.before AND NOT EXISTS (FROM v o WHERE o.hk = s.hk AND o.said = v.said)) AS resolved_violations
FROM s
"""

MISSING_MONTHS = f"""
WITH files AS (
    SELECT o.oe, r.canonical, f.delivered_at, CAST(date_trunc('month', f.delivered_at) AS DATE) AS month FROM delivery_files f
    JOIN ({MANIFEST_OES}) o USING (file_id) JOIN ({MANIFEST_ROUTES}) r USING (file_id) WHERE o.oe IS NOT NULL AND r.canonical IS NOT NULL
), months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS missing_month FROM files)
SELECT f.oe, f.canonical, m.missing_month, max(f.delivered_at) AS last_delivered_at FROM files f JOIN months m ON f.month < m.missing_month
WHERE NOT EXISTS (FROM files g WHERE g.oe = f.oe AND g.canonical = f.canonical AND g.month = m.missing_month) GROUP BY ALL
"""

_CLAIM_COLUMNS = TABLE_COLUMNS["claims_sat"].split()
_LOGGED = _CLAIM_COLUMNS[_CLAIM_COLUMNS.index("claim_identifier") :]
CLAIM_CHANGES = f"""
WITH v AS (
    SELECT *, row_number() OVER w AS no FROM (SELECT DISTINCT * FROM ({typed_select("claims_sat")}) WHERE bk IS NOT NULL)
    WINDOW w AS (PARTITION BY bk ORDER BY biz_eff_from_ts NULLS FIRST, cim_load_from_ts NULLS FIRST, cim_last_modification_ts NULLS FIRST,
        {", ".join(f"CAST({c} AS VARCHAR) NULLS FIRST" for c in _CLAIM_COLUMNS)})
)
""" + " UNION ALL ".join(
    f"SELECT b.bk, CAST(b.no AS INTEGER) AS version_no, '{c}' AS column_name, b.biz_eff_from_ts AS effective_from, CAST(a.{c} AS VARCHAR) AS old_value, "
    f"CAST(b.{c} AS VARCHAR) AS new_value FROM v a JOIN v b ON a.bk = b.bk AND b.no = a.no + 1 WHERE a.{c} IS DISTINCT FROM b.{c}"
    for c in _LOGGED
)

CLAIMS_MART = f"""
WITH policies AS (
    SELECT bk_claim, count(*) AS policies, CASE WHEN count(DISTINCT lc_sales_channel_cd) = 1 THEN max(lc_sales_channel_cd) END AS sales_channel
    FROM (SELECT DISTINCT bk_claim, bk_policy FROM policy_lnk WHERE bk_policy IS NOT NULL) l LEFT JOIN ({CURRENT_POLICIES}) p ON p.bk = l.bk_policy GROUP BY ALL
)
SELECT c.bk, upper(trim(c.cim_oe_id)) AS oe, c.lc_claim_status_cd, c.loss_date, c.claim_open_date, c.claim_close_date, coalesce(t.parts, 0) AS parts,
    coalesce(t.settlement_total, 0) AS settlement_total, coalesce(t.net_incurred, 0) AS net_incurred, coalesce(p.policies, 0) AS policies, p.sales_channel
FROM ({CURRENT_CLAIMS}) c LEFT JOIN ({CLAIM_TOTALS}) t ON t.bk_claim = c.bk LEFT JOIN policies p ON p.bk_claim = c.bk
"""

_CODED = ("lc_settlement_type_cd", "lc_loss_type_cd", "lc_business_area_cd", "lc_line_of_business_cd", "lc_product_line_cd", "lc_customer_segment_cd")
REPAIRED_CLAIM_PARTS = (
    f"WITH s AS MATERIALIZED ({CLAIM_PART_CODE_SUGGESTIONS})\nSELECT r.* REPLACE ("
    + ", ".join(f"coalesce(s{i}.suggestion, r.{c}) AS {c}" for i, c in enumerate(_CODED))
    + f") FROM ({typed_select('clm_part_sat')}) r "
    + " ".join(
        f"LEFT JOIN s s{i} ON s{i}.column_name = '{c}' AND s{i}.oe = upper(trim(r.cim_oe_id)) AND s{i}.value = r.{c}" for i, c in enumerate(_CODED)
    )
)

ROWS_BY_LOAD_MONTH = " UNION ALL ".join(
    f"SELECT '{t}' AS canonical, CAST(year(cim_load_from_ts) AS INTEGER) AS load_year, CAST(month(cim_load_from_ts) AS INTEGER) AS load_month, "
    f"count(*) AS row_count FROM ({typed_select(t)}) GROUP BY ALL"
    for t in ENTITY_TABLES
)
