"""Operators on empty tables: they return empty (or zero-count) results, never fail."""

from tablegate.operators import claims, graph, integrity, profiling, versions
from tablegate.operators.codes import CodeContext
from tablegate.operators.normalize import normalize
from tablegate.operators.ranks import exact_medians
from tablegate.operators.validate import run_checks
from tablegate.plans import catalog, delivery, quality


def empty_like(spark, data_root, name):
    df = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
    return spark.createDataFrame([], df.schema)


def test_suites_and_rollups_on_empty_tables(spark, data_root):
    codes = CodeContext.from_table(spark.read.parquet(f"{data_root}/odd/ref_codes.parquet"))
    typed = {n: normalize(empty_like(spark, data_root, n)) for n in ("claims_hub", "clm_part_sat", "policy_lnk")}
    for name, df in typed.items():
        entity = catalog.ENTITIES[catalog.route_name(name)]
        assert run_checks(df, entity.rules, entity.identifier, codes).count() == 0
    verdicts = {r["table_name"]: (r["row_count"], r["violation_count"], r["passed"]) for r in quality.verdicts(typed, codes).collect()}
    assert set(verdicts.values()) == {(0, 0, True)}
    assert quality.rule_failure_rates(typed, codes).where("failing_rows <> 0").count() == 0
    profile = profiling.column_null_profile({n: empty_like(spark, data_root, n) for n in typed})
    assert profile.where("row_count <> 0").count() == 0 and profile.count() == sum(len(df.columns) for df in typed.values())


def test_versions_medians_and_components_on_empty_tables(spark, data_root):
    parts = normalize(empty_like(spark, data_root, "clm_part_sat"))
    assert versions.latest_versions(parts).count() == 0
    assert versions.validity_intervals(parts).count() == 0
    assert claims.amount_outliers(parts).count() == 0
    assert exact_medians(parts.select("bk", "settlement_amount"), ["bk"], "settlement_amount").count() == 0
    links = empty_like(spark, data_root, "policy_lnk")
    assert graph.claim_components(links).count() == 0
    assert integrity.orphan_policy_links(links, empty_like(spark, data_root, "policy_sat")).count() == 0


def test_gate_on_an_empty_delivery_table(spark, data_root, tmp_path):
    root = str(tmp_path) + "/"
    codes = CodeContext.from_table(spark.read.parquet(f"{data_root}/odd/ref_codes.parquet"))
    job = delivery.DeliveryJob(
        tables={"claims_hub": empty_like(spark, data_root, "claims_hub")}, codes=codes, oe="de",
        run_date="2025-01-15", lake_root=root + "lake/", ledger_root=root + "ledger/", work_root=root + "work/",
        stamp="20250115093000",
    )
    outcome = job.run()
    assert [tuple(r) for r in outcome.verdicts().collect()] == [("claims_hub", 0, 0, True, True)]
    assert outcome.status == "succeeded"
