"""The delivery gate, ledgers, save modes and streams on tables built in the tests."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tablegate.operators.codes import CodeContext, load_reference_codes
from tablegate.plans import delivery
from tablegate.sources import files, ledger
from tablegate.streaming import stream_jobs as SJ

HUB = "bk string, cim_src_sys_id string, cim_oe_id string, cim_invalid_ts string, cim_load_from_ts string"
LINK = "bk_claim string, bk_policy string, cim_src_sys_id string, cim_oe_id string, cim_load_from_ts string, cim_invalid_ts string"
CODES = "global_ref_data_name string, loc_code string, oe_name_short string"
TS = "2024-01-05 10:00:00"


@pytest.fixture
def root(tmp_path):
    return str(tmp_path) + "/"


def make_job(spark, root, tables, mode=delivery.REJECT_DATASET, **kw):
    codes = CodeContext.from_table(spark.createDataFrame([("claim_status", "OPE", "DE")], CODES))
    return delivery.DeliveryJob(
        tables=tables, codes=codes, oe="de", run_date="2025-01-15", lake_root=root + "lake/",
        ledger_root=root + "ledger/", work_root=root + "work/", mode=mode, stamp="20250115093000", **kw,
    )


def good_hub(spark):
    return spark.createDataFrame([("K1", "S1", "DE", None, TS), ("K2", "S1", "DE", None, TS)], HUB)


def bad_links(spark):
    return spark.createDataFrame([("K1", "P1", "S1", "DE", TS, None), ("K2", None, "S1", "DE", None, None)], LINK)


def test_one_bad_table_blocks_every_publication(spark, root):
    job = make_job(spark, root, {"claims_hub": good_hub(spark), "policy_lnk": bad_links(spark)})
    outcome = job.run()
    v = {r["table_name"]: tuple(r) for r in outcome.verdicts().collect()}
    assert outcome.status == "failed"
    assert v["claims_hub"] == ("claims_hub", 2, 0, True, False)
    assert v["policy_lnk"] == ("policy_lnk", 2, 2, False, False)
    assert files.target_state(spark, root + "lake/dq_passed") == "absent"
    assert spark.read.parquet(root + "ledger/error_log").count() == 2
    subs = spark.read.parquet(root + "ledger/submissions").collect()
    assert [s["source"] for s in subs] == ["policy_lnk"]
    with pytest.raises(delivery.DeliveryRejected):
        make_job(spark, root + "again/", {"policy_lnk": bad_links(spark)}).run_or_raise()


def test_passing_delivery_publishes_both_zones(spark, root):
    outcome = make_job(spark, root, {"H_CLAIM": good_hub(spark)}).run()
    assert outcome.status == "succeeded"
    for zone in delivery.ZONES:
        path = delivery.publication_path(root + "lake/", zone, "de", "claims_hub", "20250115093000", "H_CLAIM")
        assert spark.read.parquet(path).count() == 2
    assert files.target_state(spark, root + "ledger/submissions") == "absent"


def test_unroutable_name_is_rejected_before_any_write(spark, root):
    job = make_job(spark, root, {"claims_hub ": good_hub(spark)})
    with pytest.raises(delivery.UnroutableTable):
        job.run()
    assert files.target_state(spark, root + "work") == "absent"


def test_report_only_publishes_failing_tables(spark, root):
    outcome = make_job(spark, root, {"policy_lnk": bad_links(spark)}, mode=delivery.REPORT_ONLY).run()
    assert outcome.status == "succeeded"
    assert [r.published for r in outcome.results] == [True]


def test_skip_row_publishes_only_clean_rows(spark, root):
    outcome = make_job(spark, root, {"policy_lnk": bad_links(spark)}, mode=delivery.SKIP_ROW).run()
    split = outcome.row_split().first()
    assert (split["row_count"], split["accepted_rows"], split["rejected_rows"]) == (2, 1, 1)
    path = delivery.publication_path(root + "lake/", "clean", "de", "policy_lnk", "20250115093000", "policy_lnk")
    assert [r["bk_claim"] for r in spark.read.parquet(path).collect()] == ["K1"]
    q = root + "lake/quarantine/de/policy_lnk/20250115093000-policy_lnk/"
    assert spark.read.parquet(q + "rows").count() == 1
    assert spark.read.parquet(q + "violations").count() == 2


def test_skip_row_counts_rows_and_violations_while_writing_them(spark, root, monkeypatch):
    states = "bk string, lc_claim_status_cd string, cim_oe_id string"
    policy = HUB + ", biz_eff_from_ts string, cim_last_modification_ts string, policy_identifier string, lc_sales_channel_cd string"
    tables = {
        "policy_lnk": bad_links(spark).unionByName(bad_links(spark)),
        "claims_hub": good_hub(spark),
        "H_CLAIM": spark.createDataFrame([], HUB),
        "claims_sat": spark.createDataFrame([("K1", "OPE", "DE"), (None, None, None)], states),
        "policy_sat": spark.createDataFrame([("P1", "S1", "DE", None, TS, TS, TS, "N1", None)], policy),
    }
    job = make_job(spark, root, tables, mode=delivery.SKIP_ROW)

    def read_again(self):
        raise AssertionError("a written table was read again to count it")

    with monkeypatch.context() as m:
        for action in ("count", "collect"):
            m.setattr(type(tables["claims_hub"]), action, read_again)
        job.check()
    got = {r.table_name: (r.row_count, r.accepted_rows, r.violation_count) for r in job._results}
    # The claim table lacks columns that its rules need, so none of its rows is accepted.
    unusable = got.pop("claims_sat")
    assert unusable[:2] == (2, 0) and unusable[2] == spark.read.parquet(root + "work/violations/table_name=claims_sat").count() > 0
    assert got == {"policy_lnk": (4, 2, 4), "claims_hub": (2, 2, 0), "H_CLAIM": (0, 0, 0), "policy_sat": (1, 1, 0)}


def test_rerun_appends_errors_but_never_submissions(spark, root):
    tables = {"policy_lnk": bad_links(spark)}
    make_job(spark, root, tables).run()
    make_job(spark, root, tables, publish_mode=files.OVERWRITE_IF_INCOMPLETE).run()
    assert spark.read.parquet(root + "ledger/submissions").count() == 1
    assert spark.read.parquet(root + "ledger/error_log").count() == 4


def test_submission_key_and_period(spark):
    counts = spark.createDataFrame([("claims_hub", 3)], "source string, num_rows bigint")
    jan = delivery.submission_rows(counts, "de", "2025-01-15").first()
    import hashlib

    assert jan["reporting_period"] == dt.date(2024, 12, 1)
    assert jan["hk"] == hashlib.md5(b"de~claims_hub~Sun Dec 01 00:00:00 UTC 2024").hexdigest()
    assert jan["organization_id"] == 2 and jan["functional_area_id"] == 1
    feb = delivery.submission_rows(counts, "xx", "2024-02-29").first()
    assert feb["reporting_period"] == dt.date(2024, 1, 1) and feb["organization_id"] == -1


def test_submissions_append_skips_stored_keys(spark, root):
    counts = spark.createDataFrame([("a", 1), ("b", 2)], "source string, num_rows bigint")
    early = delivery.submission_rows(counts.where("source = 'a'"), "de", "2025-01-15", clock="2025-01-01 00:00:00")
    ledger.append_submissions(early, root + "subs")
    batch = delivery.submission_rows(counts, "de", "2025-01-15")
    ledger.append_submissions(batch, root + "subs")
    ledger.append_submissions(batch.unionByName(batch), root + "subs")
    got = {r["source"]: r["load_timestamp"] for r in spark.read.parquet(root + "subs").collect()}
    assert set(got) == {"a", "b"} and got["a"] == dt.datetime(2025, 1, 1)


def test_oe_from_paths(spark):
    paths = ["s3a://x/raw_parquet/de/t/t.parquet", "x/raw_parquet/DE/t/raw_parquet/fr/t.json", "/mnt/t.csv",
             "x/raw_parquet/dee/t", "x/raw_parquet/it/a/raw_parquet/es/b"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [(r["oe"], r["organization_id"]) for r in delivery.resolve_oe(df).collect()]
    assert got == [("de", 2), ("fr", 1), (None, -1), (None, -1), ("it", 6)]


def test_reference_codes_of_one_oe(spark):
    table = spark.createDataFrame([
        ("loss_type", "MAD", " de "), ("loss_type", "MAD", "DE"), ("loss_type", "FIR", "GER"), ("loss_type", None, "DE"),
        ("loss_type", "STO", "FR"), ("unknown_domain", "X", "DE"), ("claim_status", "OPE ", "DE")], CODES)
    got = sorted(tuple(r) for r in load_reference_codes(table, "Ger").collect())
    assert got == [("claim_status", "OPE "), ("loss_type", "FIR"), ("loss_type", "MAD")]


@pytest.mark.parametrize("mode, state, result", [
    ("error_if_exists", "absent", "written"), ("error_if_exists", "complete", "error"),
    ("error_if_exists", "incomplete", "error"), ("overwrite", "complete", "written"),
    ("overwrite_if_incomplete", "complete", "kept"), ("overwrite_if_incomplete", "incomplete", "written"),
])
def test_save_modes(spark, root, mode, state, result):
    df = spark.range(5)
    target = root + "t"
    if state != "absent":
        spark.range(7).write.parquet(target)
        if state == "incomplete":
            fs, p = files.fs_path(spark, target)
            fs.delete(p.suffix("/_SUCCESS"), False)
    try:
        got = files.save_table(df, target, "parquet", mode)
    except files.TargetExists:
        got = "error"
    assert got == result
    assert spark.read.parquet(target).count() == (5 if result == "written" else 7)


def test_csv_round_trip_keeps_blanks_and_quotes(spark, root):
    # Made-up values for the test: blanks, quotes, a comma, a line break and Unicode.
    data = [("a", " x ", 1.5, dt.datetime(2021, 1, 2, 3, 4, 5, 678901)), ("b", 'say "hi", ok', None, None),
            ("c", "line\nbreak", float("nan"), None), ("d", "ünï", -0.0, None), ("e", None, 1e16, None)]
    df = spark.createDataFrame(data, "k string, v string, x double, t timestamp")
    files.save_csv(df, root + "csv")
    back = files.load_csv(spark, root + "csv", schema=df.schema, normalize=False)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def _write_batches(spark, folder, frames):
    for i, f in enumerate(frames):
        f.write.parquet(f"{folder}/batch={i:03d}")


def test_stream_resumes_without_loss_or_duplicates(spark, root, data_root):
    src = spark.read.parquet(f"{data_root}/odd/clm_part_sat.parquet")
    parts = src.randomSplit([1.0, 1.0, 1.0], seed=3)
    codes = CodeContext.from_table(spark.read.parquet(f"{data_root}/odd/ref_codes.parquet"))
    inbox = root + "inbox"
    paths = SJ.StreamPaths.under(root + "violations")
    dedup = SJ.StreamPaths.under(root + "dedup")
    counts = SJ.StreamPaths.under(root + "counts")
    for step in range(3):
        parts[step].write.parquet(f"{inbox}/part-{step}")
        stream = SJ.read_stream(spark, inbox + "/*", src.schema, max_files=2)
        SJ.run_to_files(SJ.violations(stream, "clm_part_sat", codes), paths)
        SJ.run_to_files(SJ.distinct_rows(SJ.read_stream(spark, inbox + "/*", src.schema)), dedup)
        SJ.run_snapshots(SJ.daily_counts(SJ.read_stream(spark, inbox + "/*", src.schema), "clm_part_sat", codes), counts)
    from tablegate.operators.normalize import normalize
    from tablegate.operators.validate import run_checks
    from tablegate.plans import catalog

    batch = run_checks(normalize(src), catalog.SUITES["claim_part_sat"], "bk", codes)
    streamed = SJ.read_output(spark, paths, batch.schema)
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    assert SJ.read_output(spark, dedup, src.schema).count() == src.distinct().count()
    snap = {r["day"]: (r["rows"], r["failing_rows"]) for r in SJ.latest_snapshot(spark, counts, "day date, rows bigint, failing_rows bigint").collect()}
    typed = normalize(src).where(F.col("cim_load_from_ts").isNotNull())
    assert sum(v[0] for v in snap.values()) == typed.count()


def test_distinct_rows_stream_on_rocksdb_state_survives_restarts(spark, root, data_root):
    src = spark.read.parquet(f"{data_root}/odd/clm_part_sat.parquet")
    parts = src.randomSplit([1.0, 1.0], seed=5)
    inbox = root + "inbox"
    dedup = SJ.StreamPaths.under(root + "dedup")
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        # The second delivery repeats the first one's rows, so a restart that
        # forgot the stored digests would write them again.
        for step, frame in enumerate([parts[0], parts[1].unionByName(parts[0])]):
            frame.write.parquet(f"{inbox}/part-{step}")
            SJ.run_to_files(SJ.distinct_rows(SJ.read_stream(spark, inbox + "/*", src.schema)), dedup)
    finally:
        spark.conf.set(key, before)
    out = SJ.read_output(spark, dedup, src.schema)
    assert out.count() == out.distinct().count() == src.distinct().count()
    state_files = [f for _, _, names in os.walk(dedup.checkpoint + "/state") for f in names]
    assert any(f.endswith(".zip") for f in state_files)


def test_rerun_after_a_stop_while_publishing_writes_only_what_is_incomplete(spark, root):
    make_job(spark, root, {"H_CLAIM": good_hub(spark)}).run()
    done, stopped = (delivery.publication_path(root + "lake/", z, "de", "claims_hub", "20250115093000", "H_CLAIM") for z in delivery.ZONES)
    os.remove(stopped + "_SUCCESS")
    before = [set(os.listdir(p)) for p in (done, stopped)]
    outcome = make_job(spark, root, {"H_CLAIM": good_hub(spark)}, publish_mode=files.OVERWRITE_IF_INCOMPLETE).run()
    assert outcome.status == "succeeded"
    assert set(os.listdir(done)) == before[0]
    assert files.target_state(spark, stopped) == "complete" and not any(f.endswith(".parquet") for f in before[1] & set(os.listdir(stopped)))
    assert spark.read.parquet(stopped).count() == 2


def test_session_zone_with_clock_changes_is_refused_before_any_write(spark, root):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        with pytest.raises(delivery.UnsafeTimeZone):
            make_job(spark, root, {"H_CLAIM": good_hub(spark)}).run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert os.listdir(root) == []


def test_large_csv_splits_when_rows_are_single_lines(spark, root):
    spark.range(50_000).select(F.concat(F.lit("key-"), "id").alias("bk")).coalesce(1).write.option("header", True).csv(root + "csv")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        parts = [files.load_csv(spark, root + "csv", one_line_rows=one) for one in (False, True)]
        assert parts[0].rdd.getNumPartitions() == 1 < parts[1].rdd.getNumPartitions()
        assert parts[1].distinct().count() == 50_000
    finally:
        spark.conf.set(key, before)
