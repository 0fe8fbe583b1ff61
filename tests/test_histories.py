"""Reports over time against plain loops, on small tables made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablegate.operators import development, repair, sorted_groups, submissions, versions
from tablegate.plans import consolidation
from tablegate.plans.workspace import run_folder


def test_previous_rows_are_found_across_partitions(spark):
    chance = random.Random(4)
    rows = [(chance.choice(["hot", "hot", "hot", "b", None]), i, chance.choice([None, "x", "y"])) for i in range(600)]
    found = sorted_groups.with_previous(spark.createDataFrame(rows, "g string, i long, v string"), ["g"], ["i"], ["v"]).collect()
    seen, want = {}, set()
    for g, i, v in rows:
        before = seen.setdefault(g, [])
        want.add((g, i, v, len(before) + 1, (before[-1],) if before else None))
        before.append(v)
    assert {(r["g"], r["i"], r["v"], r["position"], r["previous"] and tuple(r["previous"])) for r in found} == want


def test_running_totals_over_all_rows_number_them(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"))
    found = sorted_groups.running_totals(rows, [], ["v"], {"no": F.lit(1)}, {"mixed": F.col("v")}).orderBy("v").collect()
    assert [r["no"] for r in found] == list(range(1, 1001))
    assert found[-1]["mixed"] == 0 and found[4]["mixed"] == 0 ^ 1 ^ 2 ^ 3 ^ 4


def test_change_log_of_a_claim_with_very_many_versions(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [("big", start + dt.timedelta(hours=i), None, None, str(i // 3)) for i in range(900)] + [(None, start, None, None, "1")]
    df = spark.createDataFrame(rows, "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp, cim_last_modification_ts timestamp, v string")
    found = versions.change_log(df.union(df), ["v"]).orderBy("version_no").collect()
    assert [(r["version_no"], r["old_value"], r["new_value"]) for r in found] == [(3 * k + 1, str(k - 1), str(k)) for k in range(1, 300)]


def test_triangle_equals_a_loop_over_years(spark):
    chance = random.Random(8)
    claims = [(f"C{i}", chance.choice(["de", " DE", "FR", None]), chance.choice([None, dt.date(chance.randrange(2018, 2027), 5, 1)])) for i in range(40)]
    links = [(f"C{chance.randrange(45)}", f"P{chance.randrange(60)}") for _ in range(90)]
    parts = [
        (f"P{chance.randrange(70)}", dt.datetime(chance.randrange(2017, 2027), 12, 31, 23, 59, 59), None, None,
         chance.choice([None, float("nan"), 10.25, 1e17, 300.5]), chance.choice([None, 5.0]), None)
        for _ in range(300)
    ]
    # One version a year and part, so that no tie needs a rule here.
    parts = list({(p[0], p[1]): p for p in parts}.values())
    columns = "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp, cim_last_modification_ts timestamp, settlement_amount double, recovery_amount double, salvage_amount double"
    found = development.loss_triangle(
        spark.createDataFrame(claims, "bk string, cim_oe_id string, loss_date date"),
        spark.createDataFrame([*links, *links, (None, "P1")], "bk_claim string, bk_claim_part string"),
        spark.createDataFrame(parts, columns), 2024,
    )
    want = {}
    for year in range(2018, 2025):
        effective = {}
        for part in sorted(parts, key=lambda p: p[1]):
            if part[1].year <= year:
                effective[part[0]] = sum(s * (a if a and a == a else 0) for s, a in ((1, part[4]), (-1, part[5])))
        for bk, oe, lost in claims:
            if lost and lost.year <= year:
                cell = want.setdefault((oe and oe.strip().upper(), lost.year, year - lost.year), [0, []])
                values = [effective[p] for c, p in set(links) if c == bk and p in effective]
                cell[0] += bool(values)
                cell[1] += values
    got = {tuple(r)[:3]: (r["claims"], r["incurred"]) for r in found.collect()}
    assert got == {k: (n, pytest.approx(sum(v), rel=1e-12)) for k, (n, v) in want.items()}


def test_duplicate_claims_equal_all_pairs(spark):
    chance = random.Random(6)
    claims = [(f"C{i:03d}", chance.choice([None, dt.date(2020, 1, 1) + dt.timedelta(chance.randrange(60))])) for i in range(120)]
    links = [(f"C{i:03d}", "FLEET") for i in range(0, 120, 2)] + [(f"C{chance.randrange(130):03d}", f"P{chance.randrange(25)}") for _ in range(200)]
    links += [(f"C{i:03d}", "POL-UNKNOWN") for i in range(120)] + [(None, "P1"), ("C001", None)]
    found = development.duplicate_claims(
        spark.createDataFrame(claims, "bk string, loss_date date"), spark.createDataFrame(links + links[:50], "bk_claim string, bk_policy string")
    )
    policies = {}
    for claim, policy in links:
        if claim and policy and policy != "POL-UNKNOWN":
            policies.setdefault(claim, set()).add(policy)
    want = {
        (a, b, abs((x - y).days), len(policies[a] & policies[b]))
        for a, x in claims for b, y in claims
        if a < b and x and y and abs((x - y).days) <= 3 and policies.get(a, set()) & policies.get(b, set())
    }
    assert want and {tuple(r) for r in found.collect()} == want


def test_passes_count_only_after_the_submission_and_with_a_real_stamp(spark):
    at = dt.datetime(2024, 3, 5, 12, 0, 0)
    stored = [(f"h{i}", "de", s, at, dt.date(2024, 2, 1)) for i, s in enumerate(["same", "later", "never", "odd-name", "x"])]
    folders = [
        ("r/dq_passed/de/hub/20240305120000-same/", True), ("r/dq_passed/de/hub/20240305120001-later/", True),
        ("r/dq_passed/de/hub/20240309120001-later/", True), ("r/clean/de/hub/20240306000000-never/", True),
        ("r/dq_passed/de/hub/20240231000000-never/", True), ("r/dq_passed/DE/hub/20240306000000-never/", True),
        ("r/dq_passed/de/hub/20240306000000-never/", False), ("r/dq_passed/de/hub/20240306000000-odd-name/", True),
        ("r/dq_passed/de/a/b/20240306000000-x/", True), (None, True),
    ]
    found = submissions.submission_history(
        spark.createDataFrame(stored, "hk string, oe_short_name string, source string, load_timestamp timestamp, reporting_period date"),
        spark.createDataFrame([("h1",), ("h1",), (None,), ("unknown",)], "hk_submission string"),
        spark.createDataFrame(folders, "path string, complete boolean"),
    )
    got = {r["source"]: (r["error_count"], r["later_passed"], r["passed_at"]) for r in found.collect()}
    none = (0, False, None)
    assert got == {"same": none, "never": none, "x": none, "later": (2, True, dt.datetime(2024, 3, 5, 12, 0, 1)), "odd-name": (0, True, dt.datetime(2024, 3, 6))}


def test_repairs_are_logged_and_final(spark):
    rows = spark.createDataFrame([("a", "de ", " x", "Y"), ("b", "FR", " x", None), ("b", "FR", " x", None), (None, None, " x", "Z")], "bk string, cim_oe_id string, c string, d string")
    known = spark.createDataFrame([("c", "DE", " x", "X"), ("d", "DE", "Y", "y"), ("c", "FR", " x", None)], "column_name string, oe string, value string, suggestion string")
    once = repair.with_repairs(rows, known, ["c", "d"]).cache()
    assert sorted(map(tuple, once.drop("repairs").collect()), key=str) == sorted([("a", "de ", "X", "y"), ("b", "FR", " x", None), ("b", "FR", " x", None), (None, None, " x", "Z")], key=str)
    assert {tuple(r) for r in repair.repair_log(once).collect()} == {("a", "c", " x", "X"), ("a", "d", "Y", "y")}
    assert repair.repair_log(repair.with_repairs(once.drop("repairs"), known, ["c", "d"])).count() == 0


def test_folders_are_merged_once_even_after_a_stop(spark, monkeypatch):
    root = run_folder(spark, "test_consolidation")

    def deliver(stamp: str, n: int):
        rows = spark.range(n).select("id", F.when(F.col("id") > 0, F.lit("2024-02-03")).cast("timestamp").alias("cim_load_from_ts"))
        rows.write.parquet(f"{root}clean/de/claims_hub/{stamp}-claims_hub")

    def merged() -> int:
        return consolidation.consolidate(spark, root + "clean/", root + "merged/")["claims_hub"].read().count()

    deliver("20240101000000", 5)
    assert merged() == 5 == merged()
    deliver("20240201000000", 7)
    with monkeypatch.context() as stopped:
        # The rows are written, but the list of their folders is not.
        stopped.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            consolidation.ConsolidatedTable(spark, root + "merged/claims_hub").merge([f"{root}clean/de/claims_hub/20240201000000-claims_hub/"])
    assert merged() == 12 == merged()
    counts = consolidation.rows_by_load_month(consolidation.consolidate(spark, root + "clean/", root + "merged/"))
    assert {tuple(r) for r in counts.collect()} == {("claims_hub", None, None, 2), ("claims_hub", 2024, 2, 10)}
