"""Operators checked against brute-force versions on rows the tests build."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablegate.operators import claims, graph, integrity, profiling, versions
from tablegate.operators.ranks import exact_medians, placed_values


def test_exact_medians_with_a_hot_group(spark):
    rnd = random.Random(7)
    data = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]
    data += [(f"g{i % 7}", rnd.random() * 100) for i in range(400)]
    data += [(None, 1.0), (None, 4.0), ("single", 9.5)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_medians(df, ["g"], "v", partitions=5).collect()}
    want = {}
    for g in {d[0] for d in data}:
        want[g] = statistics.median([v for k, v in data if k == g])
    assert got.keys() == want.keys()
    for g in want:
        assert abs(got[g] - want[g]) < 1e-9, g


def test_top_per_group_matches_sorting(spark):
    rnd = random.Random(3)
    data = [(f"t{rnd.randint(0, 2)}", f"k{rnd.randint(0, 60)}") for _ in range(2000)]
    df = spark.createDataFrame(data, "t string, k string")
    counts = df.groupBy("t", F.col("k").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    got = profiling.top_per_group(
        counts, ["t"], [F.col("row_count").desc(), F.col("key_value").asc()], 10, salt_buckets=4, salt_of=F.col("key_value")
    )
    got = sorted((r["t"], r["rank"], r["key_value"], r["row_count"]) for r in got.collect())
    want = []
    for t in sorted({d[0] for d in data}):
        c = {}
        for tt, k in data:
            if tt == t:
                c[k] = c.get(k, 0) + 1
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want += [(t, i + 1, k, n) for i, (k, n) in enumerate(ranked)]
    assert got == sorted(want)


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, p in edges:
        parent[find(("c", c))] = find(("p", p))
    groups = {}
    for c, p in edges:
        groups.setdefault(find(("c", c)), (set(), set()))
        groups[find(("c", c))][0].add(c)
        groups[find(("c", c))][1].add(p)
    out = {}
    for claims, policies in groups.values():
        for c in claims:
            out[c] = (min(claims), len(claims), len(policies))
    return out


def test_claim_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(f"C{rnd.randint(0, 300):03d}", f"P{rnd.randint(0, 200):03d}") for _ in range(350)]
    edges += [(f"C{i:03d}", "FLEET") for i in range(400, 460)]  # one policy with many claims
    edges += [(f"C{i:03d}", f"P{i + 1000}") for i in range(500, 520)] + [(f"C{i + 1:03d}", f"P{i + 1000}") for i in range(500, 520)]
    rows = edges + [("C999", None), (None, "P999")]
    df = spark.createDataFrame(rows, "bk_claim string, bk_policy string")
    got = {r[0]: tuple(r[1:]) for r in graph.claim_components(df).collect()}
    assert got == _components(edges)


def test_component_rounds_leave_out_claims_with_one_policy(spark, monkeypatch):
    """A long chain takes many rounds; the many claims beside it must not go through each of them."""
    edges = [(f"C{i:05d}", f"P{i % 300}") for i in range(3000)]
    edges += [(f"C{i + d:05d}", f"P{i}") for i in range(5000, 5060) for d in (0, 1)]
    df = spark.createDataFrame(edges, "bk_claim string, bk_policy string")
    write, rows = DataFrameWriter.parquet, []

    def counted(writer, path, *args, **options):
        write(writer, path, *args, **options)
        rows.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    got = {r[0]: tuple(r[1:]) for r in graph.claim_components(df).collect()}
    assert got == _components(edges)
    assert sum(rows) < 4 * len(edges)


def test_components_on_delivered_links(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/policy_lnk.parquet")
    edges = [(r[0], r[1]) for r in df.select("bk_claim", "bk_policy").collect() if r[0] is not None and r[1] is not None]
    got = {r[0]: tuple(r[1:]) for r in graph.claim_components(df).collect()}
    assert got == _components(edges)


def _intervals_by_sorting(data, base):
    keep = sorted({d for d in data if d[0] is not None and d[1] is not None})
    want = []
    for k in sorted({d[0] for d in keep}):
        vs = sorted(
            [d for d in keep if d[0] == k],
            key=lambda d: (d[1], (d[2] is not None, d[2] or base), [(x is not None, str(x) if x is not None else "") for x in d]),
        )
        for i, d in enumerate(vs):
            nxt = vs[i + 1][1] if i + 1 < len(vs) else None
            want.append((k, i + 1, d[1], nxt, nxt is None))
    return sorted(want)


def test_validity_intervals_match_sorting(spark):
    base = dt.datetime(2021, 1, 1)
    data = []
    for k in range(3):
        for i in range(40):
            eff = base + dt.timedelta(hours=7 * (i % 13), days=i // 13)
            data.append((f"K{k}", eff, base + dt.timedelta(minutes=i % 3) if i % 5 else None, str(i % 4)))
    data += data[:5] + [(None, base, base, "x"), ("K9", None, base, "y")]
    df = spark.createDataFrame(data, "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp, v string")
    got = sorted(tuple(r) for r in versions.validity_intervals(df).collect())
    assert got == _intervals_by_sorting(data, base)


def test_validity_intervals_split_a_hot_key_across_partitions(spark):
    base = dt.datetime(2021, 3, 1)
    # One key holds most versions, all on one day, so its run covers several
    # whole partitions; small keys sit before and after it in the sort order.
    data = [("HOT", base + dt.timedelta(seconds=i // 2), base + dt.timedelta(seconds=i % 2), str(i)) for i in range(3000)]
    data += [(f"A{k}", base + dt.timedelta(days=i), None, "a") for k in range(20) for i in range(3)]
    data += [(f"Z{k}", base + dt.timedelta(hours=i), base, "z") for k in range(20) for i in range(4)]
    data += data[:7] + [("HOT", None, base, "x"), (None, base, base, "y")]
    df = spark.createDataFrame(data, "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp, v string")
    want = _intervals_by_sorting(data, base)
    got = sorted(tuple(r) for r in versions.validity_intervals(df, partitions=8).collect())
    assert got == want
    assert sum(1 for r in got if r[0] == "HOT" and r[4]) == 1


def test_validity_intervals_of_dates_far_away(spark):
    days = [dt.datetime(1600, 1, 1), dt.datetime(2300, 1, 1), dt.datetime(9999, 12, 31)]
    df = spark.createDataFrame([("K", d, None) for d in days], "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp")
    found = versions.validity_intervals(df)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.orderBy("version_no").collect()] == [
        ("K", 1, days[0], days[1], False), ("K", 2, days[1], days[2], False), ("K", 3, days[2], None, True)
    ]


def test_an_amount_that_most_rows_share_is_one_row_of_the_median(spark):
    df = spark.range(10_000).select(F.lit("g").alias("g"), F.when(F.col("id") % 10 < 6, 5.0).otherwise(F.col("id") * 1.0).alias("v"))
    sizes = [r["count"] for r in placed_values(df, ["g"], "v", partitions=8).groupBy("__pid").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2000
    assert exact_medians(df, ["g"], "v", partitions=8).first()["median"] == 5.0


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_outliers_meet_their_group_figures_without_moving_all_parts(spark, broadcast_limit):
    schema = "bk string, cim_oe_id string, lc_loss_type_cd string, settlement_amount double"
    data = [(f"A{i}", " de ", "MAD", 100.0 + i) for i in range(21)] + [("A-far", "DE", "MAD", 1e6)]
    data += [(f"N{i}", None, None, float(i)) for i in range(5)] + [("N-far", None, None, -900.0)]
    data += [(f"Z{i}", "FR", None, 7.0) for i in range(5)] + [("Z-far", "FR", None, 1e9)]
    data += [("A-none", "DE", "MAD", None), ("A-nan", "DE", "MAD", float("nan")), (None, "DE", "MAD", -1e6)]
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, broadcast_limit)
    try:
        found = claims.amount_outliers(spark.createDataFrame(data, schema))
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {
        ("A-far", "DE", "MAD", 1e6, 110.0, 6.0), (None, "DE", "MAD", -1e6, 110.0, 6.0), ("N-far", None, None, -900.0, 1.5, 1.5),
    }
    assert "Window" not in plan
    assert ("hashpartitioning" in plan) == (broadcast_limit == "-1")


def test_latest_version_with_hot_key(spark):
    base = dt.datetime(2020, 1, 1)
    data = [("HOT", base + dt.timedelta(days=i % 50), base + dt.timedelta(days=i), None, f"v{i}") for i in range(2000)]
    data += [("K", None, base, None, "a"), ("K", None, None, None, "b"), (None, base, base, None, "z")]
    df = spark.createDataFrame(
        data, "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp, cim_last_modification_ts timestamp, v string"
    )
    got = {r["bk"]: r["v"] for r in versions.latest_versions(df).collect()}
    assert got == {"HOT": "v1999", "K": "a"}


def test_latest_version_carries_each_text_once_and_keeps_types_and_ties(spark):
    at = dt.datetime(2024, 3, 31, 2, 30)
    data = [
        ("A", at, at, None, "b", 9.0, None, 0.0),
        ("A", at, at, None, "b", 10.0, None, -0.0),  # as text, 9.0 comes after 10.0
        ("B", at, None, None, None, float("nan"), dt.date(2024, 1, 2), -0.0),
        ("B", at, None, None, None, None, dt.date(2025, 1, 2), 1.0),
        ("C", None, None, None, "", None, None, None),
        ("C", None, None, None, "", None, None, None),
        (None, at, at, at, "z", 1.0, None, 1.0),
    ]
    df = spark.createDataFrame(data, "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp, cim_last_modification_ts timestamp, `v.1` string, amount double, day date, zero double")
    latest = versions.latest_versions(df)
    assert latest.dtypes == df.dtypes
    assert {r["bk"]: repr(tuple(r)[1:]) for r in latest.collect()} == {k: repr(data[i][1:]) for k, i in (("A", 0), ("B", 2), ("C", 4))}
    # Zeros of either sign tie as order values, but not as texts.
    by_zero = versions.latest_versions(df.where("bk = 'A'").select("bk", "zero"), order=("zero",))
    assert repr(by_zero.first()["zero"]) == "0.0"
    shuffled = next(a for a in latest._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate" in a)
    assert shuffled.count("v.1") == 1 and shuffled.count("biz_eff_from_ts") == 1


def test_current_state_merges_are_idempotent(spark, tmp_path):
    table = versions.CurrentStateTable(spark, str(tmp_path / "state"))
    base = dt.datetime(2020, 1, 1)
    schema = "bk string, biz_eff_from_ts timestamp, cim_load_from_ts timestamp, cim_last_modification_ts timestamp, v string"
    first = spark.createDataFrame([("A", base, base, None, "old"), ("B", base, base, None, "b")], schema)
    later = spark.createDataFrame([("A", base + dt.timedelta(days=1), base, None, "new")], schema)
    table.merge(later)
    table.merge(first)
    once = sorted(tuple(r) for r in table.current().collect())
    table.merge(first)
    assert sorted(tuple(r) for r in table.current().collect()) == once
    assert {r[0]: r[4] for r in once} == {"A": "new", "B": "b"}


def test_distinct_sketch_within_two_percent(spark):
    df = spark.range(0, 50_000).select(F.concat(F.lit("K"), (F.col("id") % 37_003).cast("string")).alias("bk"))
    est = profiling.approx_distinct_keys({"t": (df, "bk")}).first()["approx_distinct"]
    assert abs(est - 37_003) / 37_003 < 0.02


def test_amount_quantiles_rank_error(spark):
    rnd = random.Random(5)
    vals = [rnd.lognormvariate(6, 1.5) for _ in range(20_000)]
    df = spark.createDataFrame([("DE", "MAD", v) for v in vals] + [("DE", "MAD", None), ("DE", "MAD", float("nan"))],
                               "cim_oe_id string, lc_loss_type_cd string, settlement_amount double")
    r = profiling.amount_quantiles(df).first()
    s = np.sort(vals)
    n = len(s)
    assert r["n"] == n
    for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        rank = np.searchsorted(s, v, side="right")
        assert abs(rank - q * n) <= 0.01 * n


def test_null_profile_counts_unicode_blanks(spark):
    df = spark.createDataFrame([("a",), (" ",), ("  ",), ("",), (None,), ("a",)], "c string")
    r = profiling.column_null_profile({"t": df}).first()
    assert (r["row_count"], r["null_count"], r["blank_count"], r["distinct_count"]) == (6, 1, 3, 4)


def test_fraud_model_learns_a_planted_pattern(spark):
    """Claims made up for the test: fraud is reported late."""
    from tablegate.operators import fraud

    late = F.col("id") % 4 == 0
    day = F.to_date(F.lit("2021-01-01"))
    claims = spark.range(800).select(
        F.concat(F.lit("DE-CLM-"), "id").alias("bk"),
        F.lit("DE").alias("cim_oe_id"),
        F.lit("OPE").alias("lc_claim_status_cd"),
        F.lit("MAN").alias("lc_claim_process_method_cd"),
        F.lit("EUR").alias("lc_currency_cd"),
        F.when(late, "Y").otherwise("N").alias("proven_claim_fraud"),
        day.alias("loss_date"),
        F.date_add(day, F.when(late, 90).otherwise(2)).alias("notification_date"),
        F.date_add(day, 95).alias("claim_open_date"),
        F.lit(None).cast("date").alias("claim_reopen_date"),
    )
    totals = claims.select(F.col("bk").alias("bk_claim"), F.lit(1).alias("parts"), *(F.lit(1e13).alias(f"{c}_total") for c in ("settlement", "indemnity", "recovery", "salvage")))
    features = fraud.claim_features(claims, totals)
    assert fraud.held_out_auc(features) > 0.95
    assert features.agg(F.min("log_settlement")).first()[0] > 29
    assert fraud.score_open_claims(features).count() == 800


def test_text_with_a_line_break_behind_is_no_date_and_no_route(spark):
    from tablegate.functions import parsing
    from tablegate.plans import catalog

    row = spark.createDataFrame([("2021-03-04\n", "claims_hub\n")], "d string, n string")
    assert not row.select(F.col("d").rlike(parsing.DATETIME_TEXT)).first()[0]
    assert catalog.route_entities(row, "n").first()["canonical"] is None
    assert catalog.route_name("claims_hub\n") is None and catalog.route_name("claims_hub") == "claims_hub"


def test_distinct_key_estimate_counts_the_empty_key(spark):
    from tablegate.operators.profiling import approx_distinct_keys

    keys = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "bk string")
    assert round(approx_distinct_keys({"t": (keys, "bk")}).first()["approx_distinct"]) == 3


def test_link_key_coverage_matches_counting(spark):
    rng = random.Random(11)
    claims = [f"C{i}" for i in range(30)] + [None]
    policies = [f"P{i}" for i in range(20)] + [None]
    # One claim holds about a third of the link rows; some keys have no parent.
    links = [("C0" if i % 3 == 0 else rng.choice(claims), rng.choice(policies)) for i in range(900)]
    links += links[:50] + [(None, None), ("C99", "P99")]
    hub = [(c,) for c in claims[:25]] + [("C1",), (None,)]
    sat = [(p,) for p in policies[5:20]] + [(None,)]
    link_df = spark.createDataFrame(links, "bk_claim string, bk_policy string")
    hub_df = spark.createDataFrame(hub, "bk string")
    sat_df = spark.createDataFrame(sat, "bk string")
    got = integrity.link_key_coverage(
        "policy_lnk", link_df, [("bk_claim", hub_df, "bk"), ("bk_policy", sat_df, "bk")]
    ).collect()[0]
    in_hub = {h[0] for h in hub if h[0] is not None}
    in_sat = {s[0] for s in sat if s[0] is not None}
    claim_ok = sum(1 for c, _ in links if c in in_hub)
    policy_ok = sum(1 for _, p in links if p in in_sat)
    both = sum(1 for c, p in links if c in in_hub and p in in_sat)
    assert tuple(got)[:5] == ("policy_lnk", len(links), claim_ok, policy_ok, both)
    assert abs(got["coverage"] - both / len(links)) < 1e-12
    empty = integrity.link_key_coverage("policy_lnk", link_df.limit(0), [("bk_claim", hub_df, "bk")]).collect()[0]
    assert (empty["link_rows"], empty["covered_rows"], empty["coverage"]) == (0, 0, None)


def test_validity_intervals_with_integer_keys_and_local_times(spark):
    base = dt.datetime(2022, 10, 30, 1, 0, 0)
    data = [(k, base + dt.timedelta(minutes=17 * i), None if i % 4 else base, f"r{i % 5}") for k in (7, 0, -3) for i in range(60)]
    data += data[:9] + [(None, base, base, "n"), (5, None, base, "m")]
    df = spark.createDataFrame(data, "bk bigint, biz_eff_from_ts timestamp_ntz, cim_load_from_ts timestamp_ntz, v string")
    got = sorted(tuple(r) for r in versions.validity_intervals(df, partitions=4).collect())
    assert got == _intervals_by_sorting(data, base)
