"""Rules and suites on small tables built in the tests, odd rows included."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tablegate.operators import rules as R
from tablegate.operators.codes import CHECKED_DOMAINS, CodeContext
from tablegate.operators.normalize import normalize
from tablegate.operators.validate import VIOLATION_COLUMNS, flag_rows, run_checks, unusable_rules
from tablegate.plans import catalog

TS = "2022-11-05 16:20:00"
TSV = dt.datetime(2022, 11, 5, 16, 20)


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(spark, data, schema, rules, identifier="bk", codes=None):
    return rows(run_checks(spark.createDataFrame(data, schema), rules, identifier, codes))


# --- suites on made-up rows -------------------------------------------------


def ref_codes(spark, rows_):
    return CodeContext.from_table(
        spark.createDataFrame(rows_, "global_ref_data_name string, loc_code string, oe_name_short string")
    )


def sound(entity: str, **changes) -> dict:
    """A row of text that keeps every rule of an entity's suite, but for ``changes``."""
    row = {}
    for rule in catalog.ENTITIES[entity].rules:
        timed = isinstance(rule, (R.TimestampRule, R.DateRangeRule))
        row[rule.column] = "2023-04-01 07:30:00" if timed else "9" if isinstance(rule, R.DecimalRule) else "Q"
    return row | changes


def broken(spark, entity: str, *made: dict) -> list[tuple]:
    """(identifier, field) of all violations after typing; "Q" is the one code of every list of OE Q."""
    suite = catalog.ENTITIES[entity]
    columns = list(made[0])
    df = normalize(spark.createDataFrame([tuple(m[c] for c in columns) for m in made], ", ".join(f"{c} string" for c in columns)))
    codes = ref_codes(spark, [(domain, "Q", "q") for domain in CHECKED_DOMAINS])
    return sorted((r["identifier"] or "", r["field_name"]) for r in run_checks(df, suite.rules, suite.identifier, codes).collect())


def test_sound_rows_of_every_entity_pass(spark):
    for entity in ("loss_event_sat", "telephony_sat", "policy_sat", "clm_part_sat", "claims_hub", "clm_part_lnk", "policy_lnk"):
        assert broken(spark, entity, sound(entity)) == []


def test_storms_with_unusable_times(spark):
    storms = [
        sound("loss_event_sat", bk="hail in May", biz_eff_from_ts="9999-12-30 00:00:01"),
        sound("loss_event_sat", bk="river flood", cim_load_from_ts="last Tuesday"),
        sound("loss_event_sat", bk="gale", cim_load_from_ts=None, biz_eff_from_ts=None),
        sound("loss_event_sat", bk=None),
    ]
    assert broken(spark, "loss_event_sat", *storms) == [
        ("", "bk"), ("gale", "biz_eff_from_ts"), ("gale", "cim_load_from_ts"),
        ("hail in May", "biz_eff_from_ts"), ("river flood", "cim_load_from_ts"),
    ]


def test_a_missing_key_is_told_in_words(spark):
    out = check(spark, [(None,)], "bk string", [R.string("bk", 30, required=True)])
    text = "The bk column should not be null and have a max length of 30 characters"
    assert out == [(None, "bk", None, "Structure & Completeness", text, "critical")]


def test_ring_durations_longer_than_a_clock_time_fail(spark):
    calls = [sound("telephony_sat", bk=d, call_ring_duration=d) for d in ("00:00:07", "00:00:07.5")]
    assert broken(spark, "telephony_sat", *calls) == [("00:00:07.5", "call_ring_duration")]


def test_policies_need_an_identifier_but_no_sales_channel(spark):
    policies = [
        sound("policy_sat", bk="no channel", lc_sales_channel_cd=None),
        sound("policy_sat", bk="no identifier", policy_identifier=None),
        sound("policy_sat", bk="other OE", cim_oe_id="R"),
    ]
    assert broken(spark, "policy_sat", *policies) == [("no identifier", "policy_identifier"), ("other OE", "lc_sales_channel_cd")]


def test_claim_status_literal_list_keeps_caller_order(spark):
    rule = R.allowed("lc_claim_status_cd", ["OPE", "CLO", "REO"], required=True)
    out = check(spark, [("1", "XXX")], "bk string, lc_claim_status_cd string", [rule])
    assert [r[4] for r in out] == ["The lc_claim_status_cd column should not be null and in OPE,CLO,REO"]
    assert out[0][3] == "Business checks"


def test_numeric_ids_count_as_text(spark):
    hub = spark.createDataFrame([("k", TS, None, 12345, 77)], "bk string, cim_load_from_ts string, cim_invalid_ts string, cim_oe_id int, cim_src_sys_id int")
    entity = catalog.ENTITIES[catalog.route_name("policy_hub_at")]
    assert [r[1] for r in rows(run_checks(normalize(hub), entity.rules, entity.identifier))] == ["cim_oe_id"]


@pytest.mark.parametrize("entity, key", [("clm_part_lnk", "bk_claim_part"), ("loss_event_lnk", "bk_loss_event"), ("policy_lnk", "bk_policy")])
def test_links_need_both_keys(spark, entity, key):
    links = [sound(entity, bk_claim="half", **{key: None}), sound(entity, bk_claim=None)]
    assert broken(spark, entity, *links) == [("", "bk_claim"), ("half", key)]


# --- name routing ------------------------------------------------------------------------------


@pytest.mark.parametrize("name, count", [
    *[(n, 5) for n in ("H_CLAIM", "H_CLAIM_PART", "clm_part_hub", "CLAIMS_HUB_AT", "FTE_HUB_AT", "CLAIMS_HUB_201912", "H_CLAIM_PART_201912")],
    *[(n, 6) for n in ("policy_link", "loss_event_link", "L_CLAIM_CLAIM_PART_AT", "telephony_lnk", "telephony_link", "survey_lnk")],
    *[(n, 9) for n in ("S_CIM_POLICY", "S_CIM_POLICY_22", "S_CIM_POLICY_AT")],
    *[(n, 18) for n in ("S_CIM_CLAIM", "S_CIM_CLAIM_22", "S_CIM_CLAIM_AT")],
    ("S_CIM_CLAIM_PART", 23), ("survey_hub", 5), ("survey_sat", 11),
])
def test_routing_picks_suite_size(name, count):
    assert len(catalog.ENTITIES[catalog.route_name(name)].rules) == count


@pytest.mark.parametrize("name", ["claims_hub ", "unknown_table", "s_cim_claimx", ""])
def test_unroutable_names(spark, name):
    assert catalog.route_name(name) is None
    df = spark.createDataFrame([(name,)], "table_name string")
    assert catalog.route_entities(df).first()["canonical"] is None


def test_suites_hold_128_rules():
    per_entity = [len(catalog.SUITES[s]) for s in catalog.SUITES]
    assert sum(per_entity) == 128


# --- single rules and their edges --------------------------------------------------------------


def test_string_lengths(spark):
    rule = R.string("v", 3, required=True)
    data = [("a", "abc"), ("b", "abcd"), ("c", ""), ("d", "ab "), ("e", "äöü"), ("f", "äöüß"), ("g", None)]
    out = check(spark, data, "bk string, v string", [rule])
    assert sorted(r[0] for r in out) == ["b", "f", "g"]


def test_string_rule_on_integers(spark):
    out = check(spark, [("a", 12345), ("b", 1234)], "bk string, v int", [R.string("v", 4)])
    assert [(r[0], r[2]) for r in out] == [("a", "12345")]


def test_raw_timestamp_mask(spark):
    data = [(str(i), v) for i, v in enumerate([
        "2012-07-22 22:59:59", "2012-07-22", "2012-07-22 22:59:59.5", "2012-07-22T22:59:59",
        "2012-7-2 22:59:59", "2021-02-30 10:00:00", "2021-02-28 24:00:00", "", "56.55", None])]
    out = check(spark, data, "bk string, v string", [R.timestamp("v")])
    assert sorted(int(r[0]) for r in out) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_typed_timestamps_and_dates_pass(spark):
    data = [("a", TSV, dt.date(2020, 1, 1))]
    out = check(spark, data, "bk string, t timestamp, d date", [R.timestamp("t"), R.timestamp("d")])
    assert out == []


def test_decimal_rule(spark):
    data = [("a", 1.239), ("b", 1e16), ("c", float("nan")), ("d", 9999999999999998.0), ("e", None), ("f", float("inf"))]
    out = check(spark, data, "bk string, v double", [R.decimal("v")])
    assert sorted(r[0] for r in out) == ["b", "c", "f"]


def test_date_range_bounds(spark):
    data = [
        ("lo", dt.datetime(1900, 12, 31)), ("below", dt.datetime(1900, 12, 30, 23, 59, 59)),
        ("hi", dt.datetime(9999, 12, 30)), ("above", dt.datetime(9999, 12, 30, 0, 0, 1)), ("null", None)]
    out = check(spark, data, "bk string, v timestamp", [R.date_range("v", required=True)])
    assert sorted(r[0] for r in out) == ["above", "below", "null"]
    assert {r[2] for r in out if r[0] == "below"} == {"1900-12-30 23:59:59"}


def test_empty_allowed_list_rejects_every_value(spark):
    out = check(spark, [("a", "x"), ("b", None)], "bk string, v string", [R.allowed("v", [])])
    assert [r[0] for r in out] == ["a"]
    assert out[0][4] == "The v column should be in "


def test_predicate_rule_unknown_passes(spark):
    rule = R.predicate("b", "b < a", error_type=R.BUSINESS, message="b before a")
    out = check(spark, [("x", 2, 1), ("y", 1, 2), ("z", None, 1)], "bk string, a int, b int", [rule])
    assert [(r[0], r[2], r[4]) for r in out] == [("x", "1", "b before a")]


def test_reference_codes_per_oe(spark):
    codes = ref_codes(spark, [
        ("loss_type", "MAD", "DE"), ("loss_type", "MAD", "de"), ("loss_type", "FIR", "GER"), ("loss_type", None, "DE"),
        ("loss_type", "d'OR", "FR"), ("loss_type", "STO", "FR"), ("loss_type", "CAS ", "IT"), ("other", "ZZZ", "DE")])
    data = [("1", "DE", "MAD"), ("2", " de", "FIR"), ("3", "DE", "mad"), ("4", "FR", "MAD"), ("5", "FR", "d'OR"),
            ("6", "IT", "CAS"), ("7", "XX", "MAD"), ("8", None, "MAD"), ("9", "DE", None)]
    out = check(spark, data, "bk string, cim_oe_id string, lc_loss_type_cd string",
                [R.codes("lc_loss_type_cd", "loss_type", required=True)], codes=codes)
    got = {r[0]: r[4] for r in out}
    prefix = "The lc_loss_type_cd column should not be null and in "
    assert got == {"3": prefix + "FIR,MAD", "4": prefix + "STO,d'OR", "6": prefix + "CAS ",
                   "7": prefix, "8": prefix, "9": prefix + "FIR,MAD"}


def test_code_lists_of_any_size_share_one_plan(spark):
    def plan(n: int) -> str:
        table = spark.range(n).selectExpr("'loss_type' AS global_ref_data_name", "concat('C', id) AS loc_code", "'DE' AS oe_name_short")
        df = spark.createDataFrame([("1", "DE", "C7"), ("2", "DE", "C-1")], "bk string, cim_oe_id string, lc_loss_type_cd string")
        out = run_checks(df, [R.codes("lc_loss_type_cd", "loss_type", required=True)], "bk", CodeContext.from_table(table))
        assert [r["identifier"] for r in out.collect()] == ["2"]
        return re.sub(r"#\d+L?|Range \(.*", "", out._jdf.queryExecution().sparkPlan().toString())

    assert plan(10) == plan(100_000)


# --- structure -------------------------------------------------------------------------------------


def test_missing_and_unfit_columns_are_reported_once(spark):
    df = spark.createDataFrame([("a", [1], dt.date(2020, 1, 1)), ("b", [2], None)], "bk string, arr array<int>, d date")
    rules = [R.string("missing", 4), R.string("arr", 4), R.decimal("d"), R.string("BK", 3), R.string("bk", 3)]
    out = rows(unusable_rules(df, rules, "bk"))
    assert sorted(r[1] for r in out) == ["BK", "arr", "d", "missing"]
    assert {(r[0], r[2]) for r in out} == {("wrong column type", "wrong column type")}
    assert len(rows(run_checks(df, rules, "bk"))) == 4


def test_missing_identifier_makes_every_rule_unusable(spark):
    df = spark.createDataFrame([("x",)], "v string")
    out = rows(run_checks(df, [R.string("v", 4), R.string("w", 1)], "bk"))
    assert sorted(r[1] for r in out) == ["v", "w"]


def test_empty_table_still_reports_unusable_rules(spark):
    df = spark.createDataFrame([], "bk string")
    assert len(rows(run_checks(df, [R.string("bk", 4), R.string("nope", 1)], "bk"))) == 1


def test_repeated_rows_repeat_violations(spark):
    out = check(spark, [("a", "toolong")] * 3, "bk string, v string", [R.string("v", 2), R.string("bk", 0)])
    assert len(out) == 6


def test_skip_row_split_partitions_the_input(spark):
    data = [("a", "ok"), ("a", "ok"), ("b", "toolong"), (None, "ok"), ("c", None)]
    df = spark.createDataFrame(data, "bk string, v string")
    rules = [R.string("v", 2, required=True)]
    flagged, _ = flag_rows(df, rules, "bk")
    accepted = flagged.where("__passes").drop("__passes")
    rejected = flagged.where("not __passes").drop("__passes")
    assert accepted.count() + rejected.count() == df.count()
    assert rows(run_checks(accepted, rules, "bk")) == []
    assert sorted(rows(accepted), key=str) == sorted([("a", "ok"), ("a", "ok"), (None, "ok")], key=str)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    df = normalize(spark.read.parquet(f"{data_root}/odd/telephony_sat.parquet"))
    rules = catalog.SUITES["telephony_sat"]
    one = sorted(rows(run_checks(df.coalesce(1), rules, "bk")), key=str)
    many = sorted(rows(run_checks(df.repartition(7), rules, "bk")), key=str)
    assert one == many


def test_validation_plan_is_one_scan_without_shuffle_or_python(spark, data_root):
    df = normalize(spark.read.parquet(f"{data_root}/odd/clm_part_sat.parquet"))
    codes = CodeContext.from_table(spark.read.parquet(f"{data_root}/odd/ref_codes.parquet"))
    out = run_checks(df, catalog.SUITES["claim_part_sat"], "bk", codes)
    plan = out._jdf.queryExecution().executedPlan().toString()
    # Code lists are scanned too, and broadcast; the checked rows are never sorted or exchanged.
    assert plan.count("lc_damage_specification_cd") and len(re.findall(r"FileScan.*lc_damage_specification_cd", plan)) == 1
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert not re.search(r"Exchange hashpartitioning\(.*(bk|identifier|__code_hit)", plan)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert list(out.columns) == list(VIOLATION_COLUMNS)


# --- typing ----------------------------------------------------------------------------------------


def test_typing_conventions(spark):
    schema = "date_x_ts string, X_TS string, loss_event_date_from string, a_amount string, n_count string, `5_star_rating` string, other string"
    df = spark.createDataFrame([("2021-07-02", "2021-07-02", "2021-07-02 10:00:00", " 1e2 ", "3.7", "4.5", "x")], schema)
    out = normalize(df)
    assert out.columns == ["date_x_ts", "X_TS", "loss_event_date_from", "a_amount", "n_count", "five_star_rating", "other"]
    r = out.first()
    assert r["date_x_ts"] == dt.datetime(2021, 7, 2)
    assert r["X_TS"] == "2021-07-02"
    assert r["loss_event_date_from"] == dt.date(2021, 7, 2)
    assert r["a_amount"] == 100.0 and r["n_count"] == 3 and r["five_star_rating"] == "4.5"


@pytest.mark.parametrize("text, expected", [
    ("2021-07-02 22:59:59", dt.datetime(2021, 7, 2, 22, 59, 59)),
    ("2021-7-2 2:9:9", dt.datetime(2021, 7, 2, 2, 9, 9)),
    ("2021-07-02T22:59:59.123456", dt.datetime(2021, 7, 2, 22, 59, 59, 123456)),
    ("2021-07-02", dt.datetime(2021, 7, 2)),
    ("2021-02-30 10:00:00", None), ("31.12.2021 10:00", None), ("56.55", None), ("20220401", None),
    ("2021", None), ("2021-07-02 22:59:59Z", None), ("", None), ("N/A", None), (None, None),
])
def test_timestamp_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x_ts string")
    assert normalize(df).first()["x_ts"] == expected


@pytest.mark.parametrize("text, expected", [
    (" 100.00 ", 100.0), ("1e16", 1e16), ("-0.00", -0.0), ("1,5", None), ("EUR 12.00", None), ("abc", None),
    ("", None), ("1d", None), ("0x1p3", None), ("12.345", 12.345),
])
def test_amount_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x_amount string")
    assert normalize(df).first()["x_amount"] == expected


def test_amount_nan(spark):
    import math

    df = spark.createDataFrame([("NaN",)], "x_amount string")
    assert math.isnan(normalize(df).first()["x_amount"])


@pytest.mark.parametrize("text, expected", [
    ("3.7", 3), ("1e2", 100), ("12 ", 12), ("-1", -1), ("-3.7", -3), ("n/a", None), ("", None),
    ("3000000000", None), ("NaN", None), (None, None),
])
def test_count_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x_count string")
    assert normalize(df).first()["x_count"] == expected


def test_conformance_reports_missing_and_unfit_columns(spark):
    df = spark.createDataFrame([("k", "1", 5)], "bk string, cim_src_sys_id string, cim_invalid_ts int")
    missing = catalog.missing_columns(df.schema, catalog.entity_schema("claims_hub"))
    assert missing == ["cim_invalid_ts", "cim_oe_id"]
    with pytest.raises(catalog.NonConformingTable):
        catalog.conform(df, "claims_hub")


def test_france_claim_parts_need_claim_dates():
    schema = catalog.entity_schema("clm_part_sat", "fr")
    assert {"claim_open_date", "claim_reopen_date", "claim_close_date"} <= set(schema.fieldNames())
    assert "claim_open_date" not in catalog.entity_schema("clm_part_sat", "de").fieldNames()


def test_expressions_stay_builtin(spark):
    df = spark.createDataFrame([("2021-07-02", "1.5")], "a_ts string, b_amount string")
    plan = normalize(df).select(F.col("a_ts"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_flagged_rows_keep_the_columns_of_the_table(spark, data_root):
    ref = spark.read.parquet(f"{data_root}/odd/ref_codes.parquet")
    df = normalize(spark.read.parquet(f"{data_root}/odd/claims_sat.parquet"))
    entity = catalog.ENTITIES["claims_sat"]
    flagged, _ = flag_rows(df, entity.rules, entity.identifier, CodeContext.from_table(ref))
    assert flagged.columns == [*df.columns, "__passes"] and flagged.count() == df.count()
