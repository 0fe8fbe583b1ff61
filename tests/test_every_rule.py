"""Every rule of every suite passes on a clean row and fires alone on a row built to break it.

Typing is checked against a plain-Python reading of the same layouts on
generated text.
"""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tablegate.operators import rules as R
from tablegate.operators.codes import CodeContext
from tablegate.operators.normalize import normalize
from tablegate.operators.validate import run_checks
from tablegate.plans import catalog

CLEAN_TS = "2021-07-02 22:59:59"
CODE = "C1"


def clean_value(rule):
    if isinstance(rule, R.StringRule):
        return "A"
    if isinstance(rule, (R.TimestampRule, R.DateRangeRule)):
        return CLEAN_TS
    if isinstance(rule, R.DecimalRule):
        return "12.50"
    if isinstance(rule, R.ReferenceCodeRule):
        return CODE
    return "A"


def breaking_value(rule):
    if rule.column == "cim_oe_id":
        return "DE   "  # too long, yet the same OE once trimmed, so code rules still pass
    if isinstance(rule, R.StringRule):
        return "x" * (rule.max_length + 1)
    if isinstance(rule, R.TimestampRule):
        return "2021-02-30 10:00:00"
    if isinstance(rule, R.DateRangeRule):
        return "9999-12-31 00:00:00"
    if isinstance(rule, R.DecimalRule):
        return "1e16"
    if isinstance(rule, R.ReferenceCodeRule):
        return "c1"
    raise AssertionError(rule)


@pytest.mark.parametrize("suite", sorted(catalog.SUITES))
def test_each_rule_fires_alone_and_passes(spark, suite):
    rules = catalog.SUITES[suite]
    key = "bk_claim" if suite.endswith("_link") else "bk"
    columns = list(dict.fromkeys([key, "cim_oe_id", *[r.column for r in rules]]))
    base = {c: "A" for c in columns}
    for r in rules:
        base[r.column] = clean_value(r)
    base["cim_oe_id"] = "DE"
    data = [tuple(base[c] for c in columns)]
    for i, r in enumerate(rules):
        row = dict(base)
        row[key] = f"break-{i}"
        row[r.column] = breaking_value(r)
        if r.column == key:
            row[key] = "x" * 256
        data.append(tuple(row[c] for c in columns))
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.createDataFrame(data, schema)
    domains = {r.domain for r in rules if isinstance(r, R.ReferenceCodeRule)}
    codes = CodeContext.from_table(
        spark.createDataFrame([(d, CODE, "DE") for d in sorted(domains) or ["none"]],
                              "global_ref_data_name string, loc_code string, oe_name_short string")
    )
    out = run_checks(df, rules, key, codes).collect()
    fired = sorted((r["field_name"], r["identifier"]) for r in out)
    want = sorted(
        (r.column, "x" * 256 if r.column == key else f"break-{i}") for i, r in enumerate(rules)
    )
    assert fired == want


# --- typing against a plain-Python reading --------------------------------------------------

_DT = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d+))?)?")
_NUM = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))\s*")


def py_timestamp(s):
    m = _DT.fullmatch(s) if s is not None else None
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac = m.groups()
    try:
        micro = int(((frac or "") + "000000")[:6])
        return dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micro)
    except ValueError:
        return None


def py_double(s):
    if s is None or not _NUM.fullmatch(s):
        return None
    return float(s.strip())


def py_int(s):
    d = py_double(s)
    if d is None or math.isnan(d) or math.isinf(d):
        return None
    t = math.trunc(d)
    return t if -(2**31) <= t <= 2**31 - 1 else None


def random_datetime_text(rnd):
    parts = [
        str(rnd.choice([rnd.randint(1000, 9999), 2021, 2024, 1900])),
        "-",
        str(rnd.randint(0, 13)).zfill(rnd.choice([1, 2])),
        "-",
        str(rnd.randint(0, 32)).zfill(rnd.choice([1, 2])),
    ]
    if rnd.random() < 0.7:
        parts += [rnd.choice([" ", "T", "  ", "t"]), str(rnd.randint(0, 25)).zfill(rnd.choice([1, 2])), ":",
                  str(rnd.randint(0, 61)).zfill(2), ":", str(rnd.randint(0, 61)).zfill(2)]
        if rnd.random() < 0.4:
            parts += [".", str(rnd.randint(0, 10**rnd.randint(1, 8)))]
    text = "".join(parts)
    if rnd.random() < 0.1:
        text = text[: rnd.randint(0, len(text))]
    if rnd.random() < 0.05:
        text = " " + text
    return text


def random_number_text(rnd):
    choice = rnd.random()
    if choice < 0.1:
        return rnd.choice(["NaN", "nan", "Infinity", "-inf", "+Inf", "1,5", "EUR 12.00", "", " ", "abc", "1d", "0x1p3", "1e", "."])
    mantissa = rnd.choice([str(rnd.randint(0, 10**rnd.randint(0, 12))), f"{rnd.random() * 10**rnd.randint(0, 10):.{rnd.randint(0, 6)}f}", "." + str(rnd.randint(0, 999)), str(rnd.randint(0, 99)) + "."])
    sign = rnd.choice(["", "-", "+"])
    exp = rnd.choice(["", "", f"e{rnd.randint(-5, 20)}", f"E+{rnd.randint(0, 9)}"])
    pad = rnd.choice(["", " ", "  "])
    return pad + sign + mantissa + exp + rnd.choice(["", " "])


def test_timestamp_typing_matches_python(spark):
    rnd = random.Random(17)
    texts = [random_datetime_text(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x_ts string")
    got = {r["i"]: r["x_ts"] for r in normalize(df).collect()}
    bad = [(t, got[i], py_timestamp(t)) for i, t in enumerate(texts) if got[i] != py_timestamp(t)]
    assert bad == []


def test_number_typing_matches_python(spark):
    rnd = random.Random(23)
    texts = [random_number_text(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "i int, x_amount string, x_count string")
    rows = {r["i"]: r for r in normalize(df).collect()}
    for i, t in enumerate(texts):
        want = py_double(t)
        got = rows[i]["x_amount"]
        assert (got is None and want is None) or (
            got is not None and want is not None and (got == want or (math.isnan(got) and math.isnan(want)))
        ), t
        assert rows[i]["x_count"] == py_int(t), t


def test_date_typing_keeps_the_day(spark):
    rnd = random.Random(29)
    texts = [random_datetime_text(rnd) for _ in range(1000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x_date string")
    got = {r["i"]: r["x_date"] for r in normalize(df).select("i", F.col("x_date")).collect()}
    for i, t in enumerate(texts):
        ts = py_timestamp(t)
        assert got[i] == (ts.date() if ts else None), t
