import datetime as dt

from pyspark.sql import functions as F

from tablegate.functions.digest import row_digest


def test_digests_tell_rows_apart_like_distinct(spark):
    t = dt.datetime(2022, 5, 1, 12, 0, 0)
    rows = [
        ("a", "bc", 1.0, t, [1, 2]),
        ("ab", "c", 1.0, t, [1, 2]),
        ("ab", "c", 1.0, t, [1, 2]),
        (None, "", 0.0, t, None),
        ("", None, -0.0, t, None),
        ("", None, 0.0, t, None),
        ("-", "0:", float("nan"), t, []),
        ("-", "0:", float("nan"), t, []),
        ("1:x", None, None, t + dt.timedelta(microseconds=1), [None]),
        ("1:x", None, None, t, [None]),
        (None, None, None, None, None),
        (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, x double, ts timestamp, arr array<int>")
    digests = df.select(row_digest(df).alias("d"))
    assert digests.where(F.col("d").isNull() | (F.length("d") != 32)).count() == 0
    assert digests.distinct().count() == df.distinct().count() == 8
