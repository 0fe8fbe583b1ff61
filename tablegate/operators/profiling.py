"""Profiles of delivered tables: completeness, duplicates, keys and codes.

Every profile is a grouped aggregate with map-side combining. Per-column
profiles first unpivot a table into (column, value) pairs so one shuffle
serves all columns, and exact distinct counts come from a two-level group
by rather than one ``count(distinct)`` per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.operators.codes import row_oe

# Blank: empty or only white space, Unicode spaces included.
BLANK_TEXT = r"(?U)^\s*$"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unpivot_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) rows, values as text, one per input cell."""
    columns = list(columns or df.columns)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _c(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.inline(pairs))


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, blanks and exact distinct values.

    Every table's cells are unpivoted into one (table, column, value) stream
    and counted per distinct value first, so a column's values are spread
    over the cluster and combined map-side; a second, small aggregation then
    folds the distinct values of each column.
    """
    spark = next(iter(tables.values())).sparkSession
    cells = _union(
        [unpivot_text(df).select(F.lit(name).alias("table_name"), "column_name", "value") for name, df in tables.items()]
    )
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(F.col("value").rlike(BLANK_TEXT), F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    # Every column appears, even those of an empty table: one row per column.
    names = spark.createDataFrame(
        [(name, c) for name, df in tables.items() for c in df.columns], "table_name string, column_name string"
    )
    return names.join(prof, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("row_count", "null_count", "blank_count", "distinct_count")
        ],
    )


def exact_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal) and repeated rows."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[_c(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "distinct_rows",
                (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return _union(parts)


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = 1024,
    salt_of: Column | None = None,
) -> DataFrame:
    """The first ``k`` rows per group by ``order``, ranked 1..k.

    Two levels keep a large group out of one task: rows are first cut to the
    top ``k`` within (group, salt) buckets, then ranked within each group
    among at most ``k * salt_buckets`` survivors.
    """
    salt = F.pmod(F.xxhash64(salt_of if salt_of is not None else F.struct(*df.columns)), F.lit(salt_buckets))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    first = df.withColumn("__salt", salt).withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k).drop("__salt", "__r")


def top_keys(tables: Mapping[str, tuple[DataFrame, str]], k: int = 10) -> DataFrame:
    """The ``k`` keys with most rows per table (ties by key, binary order)."""
    parts = []
    for name, (df, key) in tables.items():
        parts.append(
            df.where(_c(key).isNotNull())
            .groupBy(_c(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        )
    counts = _union(parts)
    ranked = top_per_group(
        counts, ["table_name"], [F.col("row_count").desc(), F.col("key_value").asc()], k, salt_of=F.col("key_value")
    )
    return ranked.select("table_name", F.col("rank").cast("int"), "key_value", F.col("row_count").cast("long"))


def approx_distinct_keys(tables: Mapping[str, tuple[DataFrame, str]], lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL keys per table.

    A DataSketches HLL sketch with ``2**lg_k`` buckets (relative standard
    error about 0.4% at the default) merges map-side, so each table costs
    one scan and a single small buffer per task. The sketch skips empty text,
    so every key gets a character in front.
    """
    parts = [
        df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), _c(key)), lg_k)).cast("double").alias("approx_distinct")).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "approx_distinct"
        )
        for name, (df, key) in tables.items()
    ]
    return _union(parts)


def amount_quantiles(
    df: DataFrame, amount: str = "settlement_amount", by: str = "lc_loss_type_cd", accuracy: int = 10_000
) -> DataFrame:
    """Approximate p50/p90/p99 per (OE, ``by``) with rank error under 1/accuracy."""
    pct = F.percentile_approx(_c(amount), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (
        df.where(_c(amount).isNotNull() & ~F.isnan(_c(amount)))
        .groupBy(row_oe(F.col("cim_oe_id")).alias("oe"), _c(by).alias(by))
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("q"))
        .select("oe", by, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def code_value_profile(df: DataFrame, coded: Mapping[str, str], codes: DataFrame) -> DataFrame:
    """Per (column, OE, value): rows and membership in the OE's code list.

    ``coded`` maps column names to domains; ``codes`` holds normalised
    (domain, oe, code) rows. The code side is joined by size: Spark
    broadcasts it only when its measured size is under the session's limit.
    """
    cells = df.select(
        row_oe(F.col("cim_oe_id")).alias("oe"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("domain"), _c(c).cast("string").alias("value"))
                    for c, d in coded.items()
                ]
            )
        ),
    )
    counted = cells.groupBy("column_name", "domain", "oe", "value").agg(F.count(F.lit(1)).alias("row_count"))
    known = codes.select("domain", "oe", F.col("code").alias("value"), F.lit(True).alias("hit"))
    joined = counted.join(known, ["domain", "oe", "value"], "left")
    return joined.select(
        "column_name",
        "oe",
        "value",
        F.col("row_count").cast("long"),
        F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("hit").isNotNull())
        .alias("in_code_list"),
        "domain",
    )


def fold_code(c: Column) -> Column:
    """A code trimmed of white space (Unicode included) and upper-cased."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def code_fix_suggestions(profile: DataFrame, codes: DataFrame) -> DataFrame:
    """For values missing from the list: the one code equal up to case and blanks."""
    misses = profile.where(F.col("value").isNotNull() & ~F.col("in_code_list"))
    folded = codes.select("domain", "oe", fold_code(F.col("code")).alias("fold"), "code")
    candidates = folded.groupBy("domain", "oe", "fold").agg(
        F.count_distinct("code").alias("k"), F.min("code").alias("code")
    )
    joined = misses.withColumn("fold", fold_code(F.col("value"))).join(
        candidates, ["domain", "oe", "fold"], "left"
    )
    return joined.select(
        "column_name",
        "oe",
        "value",
        "row_count",
        F.when(F.col("k") == 1, F.col("code")).alias("suggestion"),
    )
