"""Exact per-group medians without gathering a group in one task.

An exact median needs ranks, and a window partitioned by group would put a
hot group (a third of all rows, say) into a single task. Instead equal values
are counted first, so a repeated value is one row however often it occurs.
The distinct values are range-partitioned by (group, value). The counts of each
group in each partition tell which partitions hold its middle, and only there,
two at most for a group, are the values put in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.plans.workspace import ensure_checkpoint_dir


def placed_values(df: DataFrame, groups: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """(groups, __v, __n, __pid): distinct values, how often each occurs and its range partition."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = df.groupBy(*groups, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    # The checkpoint keeps the partition numbers identical for every later use.
    return counted.repartitionByRange(n_parts, *groups, "__v").withColumn("__pid", F.spark_partition_id()).checkpoint()


def exact_medians(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    out: str = "median",
    partitions: int | None = None,
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two for even sizes).

    NULL group keys form groups of their own; NULL values must be removed first.
    """
    placed = placed_values(df, groups, value, partitions)
    earlier = Window.partitionBy(*groups).orderBy("__pid")
    parts = placed.groupBy("__pid", *groups).agg(F.sum("__n").alias("__part"))
    parts = parts.withColumns(
        {"__upto": F.sum("__part").over(earlier), "__of": F.sum("__part").over(Window.partitionBy(*groups))}
    )
    # Positions of the middle, counted from 0; equal for odd sizes.
    low, high = F.floor((F.col("__of") - 1) / 2), F.floor(F.col("__of") / 2)
    middle = parts.where((F.col("__upto") > low) & (F.col("__upto") - F.col("__part") <= high)).select(
        F.col("__pid").alias("__p"),
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)],
        (F.col("__upto") - F.col("__part")).alias("__before"),
        low.alias("__low"),
        high.alias("__high"),
    )
    same = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(groups)]
    near = placed.join(middle, reduce(lambda a, b: a & b, same, F.col("__pid") == F.col("__p")))
    running = F.sum("__n").over(Window.partitionBy("__pid", *groups).orderBy("__v"))
    ranked = near.withColumn("__end", F.col("__before") + running)
    first = F.col("__end") - F.col("__n")
    held = (F.col("__end") > F.col("__low")) & (first <= F.col("__high"))
    return ranked.where(held).groupBy(*groups).agg(F.avg("__v").alias(out))
