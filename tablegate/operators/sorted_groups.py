"""Running totals and neighbours within sorted groups of any size.

A window over a group puts the whole group into one task. Here the rows are
range-partitioned and sorted by (group, order), so a large group covers
several partitions. Windows work inside each partition, and what earlier
partitions hold of a group comes from a broadcast table with at most two rows
per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.plans.workspace import ensure_checkpoint_dir


def _placed(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows in global order with their group, partition and place, which the checkpoint keeps for all later uses."""
    ensure_checkpoint_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    return placed.withColumns({
        "_group": F.struct(F.lit(0).alias("_"), *group),
        "_part": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id(),
    }).checkpoint()


def _border_groups(placed: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` per partition of the groups at its borders: only these can lie in other partitions as well."""
    borders = placed.groupBy("_part").agg(F.min_by("_group", "_at").alias("a"), F.max_by("_group", "_at").alias("b"))
    borders = borders.select(F.explode(F.array("a", "b")).alias("_group")).distinct()
    return placed.join(F.broadcast(borders), "_group").groupBy("_group", "_part").agg(*totals)


def _within():
    return Window.partitionBy("_part", "_group").orderBy("_at")


def _earlier_parts():
    return Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column],
    xors: dict[str, Column] | None = None,
) -> DataFrame:
    """``rows`` with running sums and running XORs of whole numbers, each row's own included.

    ``group`` may be empty: then the totals run over all rows. NULLs in it are
    equal. Rows that tie in ``order`` come in an arbitrary order, which stays
    the same for all uses of the result.
    """
    added = {**sums, **(xors or {})}

    def total(name: str) -> Column:
        return F.bit_xor(name) if xors and name in xors else F.sum(name)

    def combined(name: str) -> Column:
        before = F.coalesce(F.col(f"_{name}"), F.lit(0))
        return F.col(name).bitwiseXOR(before) if xors and name in xors else F.col(name) + before

    placed = _placed(rows.withColumns({n: c.cast("long") for n, c in added.items()}), group, order)
    held = _border_groups(placed, *[total(n).alias(n) for n in added])
    carried = held.select("_group", "_part", *[total(n).over(_earlier_parts()).alias(f"_{n}") for n in added])
    own = placed.withColumns({n: total(n).over(_within().rowsBetween(Window.unboundedPreceding, 0)) for n in added})
    joined = own.join(F.broadcast(carried), ["_part", "_group"], "left")
    return joined.withColumns({n: combined(n) for n in added}).select(*rows.columns, *added)


def with_previous(rows: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``position`` in their group, from 1, and ``previous``: the row before's ``values``, NULL for the first."""
    placed = _placed(rows, group, order)
    kept = F.struct(*values)
    held = _border_groups(placed, F.count(F.lit(1)).alias("_rows"), F.max_by(kept, "_at").alias("_last"))
    carried = held.select(
        "_group", "_part", F.sum("_rows").over(_earlier_parts()).alias("_before"), F.last("_last").over(_earlier_parts()).alias("_last")
    )
    own = placed.withColumns({"position": F.row_number().over(_within()), "previous": F.lag(kept).over(_within())})
    joined = own.join(F.broadcast(carried), ["_part", "_group"], "left")
    whole = {"position": F.col("position") + F.coalesce("_before", F.lit(0)), "previous": F.coalesce("previous", "_last")}
    return joined.withColumns(whole).select(*rows.columns, "position", "previous")
