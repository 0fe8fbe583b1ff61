"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns ``replicas`` points on a ring of ``CELLS`` cells, and a
document belongs to the cell that its key hashes to. It goes to the next
shard clockwise, unless that shard is full: then it continues clockwise to the
next one with room. Shard sizes are therefore guaranteed, and adding a shard
moves few documents besides those that the new shard takes.

Documents of a cell are interchangeable, so only the row counts of the cells
decide who overflows. Those counts are at most ``CELLS`` numbers whatever the
size of the table; the rows themselves are ranked within their cells by Spark.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096


def clockwise_shards(shards: int, replicas: int) -> list[list[int]]:
    """For each cell the shards in the order in which the ring meets them."""
    points = sorted((zlib.crc32(f"{s}:{r}".encode()) % CELLS, s) for s in range(shards) for r in range(replicas))
    orders = []
    for cell in range(CELLS):
        start = next((i for i, p in enumerate(points) if p[0] >= cell), 0)
        orders.append(list(dict.fromkeys(s for _, s in points[start:] + points[:start])))
    return orders


def place_cells(counts: dict[int, int], shards: int, replicas: int, slack: float) -> list[dict]:
    """Which ranks of each cell go to which shard, and the first slot they take there.

    Step k sends what is left of each cell to its k-th shard clockwise, cell by
    cell, as far as that shard has room.
    """
    total = sum(counts.values())
    share, extra = divmod(total, shards)
    room = [share + (s < extra) + int(slack * total / shards) for s in range(shards)]
    used = [0] * shards
    placed = dict.fromkeys(counts, 0)
    orders = clockwise_shards(shards, replicas)
    spans = []
    for step in range(shards):
        for cell in sorted(counts):
            shard = orders[cell][step]
            n = min(counts[cell] - placed[cell], room[shard] - used[shard])
            if n > 0:
                first = placed[cell]
                spans.append({"cell": cell, "first": first, "end": first + n, "shard": shard, "base": used[shard] - first})
                placed[cell] += n
                used[shard] += n
    return spans


def assign_shards(rows: DataFrame, key: list[str], shards: int, replicas: int = 64, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``slack`` is the share by which a shard may exceed the mean; with 0 the row
    counts of any two shards differ by one at most. NULL keys hash like any
    other value, rows with equal keys are interchangeable, and an empty table
    stays empty. Columns named shard or slot are replaced; all others are kept.
    """
    spark = rows.sparkSession
    place = F.xxhash64(*key)
    kept = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    # The row stays in one column, so that no name in it can clash with another.
    placed = rows.select(kept, F.struct(*key).alias("key"), place.alias("_place"), F.pmod(place, F.lit(CELLS)).cast("int").alias("_cell"))
    counts = {r["_cell"]: r["n"] for r in placed.groupBy("_cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    spans = json.dumps(place_cells(counts, shards, replicas, slack))
    shape = "array<struct<cell:int,first:long,end:long,shard:int,base:long>>"
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(spans), shape)))
    order = Window.partitionBy("_cell").orderBy("_place", "key")
    ranked = placed.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    # At most a few rows a cell.
    here = (F.col("_cell") == F.col("cell")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("end"))
    slot = (F.col("base") + F.col("_rank")).alias("slot")
    return ranked.join(F.broadcast(plan), here).select("row.*", "shard", slot)
