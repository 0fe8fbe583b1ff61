"""One table per entity from the many delivery folders of the clean zone.

The clean zone holds ``{zone}{oe}/{entity}/{stamp}-{source}/``, a folder for
each delivered table. A merge reads the complete folders that no earlier merge
has taken and writes their rows as one more part of the entity's table,
partitioned by load year and month. The part counts once the list of its folders is
written beside it. A merge that stops earlier leaves a part that readers and
later merges ignore, so every folder's rows are in the table exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.sources.files import fs_path, target_state

LOAD_TIME = "cim_load_from_ts"
#: Names in a part that Spark's readers skip.
FOLDERS = "_folders"


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return []
    found = (s for s in fs.listStatus(p) if s.isDirectory())
    return sorted(s.getPath().toString().rstrip("/") + "/" for s in found)


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def delivery_folders(spark: SparkSession, zone: str) -> dict[str, list[str]]:
    """The complete delivery folders of each entity, of all OEs."""
    found: dict[str, list[str]] = {}
    for oe in _subfolders(spark, zone):
        for entity in _subfolders(spark, oe):
            complete = [f for f in _subfolders(spark, entity) if target_state(spark, f) == "complete"]
            found.setdefault(_name(entity), []).extend(complete)
    return found


class ConsolidatedTable:
    """An entity's table at ``path``, made of parts that each merged some delivery folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/") + "/"

    def _parts(self) -> list[str]:
        return [p for p in _subfolders(self.spark, self.path) if target_state(self.spark, p + FOLDERS) == "complete"]

    def merged_folders(self) -> set[str]:
        """The delivery folders whose rows the table holds."""
        parts = [p + FOLDERS for p in self._parts()]
        return {r["value"] for r in self.spark.read.text(parts).collect()} if parts else set()

    def merge(self, folders: list[str]) -> list[str]:
        """Add the rows of the folders not merged before; returns these folders.

        One merge at a time may run on a table.
        """
        done = self.merged_folders()
        new = [f for f in folders if f not in done]
        if new:
            part = f"{self.path}part={uuid.uuid4().hex}/"
            rows = self.spark.read.option("mergeSchema", "true").parquet(*new)
            dated = rows.withColumns({"load_year": F.year(LOAD_TIME), "load_month": F.month(LOAD_TIME)})
            # Each month's rows meet in few files; adaptive execution splits a month that is too large for one task.
            dated.hint("rebalance", "load_year", "load_month").write.partitionBy("load_year", "load_month").parquet(part)
            self.spark.createDataFrame([(f,) for f in new], "value string").coalesce(1).write.text(part + FOLDERS)
        return new

    def read(self) -> DataFrame:
        """All merged rows, with load_year and load_month; both are NULL without a load time."""
        reader = self.spark.read.option("mergeSchema", "true").option("basePath", self.path)
        return reader.parquet(*self._parts()).drop("part")


def consolidate(spark: SparkSession, zone: str, target: str) -> dict[str, ConsolidatedTable]:
    """Merge every entity of the clean zone into its table ``{target}{entity}/``."""
    tables = {}
    for entity, folders in delivery_folders(spark, zone).items():
        tables[entity] = ConsolidatedTable(spark, f"{target}{entity}")
        tables[entity].merge(folders)
    return tables


def rows_by_load_month(tables: dict[str, ConsolidatedTable]) -> DataFrame:
    """(canonical, load_year, load_month, row_count) of the merged tables."""
    counts = [
        t.read().groupBy("load_year", "load_month").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("canonical"), "*")
        for name, t in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
