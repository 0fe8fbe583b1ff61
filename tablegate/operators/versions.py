"""Satellite versions: current state, upserts and validity intervals.

Satellites deliver versions of a business key's attributes. The current
version is the greatest by business effective time, then load time, then
last modification time, with remaining ties broken by the whole row compared
as text; NULLs order lowest. That choice is an associative ``max`` over a
struct, so Spark combines it map-side before the shuffle: a key holding a
third of all rows still leaves one small record per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.operators.sorted_groups import with_previous
from tablegate.plans.workspace import ensure_checkpoint_dir
from tablegate.sources import files

VERSION_ORDER = ("biz_eff_from_ts", "cim_load_from_ts", "cim_last_modification_ts")
# Equal values of these types have equal texts; zeros of a double may differ in sign.
SAME_TEXT_TYPES = ("timestamp", "date", "string")


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def version_rank(df: DataFrame, order: Sequence[str] = VERSION_ORDER) -> Column:
    """Struct ordering versions: the order columns, then every column as text.

    Versions that tie in an order column have the same text there, so that
    text is left out where the type allows.
    """
    settled = {c for c, kind in df.dtypes if c in order and kind in SAME_TEXT_TYPES}
    texts = [_c(c).cast("string").alias(f"t{i}") for i, c in enumerate(df.columns) if c not in settled]
    return F.struct(*[_c(c).alias(f"o{i}") for i, c in enumerate(order)], *texts)


def latest_versions(df: DataFrame, key: str = "bk", order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per non-NULL key: its latest version, all columns kept.

    Text and order columns are read back from the rank, so that they are
    shuffled once; the other columns go beside it with their own types.
    """
    ranked = {c: f"t{i}" for i, (c, kind) in enumerate(df.dtypes) if kind == "string"}
    ranked |= {c: f"o{i}" for i, c in enumerate(order)}
    beside = {c: f"v{i}" for i, c in enumerate(df.columns) if c not in ranked}
    version = F.struct(version_rank(df, order).alias("rank"), *[_c(c).alias(v) for c, v in beside.items()])
    return (
        df.where(_c(key).isNotNull())
        .groupBy(_c(key).alias("__key"))
        .agg(F.max(version).alias("__best"))
        .select(*[F.col(f"__best.{beside[c]}" if c in beside else f"__best.rank.{ranked[c]}").alias(c) for c in df.columns])
    )


def merge_current(state: DataFrame | None, batch: DataFrame, key: str = "bk") -> DataFrame:
    """The current state after merging a batch of versions (idempotent)."""
    merged = batch if state is None else state.unionByName(batch.select(*state.columns))
    return latest_versions(merged, key)


class CurrentStateTable:
    """A current-state table kept as successive complete versions in a folder.

    Each merge reads the newest complete version, merges the batch and writes
    the result as the next version; readers always see a complete version.
    """

    def __init__(self, spark, root: str, key: str = "bk"):
        self.spark, self.root, self.key = spark, root.rstrip("/") + "/", key

    def _versions(self) -> list[int]:
        fs, p = files.fs_path(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}v={versions[-1]:08d}")

    def merge(self, batch: DataFrame) -> DataFrame:
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        merged = merge_current(self.current(), batch, self.key)
        merged.write.mode("overwrite").parquet(f"{self.root}v={nxt:08d}")
        return self.current()


def validity_intervals(
    df: DataFrame,
    key: str = "bk",
    valid_from: str = "biz_eff_from_ts",
    tie_breaker: str = "cim_load_from_ts",
    partitions: int | None = None,
) -> DataFrame:
    """Turn versions into ``[valid_from, valid_to)`` intervals per key.

    Exact repeated rows count once. Versions are ordered by ``valid_from``,
    then ``tie_breaker`` (NULL lowest), then all columns as text.

    A key's versions are never gathered in one task, however many there are:
    the versions are range-partitioned and sorted by (key, order), so a hot
    key spans several partitions. Windows over (partition, key) number the rows
    and find successors. Only the keys at the borders of partitions can go on
    in another one. For those, two rows per partition at most, the rows
    in earlier partitions and the first version in the next one are added from
    a broadcast table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = df.columns
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = df.where(_c(key).isNotNull() & _c(valid_from).isNotNull()).distinct()
    order = F.struct(
        _c(valid_from).alias("a"),
        _c(tie_breaker).alias("b"),
        *[_c(c).cast("string").alias(f"t{i}") for i, c in enumerate(cols)],
    )
    # The checkpoint keeps partition numbers and places identical for every later use.
    placed = (
        d.select(_c(key).alias("__key"), _c(valid_from).alias("__from"), order.alias("__order"))
        .repartitionByRange(n_parts, "__key", "__order")
        .sortWithinPartitions("__key", "__order")
        .select(F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__at"), "__key", "__from")
        .checkpoint()
    )
    borders = placed.groupBy("__pid").agg(F.min("__key").alias("first"), F.max("__key").alias("last"))
    borders = borders.select(F.explode(F.array("first", "last")).alias("__key")).distinct()
    runs = placed.join(F.broadcast(borders), "__key").groupBy("__key", "__pid")
    runs = runs.agg(F.count(F.lit(1)).alias("__n"), F.min_by("__from", "__at").alias("__start"))
    across = Window.partitionBy("__key").orderBy("__pid")
    runs = runs.select(
        "__key",
        "__pid",
        (F.sum("__n").over(across) - F.col("__n")).alias("__before"),
        F.lead("__start").over(across).alias("__after"),
    )
    within = Window.partitionBy("__pid", "__key").orderBy("__at")
    numbered = placed.withColumns({"__no": F.row_number().over(within), "__next": F.lead("__from").over(within)})
    valid_to = F.coalesce("__next", "__after")
    return numbered.join(F.broadcast(runs), ["__key", "__pid"], "left").select(
        F.col("__key").alias(key),
        (F.col("__no") + F.coalesce("__before", F.lit(0))).cast("int").alias("version_no"),
        F.col("__from").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def change_log(df: DataFrame, compared: Sequence[str], key: str = "bk", effective: str = "biz_eff_from_ts") -> DataFrame:
    """Each value that differs from the key's version just before, one row per version and column.

    Exact repeated rows count once, rows without a key are left out. Versions
    come in the order that makes the last one the current one. NULL equals
    NULL and NaN equals NaN; old and new values are given as text. A key's
    versions may span any number of partitions.
    """
    versions = df.where(_c(key).isNotNull()).distinct()
    rank = version_rank(versions)
    values = F.struct(*[_c(c).cast("string").alias(c) for c in compared]).alias("now")
    placed = with_previous(versions.select(key, effective, rank.alias("rank"), values), [key], ["rank"], ["now"])
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"previous.now.`{c}`").alias("old_value"), F.col(f"now.`{c}`").alias("new_value"))
        for c in compared
    ])
    rows = placed.where("position > 1").select(
        key, F.col("position").cast("int").alias("version_no"), F.col(effective).alias("effective_from"), F.inline(changes)
    )
    return rows.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        key, "version_no", "column_name", "effective_from", "old_value", "new_value"
    )
