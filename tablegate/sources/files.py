"""File sources and sinks for delivered tables.

Tables are read lazily as Parquet (the default), JSON lines or CSV, and typed
by column-name convention unless ``normalize=False``. Writes honour three save
modes: fail when the target exists, always overwrite, or overwrite only a
target that no finished write completed. A finished write is recognised by
the ``_SUCCESS`` marker that Spark's file committer leaves behind.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablegate.operators.normalize import normalize as _normalize

FORMATS = ("parquet", "json", "csv")

ERROR_IF_EXISTS = "error_if_exists"
OVERWRITE = "overwrite"
OVERWRITE_IF_INCOMPLETE = "overwrite_if_incomplete"
SAVE_MODES = (ERROR_IF_EXISTS, OVERWRITE, OVERWRITE_IF_INCOMPLETE)

# Text formats keep microseconds (Spark's default keeps milliseconds only).
TEXT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_OPTIONS = dict(TEXT_TIME_OPTIONS)
# CSV keeps blanks as delivered, doubles quotes inside quoted values, and
# writes empty text as an empty field, which reads back as NULL.
CSV_OPTIONS = {
    **TEXT_TIME_OPTIONS,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


class TargetExists(FileExistsError):
    """The target of an ``error_if_exists`` write already holds data."""


def load_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    *,
    schema: T.StructType | str | None = None,
    normalize: bool = True,
) -> DataFrame:
    """Read a table lazily and type it by naming convention."""
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    return _normalize(df) if normalize else df


def load_parquet(spark, path, options=None, **kw) -> DataFrame:
    return load_table(spark, path, "parquet", options, **kw)


def load_json(spark, path, options=None, **kw) -> DataFrame:
    return load_table(spark, path, "json", {**JSON_OPTIONS, **(options or {})}, **kw)


def load_csv(spark, path, options=None, *, one_line_rows: bool = False, **kw) -> DataFrame:
    """Read CSV. Set ``one_line_rows`` if no value holds a line break: large files are then read in parts."""
    lines = {"multiLine": "false"} if one_line_rows else {}
    return load_table(spark, path, "csv", {**CSV_OPTIONS, **lines, **(options or {})}, **kw)


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path itself, for listing and markers."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def target_state(spark: SparkSession, path: str) -> str:
    """``absent``, ``complete`` (finished write) or ``incomplete``."""
    fs, p = fs_path(spark, path)
    if not fs.exists(p):
        return "absent"
    if fs.exists(p.suffix("/_SUCCESS")):
        return "complete"
    return "incomplete"


def save_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = OVERWRITE,
    options: Mapping[str, str] | None = None,
) -> str:
    """Write ``df`` under a save mode; returns ``written`` or ``kept``.

    ``error_if_exists`` raises :class:`TargetExists` when the target exists.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    spark = df.sparkSession
    state = target_state(spark, path)
    if mode == ERROR_IF_EXISTS and state != "absent":
        raise TargetExists(path)
    if mode == OVERWRITE_IF_INCOMPLETE and state == "complete":
        return "kept"
    writer = df.write.format(fmt).options(**dict(options or {}))
    writer.mode("errorifexists" if mode == ERROR_IF_EXISTS else "overwrite").save(path)
    return "written"


def save_parquet(df, path, mode=OVERWRITE, options=None) -> str:
    return save_table(df, path, "parquet", mode, options)


def save_json(df, path, mode=OVERWRITE, options=None) -> str:
    return save_table(df, path, "json", mode, {**JSON_OPTIONS, **(options or {})})


def save_csv(df, path, mode=OVERWRITE, options=None) -> str:
    return save_table(df, path, "csv", mode, {**CSV_OPTIONS, **(options or {})})


def default_options(fmt: str) -> dict:
    """Options this library reads and writes a text format with."""
    return {"json": JSON_OPTIONS, "csv": CSV_OPTIONS}.get(fmt, {})


def delivery_path(root: str, oe: str, table: str, fmt: str = "parquet") -> str:
    """Landing path of one delivered table: ``{root}raw_parquet/{oe}/{t}/{t}.{ext}``."""
    ext = {"parquet": "snappy.parquet", "json": "json", "csv": "csv"}[fmt]
    return f"{root}raw_parquet/{oe}/{table}/{table}.{ext}"


def scan_delivery(
    spark: SparkSession,
    root: str,
    oe: str,
    tables: Iterable[str],
    *,
    normalize: bool = True,
) -> dict[str, DataFrame]:
    """Read each table of one OE delivery from the landing layout (lazily)."""
    return {
        t: load_parquet(spark, delivery_path(root, oe, t), normalize=normalize) for t in tables
    }
