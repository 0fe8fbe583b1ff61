"""Structured Streaming jobs over delivery files as they land.

Every job reads a file stream (Parquet by default, schema fixed up front),
writes to a file sink whose commit log, together with the query checkpoint,
makes output exactly-once: a job stopped between micro-batches resumes from
its checkpoint without losing or repeating rows.

* Violations: the single-pass validation is stateless, so it runs unchanged
  on each micro-batch.
* Daily counts: a streaming aggregate by load day without a watermark, so
  rows arriving any number of months late still count; its state is one row
  per day, and each micro-batch leaves a complete snapshot of the result.
* De-duplication: exact repeated rows are dropped with ``dropDuplicates``
  on a 32-byte SHA-256 digest of the whole row, so the seen-row state in the
  checkpoint holds one digest per distinct row instead of the row itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.functions.digest import row_digest
from tablegate.operators.codes import CodeContext
from tablegate.operators.normalize import normalize
from tablegate.operators.validate import any_bad, compile_rules, usable_violations
from tablegate.plans import catalog
from tablegate.plans.workspace import run_folder


class UnusableStreamRules(ValueError):
    """A rule of the suite cannot run on the stream's schema."""


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    sink: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        root = root.rstrip("/") + "/"
        return cls(root + "output", root + "checkpoint")


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet", max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source)


def _plan(stream: DataFrame, canonical: str, codes: CodeContext | None):
    entity = catalog.ENTITIES[canonical]
    plan = compile_rules(stream, entity.rules, entity.identifier, codes)
    if plan.unusable:
        names = [r.field_name for r in plan.unusable]
        raise UnusableStreamRules(f"{canonical}: rules cannot run on the stream: {names}")
    return plan


def violations(stream: DataFrame, canonical: str, codes: CodeContext | None) -> DataFrame:
    """Violations of typed streaming rows; stateless, one pass per micro-batch."""
    return usable_violations(_plan(normalize(stream), canonical, codes))


def daily_counts(stream: DataFrame, canonical: str, codes: CodeContext | None, event_time: str = "cim_load_from_ts") -> DataFrame:
    """Rows and failing rows per load day, a streaming aggregate.

    No watermark: rows arriving months late still update their day, and the
    state holds one small row per day.
    """
    plan = _plan(normalize(stream), canonical, codes)
    rows = plan.prepared.where(F.col(event_time).isNotNull())
    return rows.groupBy(F.to_date(F.col(event_time)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_bad(plan)).alias("failing_rows")
    )


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row once, whatever the arrival order or batching.

    Rows are told apart by their digest, so the state grows by 32 bytes per
    distinct row whatever the row width. Without an event-time bound every
    digest is kept; at scale run the job on the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``) so state lives on
    executor disk rather than in executor memory.
    """
    columns = stream.columns
    return stream.withColumn("__row_digest", row_digest(stream)).dropDuplicates(["__row_digest"]).select(*columns)


def run_to_files(stream: DataFrame, paths: StreamPaths, fmt: str = "parquet") -> None:
    """Append a stream's rows to a file sink until everything available is done."""
    query = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start(paths.sink)
    )
    query.awaitTermination()


def run_snapshots(aggregate: DataFrame, paths: StreamPaths, fmt: str = "parquet") -> None:
    """Keep a streaming aggregate's full result as one snapshot per micro-batch.

    Each epoch's snapshot goes to its own folder, overwritten if the epoch is
    replayed after a failure, so readers take the newest complete snapshot.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{paths.sink}/epoch={epoch:012d}")

    query = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_snapshot(spark: SparkSession, paths: StreamPaths, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    from tablegate.sources.files import fs_path

    fs, p = fs_path(spark, paths.sink)
    epochs = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("epoch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
                epochs.append(name)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(f"{paths.sink}/{max(epochs)}")


def read_output(spark: SparkSession, paths: StreamPaths, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).schema(schema).load(paths.sink)


# --- jobs over a folder of delivered tables ----------------------------------------------


def _source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _stream_source(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table's file, which a file stream can watch."""
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _codes(spark, tables_dir) -> CodeContext:
    return CodeContext.from_table(spark.read.parquet(_source(tables_dir, "ref_codes")))


def claim_part_violations_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Violations of claim-part rows as their files arrive."""
    src = _source(tables_dir, "clm_part_sat")
    schema = spark.read.parquet(src).schema
    paths = StreamPaths.under(root or run_folder(spark, "stream_violations"))
    out = violations(read_stream(spark, _stream_source(tables_dir, "clm_part_sat"), schema), "clm_part_sat", _codes(spark, tables_dir))
    run_to_files(out, paths)
    return read_output(spark, paths, out.schema)


def daily_quality_counts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows and failing rows per load day, as claim-part rows stream in."""
    src = _source(tables_dir, "clm_part_sat")
    schema = spark.read.parquet(src).schema
    paths = StreamPaths.under(root or run_folder(spark, "stream_daily_counts"))
    counts = daily_counts(read_stream(spark, _stream_source(tables_dir, "clm_part_sat"), schema), "clm_part_sat", _codes(spark, tables_dir))
    run_snapshots(counts, paths)
    return latest_snapshot(spark, paths, "day date, rows bigint, failing_rows bigint")


def distinct_claim_parts_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Claim-part rows with exact repeats dropped, as delivered."""
    src = _source(tables_dir, "clm_part_sat")
    schema = spark.read.parquet(src).schema
    paths = StreamPaths.under(root or run_folder(spark, "stream_dedup"))
    run_to_files(distinct_rows(read_stream(spark, _stream_source(tables_dir, "clm_part_sat"), schema)), paths)
    return read_output(spark, paths, schema)
