"""Reporting tables: submissions and the error log.

Both are append-only tables in a folder (Parquet by default). A submission
row is keyed by ``hk``; appending skips keys already stored, through a left
anti join against what the table holds, so a rerun never duplicates a
submission. Error-log rows carry ``hk_submission`` and are appended as they
come: a rerun appends them again, as the reporting side expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegate.sources.files import target_state

VIOLATION_COLUMNS = (
    "identifier",
    "field_name",
    "field_value",
    "error_type",
    "error_text",
    "error_criticality",
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("hk", T.StringType()),
        T.StructField("oe_short_name", T.StringType()),
        T.StructField("organization_id", T.IntegerType()),
        T.StructField("functional_area_id", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("reporting_period", T.DateType()),
    ]
)


def read_table(df_like: DataFrame, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    spark = df_like.sparkSession
    if target_state(spark, path) == "absent":
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path)


def append_submissions(submissions: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append the rows whose ``hk`` the table does not hold yet.

    Rows of the batch sharing an ``hk`` are reduced to one first.
    """
    batch = submissions.select(*SUBMISSION_SCHEMA.fieldNames()).dropDuplicates(["hk"])
    stored = read_table(submissions, path, SUBMISSION_SCHEMA, fmt).select("hk")
    fresh = batch.join(stored, "hk", "left_anti")
    fresh.write.format(fmt).mode("append").save(path)


def append_error_log(
    violations: DataFrame, hk_submission, path: str, fmt: str = "parquet"
) -> None:
    """Append violations tagged with their submission key.

    ``hk_submission`` is a column (or a literal key for one table's batch).
    """
    hk = hk_submission if not isinstance(hk_submission, str) else F.lit(hk_submission)
    rows = violations.select(*VIOLATION_COLUMNS, hk.alias("hk_submission"))
    rows.write.format(fmt).mode("append").save(path)


def read_submissions(spark_df_like: DataFrame, path: str) -> DataFrame:
    return read_table(spark_df_like, path, SUBMISSION_SCHEMA)
