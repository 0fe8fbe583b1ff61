"""Repairing codes that miss their code list only by case or blanks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.operators.codes import row_oe


def with_repairs(rows: DataFrame, suggestions: DataFrame, columns: Iterable[str], oe_column: str = "cim_oe_id") -> DataFrame:
    """``rows`` with their suggested codes in place and, in ``repairs``, what was replaced.

    ``suggestions`` has one row (column_name, oe, value, suggestion) per value
    of a column and OE; those without a suggestion change nothing. ``repairs``
    is an array of (column_name, old_value, new_value), empty for most rows.
    The suggestions of all columns are joined by size, so Spark broadcasts them while they are few.
    """
    known = suggestions.where("suggestion IS NOT NULL AND oe IS NOT NULL")
    names = rows.columns
    changes = []
    for column in columns:
        found = known.where(F.col("column_name") == column).select(
            F.col("oe").alias("_oe"), F.col("value").alias("_value"), F.col("suggestion").alias(f"_new_{column}")
        )
        matches = (row_oe(F.col(oe_column)) == F.col("_oe")) & (F.col(column) == F.col("_value"))
        rows = rows.join(found, matches, "left").drop("_oe", "_value")
        change = F.struct(F.lit(column).alias("column_name"), F.col(column).alias("old_value"), F.col(f"_new_{column}").alias("new_value"))
        changes.append(F.when(F.col(f"_new_{column}").isNotNull(), change))
    repaired = {c: F.coalesce(f"_new_{c}", c) for c in names if f"_new_{c}" in rows.columns}
    return rows.withColumn("repairs", F.array_compact(F.array(*changes))).withColumns(repaired).select(*names, "repairs")


def repair_log(repaired: DataFrame, key: str = "bk") -> DataFrame:
    """One row per replaced value: the row's key, column, old and new text."""
    return repaired.select(key, F.inline("repairs"))
