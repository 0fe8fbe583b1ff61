"""Following deliveries over time: passes after failures, lasting violations, missing months.

A submission is the record of a delivered table that failed its checks. A
table that passed leaves a folder in the lake instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Folder of a passed table: OE, entity, 14-digit UTC stamp and delivered name.
PASSED_FOLDER = r"(?s)^.*/dq_passed/([^/]*)/[^/]*/([0-9]{14})-([^/]*)/\z"


def passes(published: DataFrame) -> DataFrame:
    """(oe_short_name, source, passed_at) of every complete folder of a passed table.

    Folders whose stamp is no real time are left out.
    """

    def part(i: int):
        return F.regexp_extract("path", PASSED_FOLDER, i)

    found = published.where(F.col("complete") & F.col("path").rlike(PASSED_FOLDER)).select(
        part(1).alias("oe_short_name"),
        part(3).alias("source"),
        F.try_to_timestamp(F.concat(part(2), F.lit("Z")), F.lit("yyyyMMddHHmmssX")).alias("passed_at"),
    )
    return found.where("passed_at IS NOT NULL")


def submission_history(submissions: DataFrame, errors: DataFrame, published: DataFrame) -> DataFrame:
    """Each submission with its logged errors and the first pass of the same table after it.

    Submissions and passes of a table are sorted together by time, latest
    first. What a submission has seen of passes by then are the later ones,
    and their minimum is the first, so no submission meets every pass.
    """
    counts = errors.where("hk_submission IS NOT NULL").groupBy(F.col("hk_submission").alias("hk")).agg(F.count(F.lit(1)).alias("error_count"))
    told = submissions.select("hk", "oe_short_name", "source", "reporting_period", F.col("load_timestamp").alias("at"))
    passed = passes(published).distinct().withColumn("at", F.col("passed_at"))
    # A pass at the very time of a submission sorts behind it and does not count.
    latest_first = Window.partitionBy("oe_short_name", "source").orderBy(F.desc("at"), F.col("passed_at").isNotNull())
    both = told.unionByName(passed, allowMissingColumns=True)
    seen = both.withColumn("passed_at", F.min("passed_at").over(latest_first.rowsBetween(Window.unboundedPreceding, 0)))
    return seen.where("hk IS NOT NULL").join(counts, "hk", "left").select(
        "hk",
        "oe_short_name",
        "source",
        "reporting_period",
        F.coalesce("error_count", F.lit(0)).alias("error_count"),
        F.col("passed_at").isNotNull().alias("later_passed"),
        "passed_at",
    )


def violation_carryover(submissions: DataFrame, errors: DataFrame) -> DataFrame:
    """Per submission: violations that are new, persist or are resolved since the table's previous one.

    A violation is a distinct (identifier, field_name, error_text), NULLs being
    equal. Each one is sent to its own submission as present and to the next
    one as past; there, the two marks tell its state. Large sets are so
    compared by a grouped aggregate, never as sets.
    """
    in_time = Window.partitionBy("oe_short_name", "source").orderBy("reporting_period", "load_timestamp", "hk")
    ordered = submissions.select(
        "hk",
        "oe_short_name",
        "source",
        "reporting_period",
        F.lag("reporting_period").over(in_time).alias("previous_period"),
        F.lead("hk").over(in_time).alias("next_hk"),
    )
    violation = ["identifier", "field_name", "error_text"]
    distinct = errors.where("hk_submission IS NOT NULL").select(F.col("hk_submission").alias("hk"), *violation).distinct()
    present = F.struct(F.col("hk"), F.lit(1).alias("mark"))
    past = F.struct(F.col("next_hk").alias("hk"), F.lit(2).alias("mark"))
    sent = distinct.join(ordered.select("hk", "next_hk"), "hk").select(*violation, F.explode(F.array(present, past)).alias("to"))
    states = sent.where("to.hk IS NOT NULL").groupBy("to.hk", *violation).agg(F.sum("to.mark").alias("state"))
    counts = states.groupBy("hk").agg(*[
        F.count_if(F.col("state") == state).alias(name)
        for state, name in ((1, "new_violations"), (3, "persisting_violations"), (2, "resolved_violations"))
    ])
    return ordered.drop("next_hk").join(counts, "hk", "left").fillna(0, counts.columns[1:])


def missing_months(files: DataFrame) -> DataFrame:
    """Months without a file of an OE's entity table, after the first one and up to the latest month of any file.

    ``files`` has oe, canonical and delivered_at; rows without one of them are left out.
    """
    known = files.dropna(subset=["oe", "canonical", "delivered_at"])
    month = F.trunc("delivered_at", "MM")
    months = known.groupBy("oe", "canonical", month.alias("month")).agg(F.max("delivered_at").alias("last_delivered_at"))
    latest = known.agg(F.max(month)).scalar()
    in_time = Window.partitionBy("oe", "canonical").orderBy("month")
    ahead = months.withColumns({"from": F.add_months("month", 1), "next": F.coalesce(F.lead("month").over(in_time), F.add_months(latest, 1))})
    gaps = ahead.where(F.col("from") < F.col("next"))
    missing = F.explode(F.sequence("from", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH")))
    return gaps.select("oe", "canonical", missing.alias("missing_month"), "last_delivered_at")
