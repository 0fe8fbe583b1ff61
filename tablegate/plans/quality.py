"""Data-quality roll-ups over checked tables.

Counts of rows and violations come from one aggregate per table that sums
the rules' failure flags, so they need neither the exploded violations nor a
second scan. Roll-ups keyed by table are joined to submission records only
after aggregation, when both sides are small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.functions.parsing import sql_string
from tablegate.operators.codes import CodeContext, row_oe
from tablegate.operators.validate import any_bad, compile_rules, run_checks
from tablegate.plans import catalog


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _plan(df: DataFrame, canonical: str, codes: CodeContext | None):
    entity = catalog.ENTITIES[canonical]
    return compile_rules(df, entity.rules, entity.identifier, codes)


def delivery_violations(typed: Mapping[str, DataFrame], codes: CodeContext | None) -> DataFrame:
    """Violations of every table's suite, tagged with the table name."""
    parts = []
    for name, df in typed.items():
        entity = catalog.ENTITIES[catalog.route_name(name)]
        v = run_checks(df, entity.rules, entity.identifier, codes)
        parts.append(v.select(F.lit(name).alias("table_name"), *v.columns))
    return _union(parts)


def verdicts(typed: Mapping[str, DataFrame], codes: CodeContext | None) -> DataFrame:
    """Rows, violations and pass flag per table, one scan each."""
    parts = []
    for name, df in typed.items():
        plan = _plan(df, catalog.route_name(name), codes)
        hits = " + ".join(f"count_if({c.bad})" for c in plan.usable) or "0"
        agg = plan.prepared.agg(F.count(F.lit(1)).alias("row_count"), F.expr(hits).alias("hits"))
        parts.append(
            agg.select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("long"),
                (F.col("hits") + F.lit(len(plan.unusable))).cast("long").alias("violation_count"),
            )
        )
    return _union(parts).withColumn("passed", F.col("violation_count") == 0)


def rule_failure_rates(typed: Mapping[str, DataFrame], codes: CodeContext | None) -> DataFrame:
    """Rows breaking each rule, per table: which rules deliveries break most.

    One aggregate per table counts every rule's failures in the same scan
    (no violation rows are built); ``stack`` then turns the counts into one
    row per rule. A rule that cannot run on the table has NULL counts.
    """
    parts = []
    for name, df in typed.items():
        entity = catalog.ENTITIES[catalog.route_name(name)]
        plan = compile_rules(df, entity.rules, entity.identifier, codes)
        counts = [F.count(F.lit(1)).alias("row_count")]
        counts += [F.expr(f"count_if({c.bad})").alias(f"r{i}") for i, c in enumerate(plan.usable)]
        agg = plan.prepared.agg(*counts)
        rules = [(c.rule, f"r{i}") for i, c in enumerate(plan.usable)] + [(r, "CAST(NULL AS BIGINT)") for r in plan.unusable]
        stacked = ", ".join(
            f"{sql_string(r.field_name)}, {sql_string(r.error_type)}, {value}" for r, value in rules
        )
        parts.append(
            agg.selectExpr(
                f"{sql_string(name)} AS table_name",
                "row_count",
                f"stack({len(rules)}, {stacked}) AS (field_name, error_type, failing_rows)",
            )
        )
    out = _union(parts)
    return out.select(
        "table_name",
        "field_name",
        "error_type",
        F.col("row_count").cast("long").alias("row_count"),
        F.col("failing_rows").cast("long").alias("failing_rows"),
        F.try_divide("failing_rows", "row_count").alias("failure_rate"),
    )


def distinct_failures(violations: DataFrame) -> DataFrame:
    return violations.select("table_name", "field_name", "field_value", "error_text").distinct()


def _failing(df: DataFrame, canonical: str, codes: CodeContext | None) -> tuple[DataFrame, Column]:
    """The rows to count and whether each fails; all do when a rule can't run on the table."""
    plan = _plan(df, canonical, codes)
    return plan.prepared, F.lit(True) if plan.unusable else any_bad(plan)


def scorecard_by_oe(typed: Mapping[str, DataFrame], codes: CodeContext | None) -> DataFrame:
    """Share of rows passing every rule per table and OE."""
    parts = []
    for name, df in typed.items():
        prepared, bad = _failing(df, catalog.route_name(name), codes)
        parts.append(
            prepared.groupBy(row_oe(F.col("cim_oe_id")).alias("oe"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(bad).alias("failing_rows"))
            .select(F.lit(name).alias("table_name"), "oe", "row_count", "failing_rows")
        )
    return _union(parts).withColumn("pass_rate", 1 - F.col("failing_rows") / F.col("row_count"))


def trend_by_load_month(typed: Mapping[str, DataFrame], codes: CodeContext | None) -> DataFrame:
    """Rows and failing rows per table and month of load."""
    parts = []
    for name, df in typed.items():
        prepared, bad = _failing(df, catalog.route_name(name), codes)
        parts.append(
            prepared.groupBy(F.trunc(F.col("cim_load_from_ts"), "MM").alias("load_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("failing_rows"))
            .select(F.lit(name).alias("table_name"), "load_month", "rows", "failing_rows")
        )
    return _union(parts)


def error_rollup(violations: DataFrame, submissions: DataFrame) -> DataFrame:
    """Dashboard roll-up of violations by OE, source, period, field, type and criticality.

    ``violations`` carries ``table_name``; ``submissions`` one row per table.
    """
    grouped = violations.groupBy(
        F.col("table_name").alias("source"), "field_name", "error_type", "error_criticality"
    ).agg(
        F.count(F.lit(1)).alias("violation_count"),
        F.count_distinct("identifier").alias("distinct_identifiers"),
    )
    subs = submissions.select("source", "oe_short_name", "reporting_period", "num_rows")
    return grouped.join(subs, "source").select(
        "oe_short_name",
        "source",
        "reporting_period",
        "field_name",
        "error_type",
        "error_criticality",
        "violation_count",
        "distinct_identifiers",
        F.try_divide("violation_count", "num_rows").alias("violations_per_row"),
    )


def conformance(typed: Mapping[str, DataFrame], oe: str | None = None) -> DataFrame:
    """Per table: entity name, conformance flag and missing or unfit columns."""
    spark = next(iter(typed.values())).sparkSession
    rows = []
    for name, df in typed.items():
        canonical = catalog.route_name(name)
        missing = catalog.missing_columns(df.schema, catalog.entity_schema(canonical, oe)) if canonical else []
        rows.append((name, canonical, canonical is not None and not missing, missing))
    return spark.createDataFrame(
        rows, "table_name string, canonical string, conforms boolean, missing_columns array<string>"
    )
