"""Referential checks between hubs, links and satellites.

Each is an anti (or semi) join on exact key text followed by a grouped
count. Keys are compared as delivered: case and blanks matter. Joins are left
to Spark's planner and adaptive execution, which splits a skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_missing_from(
    df: DataFrame, key: str, reference: DataFrame, reference_key: str, out_key: str | None = None
) -> DataFrame:
    """Distinct non-NULL ``key`` values of ``df`` absent from ``reference``, with row counts."""
    out_key = out_key or key
    counted = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(out_key)).agg(
        F.count(F.lit(1)).alias("rows")
    )
    ref = reference.where(F.col(reference_key).isNotNull()).select(F.col(reference_key).alias(out_key)).distinct()
    return counted.join(ref, out_key, "left_anti")


def claims_without_hub(claims_sat: DataFrame, claims_hub: DataFrame) -> DataFrame:
    return keys_missing_from(claims_sat, "bk", claims_hub, "bk").withColumnRenamed("rows", "sat_rows")


def claim_parts_without_link(clm_part_sat: DataFrame, clm_part_lnk: DataFrame) -> DataFrame:
    return keys_missing_from(clm_part_sat, "bk", clm_part_lnk, "bk_claim_part").withColumnRenamed(
        "rows", "sat_rows"
    )


def orphan_claim_part_links(clm_part_lnk: DataFrame, claims_hub: DataFrame) -> DataFrame:
    """(bk_claim, bk_claim_part) link pairs whose claim no hub row has."""
    hub = claims_hub.where(F.col("bk").isNotNull()).select(F.col("bk").alias("bk_claim")).distinct()
    pairs = (
        clm_part_lnk.where(F.col("bk_claim").isNotNull())
        .groupBy("bk_claim", "bk_claim_part")
        .agg(F.count(F.lit(1)).alias("link_rows"))
    )
    return pairs.join(hub, "bk_claim", "left_anti")


def orphan_policy_links(policy_lnk: DataFrame, policy_sat: DataFrame) -> DataFrame:
    """Policies that links mention and no policy-satellite row has."""
    sat = policy_sat.where(F.col("bk").isNotNull()).select(F.col("bk").alias("bk_policy")).distinct()
    per_pair = (
        policy_lnk.where(F.col("bk_policy").isNotNull())
        .groupBy("bk_policy", "bk_claim")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(sat, "bk_policy", "left_anti")
    )
    return per_pair.groupBy("bk_policy").agg(
        F.sum("n").cast("long").alias("link_rows"),
        F.count("bk_claim").alias("distinct_claims"),
    )


def duplicate_hub_keys(hub: DataFrame, key: str = "bk") -> DataFrame:
    """Hub keys delivered in more than one row, with their distinct rows."""
    per_row = hub.where(F.col(key).isNotNull()).groupBy(*[F.col(f"`{c}`") for c in hub.columns]).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_row.groupBy(key)
        .agg(F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def link_key_coverage(
    link_name: str, link: DataFrame, parents: Sequence[tuple[str, DataFrame, str]]
) -> DataFrame:
    """One row for a link table: how many of its rows reach every parent.

    ``parents`` pairs each key column of the link with the table and column
    it must exist in. Link rows are first counted per distinct key tuple, so
    the joins see one row per tuple however many times a tuple or a hot key
    repeats; each parent contributes its distinct keys. A NULL key reaches
    nothing. ``coverage`` is the covered share of rows (NULL for an empty
    link table).
    """
    cols = [c for c, _, _ in parents]
    tuples = link.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    for i, (col, parent, parent_col) in enumerate(parents):
        found = (
            parent.where(F.col(parent_col).isNotNull())
            .select(F.col(parent_col).alias(col))
            .distinct()
            .withColumn(f"__found{i}", F.lit(True))
        )
        tuples = tuples.join(found, col, "left")
    flags = [F.col(f"__found{i}").isNotNull() for i in range(len(parents))]
    covered = flags[0]
    for f in flags[1:]:
        covered = covered & f
    return tuples.agg(
        F.lit(link_name).alias("link_table"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("link_rows"),
        *[
            F.coalesce(F.sum(F.when(f, F.col("__n"))), F.lit(0)).cast("long").alias(f"{c}_found_rows")
            for c, f in zip(cols, flags)
        ],
        F.coalesce(F.sum(F.when(covered, F.col("__n"))), F.lit(0)).cast("long").alias("covered_rows"),
    ).withColumn("coverage", F.col("covered_rows") / F.nullif(F.col("link_rows"), F.lit(0)))
