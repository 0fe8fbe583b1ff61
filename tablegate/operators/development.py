"""How claims develop: incurred cost by loss year, and claims that may repeat one loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.operators.codes import row_oe
from tablegate.operators.versions import version_rank

#: Policy key that stands for "not known" and so connects nothing.
UNKNOWN_POLICY = "POL-UNKNOWN"


def _amount(name: str) -> Column:
    """An amount with NULL and NaN as 0."""
    return F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0))


def _yearly_values(part_versions: DataFrame, last_year: int) -> DataFrame:
    """(bk_claim_part, since, until, value): a part's incurred cost at the end of each year from ``since`` to ``until``.

    The last version of a calendar year stays in effect until the next year
    that has one. Picking it is a grouped maximum, which Spark combines before
    the shuffle, so a part with very many versions leaves one row a year.
    """
    incurred = _amount("settlement_amount") - _amount("recovery_amount") - _amount("salvage_amount")
    year = F.year("biz_eff_from_ts")
    last_of_year = (
        part_versions.where(F.col("bk").isNotNull() & (year <= last_year))
        .groupBy(F.col("bk").alias("bk_claim_part"), year.alias("since"))
        .agg(F.max(F.struct(version_rank(part_versions).alias("rank"), incurred.alias("value"))).alias("last"))
    )
    years = Window.partitionBy("bk_claim_part").orderBy("since")
    until = F.coalesce(F.lead("since").over(years) - 1, F.lit(last_year)).alias("until")
    return last_of_year.select("bk_claim_part", "since", until, F.col("last.value").alias("value"))


def loss_triangle(current_claims: DataFrame, links: DataFrame, part_versions: DataFrame, last_year: int) -> DataFrame:
    """Claims and incurred cost of each OE and loss year at every year-end up to ``last_year``.

    One row per (oe, loss_year) with a current claim and per ``development_year``
    0, 1, 2 and so on. Each claim part counts with the version in effect at that
    year-end, and a part linked to two claims counts for both. Claims without a
    loss date are left out; rows without business time are never in effect.
    """
    claims = current_claims.where(F.col("bk").isNotNull() & F.col("loss_date").isNotNull()).select(
        F.col("bk").alias("bk_claim"), row_oe(F.col("cim_oe_id")).alias("oe"), F.year("loss_date").alias("loss_year")
    )
    claims = claims.where(F.col("loss_year") <= last_year)
    pairs = links.where("bk_claim IS NOT NULL AND bk_claim_part IS NOT NULL").select("bk_claim", "bk_claim_part").distinct()
    valued = pairs.join(_yearly_values(part_versions, last_year), "bk_claim_part").join(claims, "bk_claim")
    valued = valued.withColumn("since", F.greatest("since", "loss_year")).where("since <= until")
    # Amounts of 1e17 stand beside cents, so doubles would sum up differently in every order.
    exact = F.col("value").try_cast("decimal(38, 6)")
    beyond = F.when(exact.isNull(), F.col("value")).otherwise(0.0)
    per_claim = (
        valued.select("bk_claim", "oe", "loss_year", exact.alias("exact"), beyond.alias("beyond"), F.explode(F.sequence("since", "until")).alias("year"))
        .groupBy("bk_claim", "oe", "loss_year", "year")
        .agg(F.sum("exact").alias("exact"), F.sum("beyond").alias("beyond"))
    )
    incurred = F.coalesce(F.sum("exact"), F.lit(0)).cast("double") + F.sum("beyond")
    cells = per_claim.groupBy("oe", "loss_year", "year").agg(F.count(F.lit(1)).alias("claims"), incurred.alias("incurred"))

    every = claims.select("oe", "loss_year").distinct()
    every = every.withColumn("year", F.explode(F.sequence("loss_year", F.lit(last_year))))
    same = every["oe"].eqNullSafe(cells["oe"]) & (every["loss_year"] == cells["loss_year"]) & (every["year"] == cells["year"])
    return every.join(cells, same, "left").select(
        every["oe"],
        every["loss_year"],
        (every["year"] - every["loss_year"]).alias("development_year"),
        F.coalesce("claims", F.lit(0)).alias("claims"),
        F.coalesce("incurred", F.lit(0.0)).alias("incurred"),
    )


def duplicate_claims(current_claims: DataFrame, policy_links: DataFrame, days: int = 3) -> DataFrame:
    """Pairs of claims on one policy whose loss dates are at most ``days`` apart.

    Dates are cut into periods of ``days`` + 1 days. A claim is compared only
    with later ones of its own and the next period on the same policy, so a
    fleet policy with many claims is never compared as a whole. The smaller
    key comes first; ``shared_policies`` counts the policies linked to both.
    """
    links = policy_links.where(F.col("bk_claim").isNotNull() & (F.col("bk_policy") != UNKNOWN_POLICY))
    dated = current_claims.where("bk IS NOT NULL AND loss_date IS NOT NULL").select(
        F.col("bk").alias("bk_claim"), F.unix_date("loss_date").alias("day")
    )
    losses = links.select("bk_claim", "bk_policy").distinct().join(dated, "bk_claim")
    period = F.floor(F.col("day") / (days + 1))
    earlier = losses.select("bk_policy", F.col("bk_claim").alias("a"), F.col("day").alias("a_day"), F.explode(F.array(period, period + 1)).alias("period"))
    later = losses.select("bk_policy", F.col("bk_claim").alias("b"), F.col("day").alias("b_day"), period.alias("period"))
    apart = F.col("b_day") - F.col("a_day")
    follows = (apart.between(1, days)) | ((apart == 0) & (F.col("a") < F.col("b")))
    pairs = earlier.join(later, ["bk_policy", "period"]).where(follows)
    return pairs.groupBy(
        F.least("a", "b").alias("bk_claim_a"), F.greatest("a", "b").alias("bk_claim_b"), apart.alias("days_apart")
    ).agg(F.count(F.lit(1)).alias("shared_policies"))
