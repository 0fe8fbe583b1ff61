"""Claims analytics over typed, current entity versions.

These reports read the typed tables (or their current versions) and reduce
them with grouped aggregates. The row's operating entity is always its
``cim_oe_id`` trimmed and upper-cased, NULL forming a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.operators.codes import row_oe
from tablegate.operators.ranks import exact_medians
from tablegate.plans.workspace import ensure_checkpoint_dir, run_folder
from tablegate.sources import files

SECONDS_PER_DAY = 86_400.0

# hh:mm:ss with two digits each, minutes and seconds below 60.
RING_DURATION_TEXT = r"^\d{2}:[0-5]\d:[0-5]\d\z"


def _oe() -> Column:
    return row_oe(F.col("cim_oe_id")).alias("oe")


def cycle_times(current_claims: DataFrame) -> DataFrame:
    """Days from opening to closing of closed claims, per OE."""
    days = F.datediff(F.col("claim_close_date"), F.col("claim_open_date"))
    closed = current_claims.where(
        (F.col("lc_claim_status_cd") == "CLO")
        & F.col("claim_open_date").isNotNull()
        & F.col("claim_close_date").isNotNull()
        & (F.col("claim_close_date") >= F.col("claim_open_date"))
    )
    return closed.groupBy(_oe()).agg(
        F.count(F.lit(1)).alias("closed_claims"),
        F.avg(days).cast("double").alias("avg_days_to_close"),
        F.max(days).cast("int").alias("max_days_to_close"),
    )


def _finite_sum(c: str) -> Column:
    return F.coalesce(F.sum(F.when(~F.isnan(F.col(c)), F.col(c))), F.lit(0.0)).alias(c.replace("_amount", "_total"))


def claim_financials(links: DataFrame, current_parts: DataFrame) -> DataFrame:
    """Totals of current claim-part amounts per claim over distinct links."""
    pairs = links.where(F.col("bk_claim").isNotNull() & F.col("bk_claim_part").isNotNull()).select(
        "bk_claim", "bk_claim_part"
    ).distinct()
    parts = current_parts.select(
        F.col("bk").alias("bk_claim_part"), "settlement_amount", "indemnity_amount", "recovery_amount", "salvage_amount"
    )
    joined = pairs.join(parts, "bk_claim_part")
    out = joined.groupBy("bk_claim").agg(
        F.count(F.lit(1)).alias("parts"),
        _finite_sum("settlement_amount"),
        _finite_sum("indemnity_amount"),
        _finite_sum("recovery_amount"),
        _finite_sum("salvage_amount"),
    )
    return out.withColumn(
        "net_incurred", F.col("settlement_total") - F.col("recovery_total") - F.col("salvage_total")
    )


def claims_mart(current_claims: DataFrame, totals: DataFrame, policy_links: DataFrame, current_policies: DataFrame) -> DataFrame:
    """One wide row per current claim: state, dates, costs, policies and sales channel.

    ``totals`` comes from :func:`claim_financials`. Claims without linked parts
    have totals of 0, claims without policies count 0. The sales channel is
    NULL unless all policies that have one agree.
    """
    pairs = policy_links.where("bk_claim IS NOT NULL AND bk_policy IS NOT NULL").select("bk_claim", "bk_policy").distinct()
    channels = current_policies.select(F.col("bk").alias("bk_policy"), F.col("lc_sales_channel_cd").alias("channel"))
    policies = pairs.join(channels, "bk_policy", "left").groupBy("bk_claim").agg(
        F.count(F.lit(1)).alias("policies"),
        F.when(F.min("channel") == F.max("channel"), F.min("channel")).alias("sales_channel"),
    )
    wide = current_claims.withColumnRenamed("bk", "bk_claim").join(totals, "bk_claim", "left").join(policies, "bk_claim", "left")
    return wide.select(
        F.col("bk_claim").alias("bk"),
        _oe(),
        "lc_claim_status_cd",
        "loss_date",
        "claim_open_date",
        "claim_close_date",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("parts", "settlement_total", "net_incurred", "policies")],
        "sales_channel",
    )


def amount_outliers(current_parts: DataFrame, k: float = 5.0) -> DataFrame:
    """Claim parts far from their (OE, loss type) peers by the median absolute deviation."""
    base = current_parts.where(
        F.col("settlement_amount").isNotNull() & ~F.isnan(F.col("settlement_amount"))
    ).select("bk", _oe(), "lc_loss_type_cd", "settlement_amount")
    # The four narrow columns feed both medians and both joins: checkpoint
    # them once in the shared folder instead of recomputing current versions.
    ensure_checkpoint_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    groups = ["oe", "lc_loss_type_cd"]
    root = run_folder(base.sparkSession, "amount_outliers")
    med = _stored(exact_medians(base, groups, "settlement_amount", "group_median"), root + "medians")
    with_med = base.join(med, groups_eq(base, med, groups)).select(
        base["*"], med["group_median"]
    )
    dev = with_med.withColumn("__dev", F.abs(F.col("settlement_amount") - F.col("group_median")))
    mad = _stored(exact_medians(dev, groups, "__dev", "group_mad"), root + "deviations")
    scored = dev.join(mad, groups_eq(dev, mad, groups)).select(dev["*"], mad["group_mad"])
    return scored.where((F.col("group_mad") > 0) & (F.col("__dev") > k * F.col("group_mad"))).select(
        "bk", "oe", "lc_loss_type_cd", "settlement_amount", "group_median", "group_mad"
    )


def _stored(medians: DataFrame, path: str) -> DataFrame:
    """``medians`` written once and read back, so that joins are planned by their true size."""
    files.save_parquet(medians, path)
    return medians.sparkSession.read.schema(medians.schema).parquet(path)


def groups_eq(left: DataFrame, right: DataFrame, cols) -> Column:
    """NULL-safe equality on the group columns."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def late_arrivals(satellites: dict[str, DataFrame], days: int = 180) -> DataFrame:
    """Rows loaded more than ``days`` after their business effective time."""
    parts = []
    for name, df in satellites.items():
        delay = (F.unix_micros(F.col("cim_load_from_ts")) - F.unix_micros(F.col("biz_eff_from_ts"))) / (
            SECONDS_PER_DAY * 1e6
        )
        parts.append(
            df.where(F.col("cim_load_from_ts").isNotNull() & F.col("biz_eff_from_ts").isNotNull())
            .groupBy(_oe())
            .agg(
                F.count(F.lit(1)).alias("rows_checked"),
                F.count_if(delay > days).alias("late_rows"),
                F.max(delay).cast("double").alias("max_delay_days"),
            )
            .select(F.lit(name).alias("table_name"), "oe", "rows_checked", "late_rows", "max_delay_days")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ring_seconds(c: Column) -> Column:
    """``hh:mm:ss`` text as seconds; NULL when it does not read."""
    parts = F.split(c, ":")
    secs = parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int")
    return F.when(c.rlike(RING_DURATION_TEXT), secs)


def telephony_daily(telephony: DataFrame) -> DataFrame:
    """Calls, answered calls, answer rate and mean ring time per OE, day and number."""
    d = telephony.distinct().where(F.col("call_date").isNotNull())
    return (
        d.groupBy(_oe(), "call_date", "service_number")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(F.col("call_answered_flag") == "Y").alias("answered"),
            F.avg(ring_seconds(F.col("call_ring_duration"))).alias("avg_ring_seconds"),
        )
        .withColumn("answer_rate", F.col("answered") / F.col("calls"))
        .select("oe", "call_date", "service_number", "calls", "answered", "answer_rate", "avg_ring_seconds")
    )


def survey_ratings(surveys: DataFrame) -> DataFrame:
    """Monthly responses, mean rating and share of five-star ratings per OE."""
    rating = F.trim(F.col("five_star_rating"))
    d = surveys.distinct().where(F.col("date_of_submission").isNotNull() & rating.isin("1", "2", "3", "4", "5"))
    r = rating.cast("int")
    return d.groupBy(_oe(), F.trunc(F.col("date_of_submission"), "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg(r).alias("avg_rating"),
        F.avg(F.when(r == 5, 1.0).otherwise(0.0)).alias("five_star_share"),
    )


def fte_monthly(fte: DataFrame, first: str = "2019-01-01", last: str = "2024-12-31") -> DataFrame:
    """Monthly head counts and leavers per OE over a business-time window."""
    eff = F.col("biz_eff_from_ts")
    d = fte.distinct().where(
        eff.isNotNull()
        & (eff >= F.lit(first).cast("timestamp"))
        & (eff < F.date_add(F.lit(last).cast("date"), 1).cast("timestamp"))
    )

    def positive_sum(c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(c) >= 0, F.col(c))), F.lit(0)).cast("long")

    return d.groupBy(_oe(), F.trunc(eff, "MM").alias("month")).agg(
        positive_sum("claims_internal_fte_count").alias("internal_fte"),
        positive_sum("claims_external_fte_count").alias("external_fte"),
        positive_sum("claims_voluntarily_leavers_count").alias("leavers"),
        F.count_distinct("bk").alias("units"),
    )
