"""Fraud likelihood of open claims, learnt from proven-fraud labels.

Features come from each claim's current version and the current versions of
its linked claim parts: reporting delays, durations, part counts and amounts
(log-scaled and clipped, since delivered amounts carry junk), and one-hot OE,
status and handling codes. Claims whose ``proven_claim_fraud`` reads as yes or
no train a class-weighted logistic regression (Spark ML, trained with
distributed aggregation); every open claim is then scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.plans.workspace import ensure_checkpoint_dir, run_folder

# Label spellings read as proven fraud (1) or proven not fraud (0).
YES = ("Y", "YES", "1", "TRUE")
NO = ("N", "NO", "0", "FALSE")
OPEN_STATUSES = ("OPE", "REO")

CATEGORICAL = ("oe", "status", "process_method", "currency")
NUMERIC = (
    "notify_delay_days",
    "open_delay_days",
    "reopened",
    "parts",
    "log_settlement",
    "log_indemnity",
    "log_recovery",
    "log_salvage",
)


def label(c: Column) -> Column:
    t = F.upper(F.trim(c))
    return F.when(t.isin(*YES), 1.0).when(t.isin(*NO), 0.0)


def _number(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("double")


def _log_amount(c: Column) -> Column:
    """Logarithm of an amount; missing, NaN and infinite amounts count as 0."""
    clean = F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.abs(c))
    return F.log1p(F.coalesce(clean, F.lit(0.0)))


def _category(c: Column) -> Column:
    """Trimmed upper-case code; missing or blank codes form the category ``?``."""
    t = F.upper(F.trim(c))
    return F.when(t.isNull() | (t == ""), F.lit("?")).otherwise(t)


def claim_features(current_claims: DataFrame, claim_totals: DataFrame) -> DataFrame:
    """One row per current claim: label (NULL when unknown) and model inputs.

    Inputs are only what is known while a claim is open. Savings, for one, are
    recorded once fraud is proven and would give the label away.
    """
    totals = claim_totals.select(
        F.col("bk_claim").alias("bk"), "parts", "settlement_total", "indemnity_total", "recovery_total", "salvage_total"
    )
    c = current_claims.join(totals, "bk", "left")
    return c.select(
        "bk",
        _category(F.col("cim_oe_id")).alias("oe"),
        _category(F.col("lc_claim_status_cd")).alias("status"),
        _category(F.col("lc_claim_process_method_cd")).alias("process_method"),
        _category(F.col("lc_currency_cd")).alias("currency"),
        label(F.col("proven_claim_fraud")).alias("label"),
        _number(F.datediff("notification_date", "loss_date")).alias("notify_delay_days"),
        _number(F.datediff("claim_open_date", "notification_date")).alias("open_delay_days"),
        F.col("claim_reopen_date").isNotNull().cast("double").alias("reopened"),
        _number(F.col("parts")).alias("parts"),
        _log_amount(F.col("settlement_total")).alias("log_settlement"),
        _log_amount(F.col("indemnity_total")).alias("log_indemnity"),
        _log_amount(F.col("recovery_total")).alias("log_recovery"),
        _log_amount(F.col("salvage_total")).alias("log_salvage"),
    )


def _pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_oh" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.01, standardization=True
    )
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def _weighted(labelled: DataFrame) -> DataFrame:
    """Balance the classes: each class carries half the total weight."""
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = F.lit(0.0)
    for value, n in counts.items():
        w = F.when(F.col("label") == value, F.lit(total / (2.0 * n))).otherwise(w)
    return labelled.withColumn("weight", w)


@dataclass
class FraudModel:
    model: PipelineModel

    def score(self, features: DataFrame) -> DataFrame:
        scored = self.model.transform(features.withColumn("weight", F.lit(1.0)))
        return scored.withColumn("fraud_score", vector_to_array("probability")[1])


def train(features: DataFrame, model_dir: str | None = None) -> FraudModel:
    """Fit on the labelled claims; the model is kept in ``model_dir``.

    The fitted pipeline is written out and read back: the reloaded model has
    no training summary, which would tie the scoring tasks to the session.
    """
    labelled = _weighted(features.where(F.col("label").isNotNull()))
    fitted = _pipeline().fit(labelled)
    path = model_dir or run_folder(features.sparkSession, "fraud_model") + "model"
    fitted.write().overwrite().save(path)
    return FraudModel(PipelineModel.load(path))


def held_out_auc(features: DataFrame, test_share: float = 0.25) -> float:
    """Area under the ROC curve on labelled claims kept out of training.

    The split hashes the claim key, so it is the same on every run.
    """
    labelled = _materialized(features).where(F.col("label").isNotNull())
    split = F.pmod(F.xxhash64("bk"), F.lit(1000)) < int(test_share * 1000)
    model = train(labelled.where(~split))
    scored = model.score(labelled.where(split))
    return BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(scored)


def _materialized(features: DataFrame) -> DataFrame:
    """Features checkpointed once: fitting reads them in several passes."""
    ensure_checkpoint_dir(features.sparkSession)
    return features.checkpoint(eager=True)


def score_open_claims(features: DataFrame) -> DataFrame:
    """Every open claim with its fraud likelihood from a model of all labels."""
    features = _materialized(features)
    model = train(features)
    open_claims = features.where(F.col("status").isin(*OPEN_STATUSES))
    return model.score(open_claims).select("bk", "oe", "status", "label", "fraud_score")
