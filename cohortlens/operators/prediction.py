"""Early-warning model: will a cohort learner master at least one outcome?

Features describe only a learner's first days of activity (from their first
log event); the label is whether they have mastered any outcome over the whole
log.  Learners are split into training and held-out sets by a hash of their id,
so the split is stable across runs and partitions.  The model is Spark ML's
logistic regression on standardised features, trained on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score
from cohortlens.functions.text import micros_between
from cohortlens.jobs.storage import staged
from cohortlens.operators.cohort import METHOD
from cohortlens.operators.joins import salted_join
from cohortlens.operators.logs import CLICK, LAUNCH, value_column
from cohortlens.operators.scores import learner_mastery

EARLY_DAYS = 3
FEATURES = [
    "early_rows",
    "early_launches",
    "early_clicks",
    "early_activities",
    "early_scores",
    "early_mean_score",
    "early_max_score",
]


def early_features(logs: DataFrame, days: int = EARLY_DAYS) -> DataFrame:
    """Per learner, activity counts and score statistics of their first ``days`` days."""
    timed = logs.where(F.col("learner_id").isNotNull() & F.col("ts").isNotNull())
    first = timed.groupBy("learner_id").agg(F.min("ts").alias("first_ts"))
    # Rows meet their learner's first event time through a salted join, so a
    # very active learner is spread over several tasks.
    early = salted_join(timed, first, "learner_id", salt_by=["event_id"]).where(
        micros_between(F.col("first_ts"), F.col("ts")) < days * 86_400_000_000
    )
    score = F.when(F.col("activity_id").isNotNull(), json_score(value_column(logs)))
    return early.groupBy("learner_id").agg(
        F.count(F.lit(1)).cast("double").alias("early_rows"),
        F.count_if(F.col("activity_id") == LAUNCH).cast("double").alias("early_launches"),
        F.count_if(F.col("activity_id") == CLICK).cast("double").alias("early_clicks"),
        F.count_distinct("activity_id").cast("double").alias("early_activities"),
        F.count(score).cast("double").alias("early_scores"),
        F.coalesce(F.avg(score), F.lit(0.0)).alias("early_mean_score"),
        F.coalesce(F.max(score), F.lit(0.0)).alias("early_max_score"),
    )


def labelled_learners(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every cohort learner with early features (0 when inactive), label and split."""
    mastered = learner_mastery(logs, outcomes).select(
        "learner_id", (F.col("mastery_score") > 0).cast("double").alias("label")
    )
    learners = cohort.select(F.col("_id").alias("learner_id"), METHOD)
    frame = learners.join(early_features(logs), "learner_id", "left").join(mastered, "learner_id", "left")
    held_out = F.pmod(F.xxhash64(F.lit("split"), F.col("learner_id")), F.lit(5)) == 0
    return frame.select(
        "learner_id",
        METHOD,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES],
        F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def binned_auc(scored: DataFrame, bins: int = 10_000) -> float | None:
    """Area under the ROC curve of ``probability`` against ``label``, from a score histogram.

    Learners are counted per score bin (at most ``bins`` rows); learners in
    the same bin count as ties.  None when one class is missing.
    """
    binned = scored.select(
        F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).alias("bin"),
        F.col("label").cast("double").alias("label"),
    )
    hist = binned.groupBy("bin").agg(
        F.sum("label").alias("pos"), F.sum(1.0 - F.col("label")).alias("neg")
    )
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    total = hist.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
    ).first()
    if not total["pos"] or not total["neg"]:
        return None
    return float(total["wins"] / (total["pos"] * total["neg"]))


@dataclass
class MasteryModel:
    scored: DataFrame
    test_auc: float | None


def mastery_prediction(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> MasteryModel:
    """Fit on the training learners and score every cohort learner.

    ``scored`` holds learner_id, method, split, label and the predicted
    probability of mastering at least one outcome; ``test_auc`` is the area
    under the ROC curve on the held-out learners (None when they hold one class).
    """
    frame = staged(labelled_learners(cohort, logs, outcomes))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(frame.where(F.col("split") == "train"))
    predicted = model.transform(frame)
    scored = predicted.select(
        "learner_id",
        METHOD,
        "split",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )
    return MasteryModel(scored, binned_auc(scored.where(F.col("split") == "test")))
