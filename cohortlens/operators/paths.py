"""Which lessons and quizzes many learners take in the same order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.curriculum import outcome_items

MIN_SHARE = 0.0025
MIN_LEARNERS = 3


def learner_sequences(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per learner, the curriculum's activities in the order in which they were first taken.

    Activities that first arrived at the same time stand in one set.  A sequence
    has no activity twice, so its length is bounded by the curriculum.
    """
    activities = outcome_items(outcomes, "assesses").unionByName(outcome_items(outcomes, "promotes")).select("activity_id").distinct()
    taken = logs.where(F.col("learner_id").isNotNull()).groupBy("learner_id", "activity_id").agg(F.min("received_at").alias("at"))
    sets = taken.join(activities, "activity_id").groupBy("learner_id", "at").agg(F.collect_list("activity_id").alias("items"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "items")))
    return sets.groupBy("learner_id").agg(F.transform(ordered, lambda x: x["items"]).alias("sequence"))


def frequent_learning_paths(
    logs: DataFrame, outcomes: DataFrame, min_share: float = MIN_SHARE, min_learners: int = MIN_LEARNERS
) -> DataFrame:
    """Paths of two or more activities that enough learners follow: path, n_learners and share.

    A learner follows a path if they first took each of its activities later
    than the one before; others may lie between.  ``share`` is over the learners
    who took any activity.  A path is left out when a longer one, with one more
    activity at some place, is followed by as many learners.
    """
    sequences = learner_sequences(logs, outcomes).persist()
    try:
        total = sequences.count()
        if not total:
            return logs.sparkSession.createDataFrame([], "path array<string>, n_learners bigint, share double")
        longest = sequences.agg(F.max(F.size("sequence"))).first()[0]
        needed = max(min_learners, math.ceil(min_share * total))
        miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=longest)
        # Patterns with activities taken at the same time are no paths.
        found = miner.findFrequentSequentialPatterns(sequences.select("sequence")).where(F.forall("sequence", lambda s: F.size(s) == 1))
    finally:
        sequences.unpersist()
    paths = found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("n_learners"))
    places = F.sequence(F.lit(1), F.size("path"))
    without = lambda i: F.concat(F.slice("path", 1, i - 1), F.slice("path", i + 1, F.size("path")))
    shorter = paths.where(F.size("path") > 2).select(F.explode(F.transform(places, without)).alias("path"), "n_learners").distinct()
    share = F.col("n_learners") / F.lit(total)
    return paths.where(F.size("path") > 1).join(shorter, ["path", "n_learners"], "left_anti").select(
        "path", "n_learners", share.alias("share")
    ).where(F.col("share") >= min_share)
