"""Scores and outcome mastery.

A learner's best valid score per activity is the unit of mastery: an outcome
is mastered when any activity assessing it has a best score above 0.  The
curriculum bridge (outcome to activity) has one row per listed pair of a
hand-edited curriculum, so its size does not grow with the logs.  Joins with it
carry no broadcast hint: the planner broadcasts it when its estimated size is
below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-decides from the measured size at run time, so the check costs no extra job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score
from cohortlens.operators.curriculum import KEY, OUTCOME_CTE, outcome_activities
from cohortlens.operators.logs import VALID_SCORES_CTE, VALUE_TEXT, with_value_text


def best_scores(logs: DataFrame) -> DataFrame:
    """Best valid score and number of valid-score rows per (learner_id, activity_id).

    The score is evaluated once per row inside the aggregate (``max`` and
    ``count`` skip NULL), and pairs without any valid score are dropped after
    aggregating.
    """
    rows = with_value_text(
        logs.where(F.col("learner_id").isNotNull() & F.col("activity_id").isNotNull()),
        "learner_id", "activity_id",
    )
    score = json_score(F.col(VALUE_TEXT), trimmed=True)
    return (
        rows.groupBy("learner_id", "activity_id")
        .agg(F.max(score).alias("best_score"), F.count(score).alias("n_valid"))
        .where(F.col("n_valid") > 0)
    )


def outcome_keys_by_activity(outcomes: DataFrame) -> DataFrame:
    """Activity to the array of outcome keys it assesses; bounded by the curriculum."""
    return outcome_activities(outcomes).groupBy("activity_id").agg(F.collect_set(KEY).alias("keys"))


def mastered_count(best: Column, keys: Column) -> Column:
    """Aggregate: number of distinct outcome keys over activities with a best score above 0.

    A learner has one row per activity, so the collected key arrays are bounded
    by the curriculum rather than by the learner's activity volume.
    """
    positive_keys = F.when(best > 0, keys)
    return F.size(F.array_distinct(F.flatten(F.collect_list(positive_keys)))).cast("long")


def score_matrix(logs: DataFrame, activities: list[str] | None = None) -> DataFrame:
    """Learner by activity matrix of best scores, where a missing cell means 0.

    Each learner's row is a sparse vector: a map from activity to best score, so
    the number of activities is not limited.  With ``activities`` the matrix is
    wide instead, with one column for each of them and 0 in missing cells.
    """
    best = best_scores(logs)
    if activities is None:
        cells = F.map_from_entries(F.collect_list(F.struct("activity_id", "best_score")))
        return best.groupBy("learner_id").agg(cells.alias("scores"))
    wide = best.groupBy("learner_id").pivot("activity_id", activities).agg(F.max("best_score"))
    return wide.fillna(0.0, subset=list(activities))


def mastered_outcomes(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(learner_id, outcome_key) pairs where an assessing activity has a best score above 0."""
    positive = best_scores(logs).where(F.col("best_score") > 0).select("learner_id", "activity_id")
    bridge = outcome_activities(outcomes)
    return positive.join(bridge, "activity_id").select("learner_id", KEY).distinct()


def learner_mastery(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Outcomes mastered per learner with any valid score on a non-null activity (0 allowed)."""
    joined = best_scores(logs).join(outcome_keys_by_activity(outcomes), "activity_id", "left")
    return joined.groupBy("learner_id").agg(
        mastered_count(F.col("best_score"), F.col("keys")).alias("mastery_score")
    )


def unmapped_scored_activities(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Scored activities that assess no outcome, with their score rows and learners."""
    per_activity = best_scores(logs).groupBy("activity_id").agg(
        F.sum("n_valid").alias("n_scores"), F.count(F.lit(1)).alias("n_learners")
    )
    mapped = outcome_activities(outcomes).select("activity_id").distinct()
    return per_activity.join(mapped, "activity_id", "left_anti")


# DuckDB SQL over the stored tables, used by the tests as an independent check.

BEST_SCORES_CTE = f"""
{VALID_SCORES_CTE},
best_scores AS (
  SELECT learner_id, activity_id, max(score) AS best_score, count(*) AS n_valid
  FROM valid_scores GROUP BY 1, 2)
"""

MASTERY_CTE = f"""
{BEST_SCORES_CTE}, {OUTCOME_CTE},
mastered_outcomes AS (
  SELECT DISTINCT learner_id, outcome_key FROM best_scores JOIN outcome_pairs USING (activity_id)
  WHERE best_score > 0),
learner_mastery AS (
  SELECT s.learner_id, count(m.outcome_key) AS mastery_score
  FROM (SELECT DISTINCT learner_id FROM valid_scores) s
  LEFT JOIN mastered_outcomes m USING (learner_id) GROUP BY 1)
"""

BEST_SCORES_SQL = f"WITH {BEST_SCORES_CTE} SELECT * FROM best_scores"

MASTERED_OUTCOMES_SQL = f"WITH {MASTERY_CTE} SELECT * FROM mastered_outcomes"

LEARNER_MASTERY_SQL = f"WITH {MASTERY_CTE} SELECT * FROM learner_mastery"

UNMAPPED_SCORED_ACTIVITIES_SQL = f"""
WITH {VALID_SCORES_CTE}, {OUTCOME_CTE}
SELECT activity_id, count(*) AS n_scores, count(DISTINCT learner_id) AS n_learners
FROM valid_scores WHERE activity_id NOT IN (SELECT activity_id FROM outcome_pairs)
GROUP BY 1
"""
