"""How learners' mastery develops: week by week, and after taking a lesson.

Both reports reduce the logs to one row per learner and activity before they
join anything, so redelivered rows change nothing and a very active learner
costs no more than the number of activities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score, sql_score
from cohortlens.operators.activity import members, weeks_between
from cohortlens.operators.cohort import COHORT_CTE, METHOD
from cohortlens.operators.curriculum import KEY, OUTCOME_CTE, outcome_activities, outcome_items
from cohortlens.operators.logs import VALUE_TEXT, with_value_text


def _scored_rows(logs: DataFrame, time: str) -> tuple[DataFrame, Column]:
    """Rows with a learner, an activity and a time, and the expression of their score."""
    rows = logs.dropna(subset=["learner_id", "activity_id", time])
    return with_value_text(rows, "learner_id", "activity_id", time), json_score(F.col(VALUE_TEXT), trimmed=True)


def mastery_trajectory(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean number of outcomes mastered per scored learner, by method and week.

    A learner's weeks count from the arrival of their first valid score.  The
    mean runs over all scored learners of the method in every week, so it never
    falls, and its last value is the method's mastery rate in the group report.
    """
    rows, score = _scored_rows(logs, "received_at")
    per_activity = (
        rows.withColumn("score", score)
        .where(F.col("score").isNotNull())
        .groupBy("learner_id", "activity_id")
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
            F.min(F.when(F.col("score") > 0, F.col("received_at"))).alias("passed"),
        )
    )
    learners = (
        per_activity.join(outcome_activities(outcomes), "activity_id", "left")
        .groupBy("learner_id", KEY)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min(F.when(F.col(KEY).isNotNull(), F.col("passed"))).alias("passed"),
        )
        .groupBy("learner_id")
        # At most one time per outcome of the curriculum.
        .agg(F.min("first").alias("start"), F.max("last").alias("last"), F.collect_list("passed").alias("passed"))
        .join(members(cohort), "learner_id")
    )

    def entry(time: Column, n_learners: int, gained: int) -> Column:
        week = weeks_between(F.col("start"), time)
        return F.struct(week.alias("week"), F.lit(n_learners).alias("n_learners"), F.lit(gained).alias("gained"))

    # Each learner counts once, in their last week, and each outcome in the week it was mastered.
    entries = F.concat(F.array(entry(F.col("last"), 1, 0)), F.transform("passed", lambda time: entry(time, 0, 1)))
    methods = (
        learners.select(METHOD, F.inline(entries))
        .groupBy(METHOD, "week")
        .agg(F.sum("n_learners").alias("n_learners"), F.sum("gained").alias("gained"))
        .groupBy(METHOD)
        .agg(
            F.sum("n_learners").alias("n_learners"),
            F.max("week").alias("last_week"),
            F.collect_list(F.struct("week", "gained")).alias("gains"),
        )
    )
    weeks = methods.select("*", F.explode(F.sequence(F.lit(0), "last_week")).alias("week"))
    so_far = F.filter("gains", lambda gain: gain["week"] <= F.col("week"))
    mastered = F.aggregate(so_far, F.lit(0).cast("bigint"), lambda total, gain: total + gain["gained"])
    return weeks.select(METHOD, "week", "n_learners", (mastered / F.col("n_learners")).alias("mean_mastered"))


def lesson_effect(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per outcome: the pass rate of first attempts, with and without a promoting lesson before.

    A learner's first attempt at an outcome is their earliest valid score on an
    activity that assesses it; it is passed when a score at that time is above
    0.  The learner is ``prepared`` when they opened a lesson that promotes the
    outcome before that.
    """
    rows, score = _scored_rows(logs, "ts")
    # The least (time, negated score) is the earliest attempt with its best score.
    attempt = F.when(F.col("score").isNotNull(), F.struct("ts", (-F.col("score")).alias("negated")))
    first_times = (
        rows.withColumn("score", score)
        .groupBy("learner_id", "activity_id")
        .agg(F.min("ts").alias("seen"), F.min(attempt).alias("attempt"))
    )
    roles = (
        outcome_activities(outcomes).withColumn("promotes", F.lit(False))
        .unionByName(outcome_items(outcomes, "promotes").distinct().withColumn("promotes", F.lit(True)))
    )
    per_outcome = (
        first_times.join(roles, "activity_id")
        .groupBy("learner_id", KEY)
        .agg(
            F.min(F.when(~F.col("promotes"), F.col("attempt"))).alias("attempt"),
            F.min(F.when(F.col("promotes"), F.col("seen"))).alias("lesson"),
        )
        .where(F.col("attempt").isNotNull())
    )
    prepared = F.coalesce(F.col("lesson") < F.col("attempt.ts"), F.lit(False))
    return (
        per_outcome.groupBy(KEY, prepared.alias("prepared"))
        .agg(F.count(F.lit(1)).alias("n_learners"), F.count_if(F.col("attempt.negated") < 0).alias("n_passed"))
        .withColumn("pass_rate", F.col("n_passed") / F.col("n_learners"))
    )


# DuckDB SQL over the stored tables, used by the tests as an independent check.
_SCORES_CTE = f"""
scores AS (
  SELECT * FROM (SELECT learner_id, activity_id, ts, received_at, {sql_score('value')} AS score FROM activity_logs
                 WHERE learner_id IS NOT NULL AND activity_id IS NOT NULL)
  WHERE score IS NOT NULL)
"""

MASTERY_TRAJECTORY_SQL = f"""
WITH {COHORT_CTE}, {OUTCOME_CTE}, {_SCORES_CTE},
starts AS (SELECT c.recommendation_method, s.learner_id, min(received_at) AS start
           FROM scores s JOIN cohort c ON s.learner_id = c._id
           WHERE c.recommendation_method IS NOT NULL GROUP BY ALL),
timed AS (SELECT recommendation_method, learner_id, activity_id, score,
                 CAST(floor((epoch_us(received_at) - epoch_us(start)) / 604800000000.0) AS INTEGER) AS week
          FROM scores JOIN starts USING (learner_id)),
sizes AS (SELECT recommendation_method, count(DISTINCT learner_id) AS n_learners, max(week) AS last_week
          FROM timed GROUP BY 1),
weeks AS (SELECT recommendation_method, n_learners, CAST(unnest(range(last_week + 1)) AS INTEGER) AS week FROM sizes),
passed AS (SELECT DISTINCT recommendation_method, learner_id, outcome_key, week
           FROM timed JOIN outcome_pairs USING (activity_id) WHERE score > 0)
SELECT w.recommendation_method, w.week, w.n_learners,
       count(DISTINCT (p.learner_id, p.outcome_key)) FILTER (WHERE p.learner_id IS NOT NULL) / w.n_learners AS mean_mastered
FROM weeks w LEFT JOIN passed p ON p.recommendation_method = w.recommendation_method AND p.week <= w.week
GROUP BY w.recommendation_method, w.week, w.n_learners
"""

LESSON_EFFECT_SQL = f"""
WITH {OUTCOME_CTE}, {_SCORES_CTE},
attempts AS (SELECT learner_id, outcome_key, ts, score FROM scores JOIN outcome_pairs USING (activity_id)
             WHERE ts IS NOT NULL),
firsts AS (SELECT learner_id, outcome_key, min(ts) AS ts FROM attempts GROUP BY 1, 2),
lessons AS (SELECT l.learner_id, p.outcome_key, min(l.ts) AS ts
            FROM activity_logs l JOIN promoted_pairs p USING (activity_id) WHERE l.ts IS NOT NULL GROUP BY 1, 2),
judged AS (SELECT f.outcome_key, coalesce(l.ts < f.ts, false) AS prepared,
                  EXISTS (SELECT 1 FROM attempts a WHERE a.learner_id = f.learner_id AND a.outcome_key = f.outcome_key
                          AND a.ts = f.ts AND a.score > 0) AS passed
           FROM firsts f LEFT JOIN lessons l ON l.learner_id = f.learner_id AND l.outcome_key = f.outcome_key)
SELECT outcome_key, prepared, count(*) AS n_learners, count(*) FILTER (WHERE passed) AS n_passed,
       count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM judged GROUP BY 1, 2
"""
