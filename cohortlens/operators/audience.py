"""Audiences over any range of dates, from stored daily summaries.

Each method and day has one small sketch of the learners who were active.
Sketches can be united and intersected, so questions about any weeks, or about
learners active in both of two weeks, are answered without the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import utc_day
from cohortlens.operators.cohort import METHOD
from cohortlens.operators.metrics import MEMBER_ROWS_CTE, attach_method

#: Sketches keep 2^14 learners: exact up to there, then a standard error of 0.8 %.
LOG_SIZE = 14


def daily_audiences(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """One row per method and day of arrival: a sketch of the learners with log rows on that day."""
    days = logs.where(F.col("learner_id").isNotNull()).select("learner_id", utc_day(F.col("received_at")).alias("day"))
    return (
        attach_method(days.distinct(), cohort)
        .groupBy(METHOD, "day")
        .agg(F.theta_sketch_agg("learner_id", LOG_SIZE).alias("learners"))
    )


def audience_between(audiences: DataFrame, first: str, last: str) -> DataFrame:
    """Estimated distinct learners per method who were active from ``first`` to ``last``, both included."""
    days = audiences.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    united = F.theta_sketch_estimate(F.theta_union_agg("learners", LOG_SIZE))
    return days.groupBy(METHOD).agg(united.cast("double").alias("approx_learners"))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """For each method and pair of weeks with learners: how many were active in either, and in both.

    Weeks are named by their Monday.  Reads only the rows of ``daily_audiences``.
    """
    week = F.to_date(F.date_trunc("week", "day"))
    weeks = audiences.groupBy(METHOD, week.alias("week")).agg(F.theta_union_agg("learners", LOG_SIZE).alias("learners"))
    a = weeks.select(METHOD, F.col("week").alias("week_a"), F.col("learners").alias("a"))
    b = weeks.select(METHOD, F.col("week").alias("week_b"), F.col("learners").alias("b"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, METHOD).where("week_a < week_b").select(
        METHOD,
        "week_a",
        "week_b",
        estimate(F.theta_union("a", "b", F.lit(LOG_SIZE))).alias("approx_either"),
        estimate(F.theta_intersection("a", "b")).alias("approx_both"),
    )


# DuckDB SQL over the stored tables with exact numbers, used by the tests to bound the estimates' error.
EXACT_AUDIENCE_OVERLAP_SQL = f"""
WITH {MEMBER_ROWS_CTE},
weeks AS (SELECT DISTINCT recommendation_method, learner_id, CAST(date_trunc('week', received_at) AS DATE) AS week FROM member_rows),
sizes AS (SELECT recommendation_method, week, count(*) AS n FROM weeks GROUP BY 1, 2),
shared AS (SELECT a.recommendation_method, a.week AS week_a, b.week AS week_b, count(*) AS n
           FROM weeks a JOIN weeks b ON a.learner_id = b.learner_id AND a.week < b.week GROUP BY 1, 2, 3)
SELECT a.recommendation_method, a.week AS week_a, b.week AS week_b,
       a.n + b.n - coalesce(s.n, 0) AS either, coalesce(s.n, 0) AS in_both
FROM sizes a JOIN sizes b ON a.recommendation_method = b.recommendation_method AND a.week < b.week
LEFT JOIN shared s ON s.recommendation_method = a.recommendation_method AND s.week_a = a.week AND s.week_b = b.week
"""
