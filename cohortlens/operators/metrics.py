"""Standalone per-method metrics of the experiment cohort.

Each metric reduces the logs to one row per learner first and only then
attaches the learner's method, so the join sees aggregated rows.  A method
without a contributing learner is absent here; only the fused report
(``cohortlens.plans.report``) fills such gaps with 0.

Denominators differ on purpose: retention averages over learners with a
launch, engagement over learners with any log row, mastery over learners with
a valid score, and click-through divides by the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort import COHORT_CTE, METHOD, group_size, with_method
from cohortlens.operators.logs import CLICK, LAUNCH
from cohortlens.operators.scores import MASTERY_CTE, learner_mastery


def per_learner_rows(logs: DataFrame, activity: str | None = None) -> DataFrame:
    """Row count per learner id, optionally of one exact activity only."""
    rows = logs.where(F.col("learner_id").isNotNull())
    if activity is not None:
        rows = rows.where(F.col("activity_id") == activity)
    return rows.groupBy("learner_id").agg(F.count(F.lit(1)).alias("n"))


def attach_method(per_learner: DataFrame, cohort: DataFrame) -> DataFrame:
    """Attach cohort learners' methods to per-learner rows; other learners drop out."""
    members = with_method(cohort).select(F.col("_id").alias("learner_id"), METHOD)
    return per_learner.join(members, "learner_id")


def retention(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Mean number of exact 'launch' rows per launching learner, per method."""
    return (
        attach_method(per_learner_rows(logs, LAUNCH), cohort)
        .groupBy(METHOD)
        .agg(F.avg("n").alias("retention"))
    )


def engagement(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Mean number of log rows per learner with at least one row, per method."""
    return (
        attach_method(per_learner_rows(logs), cohort)
        .groupBy(METHOD)
        .agg(F.avg("n").alias("engagement"))
    )


def click_totals(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Total recommended-item clicks per method with at least one clicking learner."""
    return (
        attach_method(per_learner_rows(logs, CLICK), cohort)
        .groupBy(METHOD)
        .agg(F.sum("n").alias("ctr_clicks"))
    )


def click_through(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Clicks per cohort learner: click total divided by the whole group size."""
    sizes = group_size(cohort)
    clicks = click_totals(cohort, logs)
    return sizes.join(clicks, METHOD, "left").select(
        METHOD,
        "group_size",
        F.coalesce("ctr_clicks", F.lit(0).cast("long")).alias("ctr_clicks"),
        (F.coalesce("ctr_clicks", F.lit(0)) / F.col("group_size")).alias("CTR"),
    )


def mastery_rate(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Mean outcomes mastered per scored learner, per method (not divided by outcomes)."""
    return (
        attach_method(learner_mastery(logs, outcomes), cohort)
        .groupBy(METHOD)
        .agg(F.avg("mastery_score").alias("mastery_rate"))
    )


def launch_count_check(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Stored launch counter against launches counted from the logs, per cohort learner."""
    launches = per_learner_rows(logs, LAUNCH).withColumnRenamed("learner_id", "_id")
    return (
        cohort.select("_id", F.col("launch_count").alias("stored"))
        .join(launches, "_id", "left")
        .select(
            "_id",
            "stored",
            F.coalesce("n", F.lit(0).cast("long")).alias("logged"),
        )
        .withColumn("difference", F.col("logged") - F.col("stored"))
    )


# DuckDB SQL over the stored tables, used by the tests as an independent check.
MEMBER_ROWS_CTE = f"""
{COHORT_CTE},
member_rows AS (
  SELECT c.recommendation_method, l.* FROM activity_logs l
  JOIN cohort c ON l.learner_id = c._id WHERE c.recommendation_method IS NOT NULL)
"""

RETENTION_SQL = f"""
WITH {MEMBER_ROWS_CTE}
SELECT recommendation_method, avg(n) AS retention FROM (
  SELECT recommendation_method, learner_id, count(*) AS n FROM member_rows
  WHERE activity_id = 'launch' GROUP BY 1, 2) GROUP BY 1
"""

ENGAGEMENT_SQL = f"""
WITH {MEMBER_ROWS_CTE}
SELECT recommendation_method, avg(n) AS engagement FROM (
  SELECT recommendation_method, learner_id, count(*) AS n FROM member_rows GROUP BY 1, 2)
GROUP BY 1
"""

CLICK_TOTALS_SQL = f"""
WITH {MEMBER_ROWS_CTE}
SELECT recommendation_method, count(*) AS ctr_clicks FROM member_rows
WHERE activity_id = 'recommended_item_selected' GROUP BY 1
"""

CLICK_THROUGH_SQL = f"""
WITH {MEMBER_ROWS_CTE},
sizes AS (SELECT recommendation_method, count(*) AS group_size FROM cohort
          WHERE recommendation_method IS NOT NULL GROUP BY 1),
clicks AS (SELECT recommendation_method, count(*) AS n FROM member_rows
           WHERE activity_id = 'recommended_item_selected' GROUP BY 1)
SELECT recommendation_method, group_size, coalesce(n, 0) AS ctr_clicks,
       coalesce(n, 0) / group_size AS CTR
FROM sizes LEFT JOIN clicks USING (recommendation_method)
"""

MASTERY_RATE_SQL = f"""
WITH {COHORT_CTE}, {MASTERY_CTE}
SELECT c.recommendation_method, avg(m.mastery_score) AS mastery_rate
FROM learner_mastery m JOIN cohort c ON m.learner_id = c._id
WHERE c.recommendation_method IS NOT NULL GROUP BY 1
"""

LAUNCH_COUNT_CHECK_SQL = f"""
WITH {COHORT_CTE},
launches AS (SELECT learner_id, count(*) AS n FROM activity_logs
             WHERE activity_id = 'launch' GROUP BY 1)
SELECT _id, launch_count AS stored, coalesce(n, 0) AS logged,
       coalesce(n, 0) - launch_count AS difference
FROM cohort LEFT JOIN launches ON launches.learner_id = cohort._id
"""
