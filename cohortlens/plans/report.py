"""The group report: every per-method metric from one pass over the logs.

Plan, in three aggregations:

1. Logs are aggregated by (learner_id, activity_id) into a row count and the
   best valid score.  Partial aggregation before the shuffle absorbs very
   active learners, and hashing on both columns spreads one learner's
   activities over many tasks.
2. That table is joined to the curriculum bridge (activity to its array of
   outcome keys, a small size-checked broadcast) and aggregated by learner:
   total rows, launches and clicks as conditional sums that stay NULL when
   absent, and the number of distinct outcome keys over positively scored
   activities, NULL unless the learner has a valid score on a non-null
   activity.  One row per activity keeps every sum free of fan-out.
3. The cohort is left-joined to the per-learner rows, which are already hash
   partitioned by learner id, and aggregated by method (optionally with more
   grouping columns): ``count`` for size, ``avg`` over the non-NULL
   per-learner values for retention, engagement and mastery, ``sum`` over the
   group for clicks.  A mean over no learners is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score
from cohortlens.operators.cohort import COHORT_CTE, METHOD, with_method
from cohortlens.operators.logs import CLICK, LAUNCH, VALUE_TEXT, with_value_text
from cohortlens.operators.scores import MASTERY_CTE, mastered_count, outcome_keys_by_activity

REPORT_COLUMNS = ["recommendation_method", "group_size", "retention", "engagement", "CTR", "mastery_rate"]
METRICS = ["retention", "engagement", "CTR", "mastery_rate"]
#: Sums over a group from which its report follows: learners, and for each mean its sum and the learners it is over.
TOTALS = ["learners", "launches", "launching", "rows", "active", "clicks", "mastered", "scored"]


def learner_activity(logs: DataFrame, with_scores: bool = True) -> DataFrame:
    """Step 1: rows and best valid score per (learner_id, activity_id); NULL activities kept."""
    rows = logs.where(F.col("learner_id").isNotNull())
    score: Column
    if with_scores and "value" in logs.columns:
        rows = with_value_text(rows, "learner_id", "activity_id")
        score = json_score(F.col(VALUE_TEXT), trimmed=True)
    else:
        score = F.lit(None).cast("double")
    return (
        rows.groupBy("learner_id", "activity_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(score).alias("best"))
    )


def learner_summary(per_activity: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Step 2: per learner, rows, launches, clicks and mastered outcomes."""
    joined = per_activity.join(outcome_keys_by_activity(outcomes), "activity_id", "left")
    activity = F.col("activity_id")
    scored = activity.isNotNull() & F.col("best").isNotNull()
    return joined.groupBy("learner_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(activity == LAUNCH, F.col("n"))).alias("n_launches"),
        F.sum(F.when(activity == CLICK, F.col("n"))).alias("n_clicks"),
        F.when(F.max(scored), mastered_count(F.when(scored, F.col("best")), F.col("keys"))).alias(
            "n_mastered"
        ),
    )


def summarise(members: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Step 3: per group, size and the four metrics."""
    joined = members.join(summary, members["_id"] == summary["learner_id"], "left")
    zero = F.lit(0.0)
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.coalesce(F.avg("n_launches"), zero).alias("retention"),
        F.coalesce(F.avg("n_rows"), zero).alias("engagement"),
        (F.coalesce(F.sum("n_clicks"), F.lit(0)) / F.count(F.lit(1))).alias("CTR"),
        F.coalesce(F.avg("n_mastered"), zero).alias("mastery_rate"),
    )


def group_report(
    cohort: DataFrame,
    logs: DataFrame,
    outcomes: DataFrame,
    by: list[str] | None = None,
    with_scores: bool = True,
) -> DataFrame:
    """Per method (and optional extra columns): size, retention, engagement, CTR, mastery.

    Rows come sorted by the grouping columns in code-point order.
    """
    keys = [METHOD] + list(by or [])
    members = with_method(cohort).select("_id", *keys)
    summary = learner_summary(learner_activity(logs, with_scores), outcomes)
    report = summarise(members, summary, keys)
    return report.select(*keys, *REPORT_COLUMNS[1:]).orderBy(*keys)


def report_of_totals(totals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The group report from running totals per method, and per ``keys`` before it."""
    mean = lambda total, over: F.coalesce(F.try_divide(total, over), F.lit(0.0))
    return totals.where("learners > 0").select(
        *(keys or []),
        METHOD,
        F.col("learners").alias("group_size"),
        mean("launches", "launching").alias("retention"),
        mean("rows", "active").alias("engagement"),
        mean("clicks", "learners").alias("CTR"),
        mean("mastered", "scored").alias("mastery_rate"),
    ).select(*(keys or []), *REPORT_COLUMNS)


def group_report_by_signup_week(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The report per method and week in which the learner first appeared.

    Comparing methods inside each signup week separates the effect of the
    method from that of when a learner joined (an early cohort has had more
    time to be active).  Weeks start on Monday; learners without ``created_at``
    form their own NULL week.
    """
    week = F.to_date(F.date_trunc("week", F.col("created_at")))
    return group_report(cohort.withColumn("signup_week", week), logs, outcomes, by=["signup_week"])


def group_report_without_scores(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The report for logs without a value field: mastery is 0 for every method."""
    return group_report(cohort, logs.drop("value"), outcomes)


# DuckDB SQL over the stored tables, used by the tests as an independent check.
# Each metric is computed separately and joined, unlike the fused plan above.
def report_sql(
    keys: list[str], with_scores: bool = True, logs: str = "activity_logs", cohort: str = "cohort"
) -> str:
    key_list = ", ".join(keys)
    c_keys = ", ".join(f"c.{k}" for k in keys)
    mastery = (
        "coalesce(avg(m.mastery_score), 0)" if with_scores else "CAST(0 AS DOUBLE)"
    )
    return f"""
WITH {COHORT_CTE}, {MASTERY_CTE},
launches AS (SELECT learner_id, count(*) AS n FROM activity_logs
             WHERE activity_id = 'launch' GROUP BY 1),
activity AS (SELECT learner_id, count(*) AS n FROM activity_logs GROUP BY 1),
clicks AS (SELECT learner_id, count(*) AS n FROM activity_logs
           WHERE activity_id = 'recommended_item_selected' GROUP BY 1)
SELECT {c_keys}, count(*) AS group_size,
       coalesce(avg(l.n), 0) AS retention,
       coalesce(avg(a.n), 0) AS engagement,
       CAST(coalesce(sum(k.n), 0) AS DOUBLE) / count(*) AS CTR,
       {mastery} AS mastery_rate
FROM {cohort} c
LEFT JOIN launches l ON l.learner_id = c._id
LEFT JOIN activity a ON a.learner_id = c._id
LEFT JOIN clicks k ON k.learner_id = c._id
LEFT JOIN learner_mastery m ON m.learner_id = c._id
WHERE c.recommendation_method IS NOT NULL
GROUP BY {c_keys} ORDER BY {key_list}
""".replace("FROM activity_logs", f"FROM {logs} activity_logs")


GROUP_REPORT_SQL = report_sql(["recommendation_method"])
GROUP_REPORT_BY_PLATFORM_SQL = report_sql(["recommendation_method", "platform"])
GROUP_REPORT_WITHOUT_SCORES_SQL = report_sql(["recommendation_method"], with_scores=False)
GROUP_REPORT_BY_SIGNUP_WEEK_SQL = report_sql(
    ["recommendation_method", "signup_week"],
    cohort="(SELECT *, CAST(date_trunc('week', created_at) AS DATE) AS signup_week FROM cohort)",
)
# The report over the logs with each redelivered event counted once.
DEDUPLICATED_GROUP_REPORT_SQL = report_sql(
    ["recommendation_method"], logs="(SELECT DISTINCT * FROM activity_logs)"
)
