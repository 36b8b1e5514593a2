"""The group report as it stood at the end of every week.

Nothing is recomputed per week.  Every figure of the report is a running total:
of rows, of learners who appear in the logs for the first time, of outcomes
mastered for the first time.  One pass over the logs gives what each week adds per
method, and running sums over those few rows give the report of every week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score
from cohortlens.operators.cohort import COHORT_CTE, METHOD, with_method
from cohortlens.operators.logs import CLICK, LAUNCH, VALUE_TEXT, with_value_text
from cohortlens.operators.scores import MASTERY_CTE, outcome_keys_by_activity
from cohortlens.plans.report import TOTALS, report_of_totals


def next_monday(at: Column) -> Column:
    """The first Monday that begins after a time."""
    return F.date_add(F.to_date(F.date_trunc("week", at)), 7)


def _weekly_rows(logs: DataFrame, outcomes: DataFrame, members: DataFrame) -> DataFrame:
    """Per learner and week in which the report first knows the rows: sums, and outcomes with a score above 0."""
    rows = with_value_text(
        logs.where(F.col("learner_id").isNotNull()).withColumn("week", next_monday(F.col("received_at"))),
        "learner_id", "activity_id", "week",
    )
    per_activity = rows.groupBy("learner_id", "activity_id", "week").agg(
        F.count(F.lit(1)).alias("n"), F.max(json_score(VALUE_TEXT, trimmed=True)).alias("best")
    )
    mapped = per_activity.join(outcome_keys_by_activity(outcomes), "activity_id", "left").join(members, "learner_id")
    of = lambda activity: F.sum(F.when(F.col("activity_id") == activity, F.col("n")).otherwise(0))
    scored = F.col("activity_id").isNotNull() & F.col("best").isNotNull()
    passed = F.when(scored & (F.col("best") > 0), F.col("keys"))
    # A learner's rows count from the week in which the learner exists.
    return mapped.groupBy(METHOD, "learner_id", F.greatest("week", "since").alias("week")).agg(
        F.sum("n").alias("rows"), of(LAUNCH).alias("launches"), of(CLICK).alias("clicks"),
        F.max(scored).alias("has_score"), F.array_distinct(F.flatten(F.collect_list(passed))).alias("keys"),
    )


def report_history(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The group report of every Monday (as_of) from only what had arrived by then.

    Counts log rows by ``received_at`` and cohort learners by ``created_at``,
    both before the day begins, from the first Monday after the first log row to
    the first one after the last.  A method has a row once it has a learner, in
    weeks without log rows too.
    """
    ends = logs.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    first, last = ends.select(next_monday(F.col("first"))).scalar(), ends.select(next_monday(F.col("last"))).scalar()
    members = with_method(cohort).select(
        F.col("_id").alias("learner_id"), METHOD, F.greatest(next_monday(F.col("created_at")), first).alias("since")
    )
    weekly = _weekly_rows(logs, outcomes, members)
    # At most a row per week for each learner.
    earlier = Window.partitionBy("learner_id").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    new = lambda now, before: (now & ~F.coalesce(F.max(before).over(earlier), F.lit(False))).cast("bigint")
    known = F.flatten(F.collect_list("keys").over(earlier))
    launched = F.col("launches") > 0
    added = weekly.select(
        METHOD,
        "week",
        F.lit(0).cast("bigint").alias("learners"),
        "launches",
        new(launched, launched).alias("launching"),
        "rows",
        new(F.lit(True), F.lit(True)).alias("active"),
        "clicks",
        F.size(F.array_except("keys", known)).cast("bigint").alias("mastered"),
        new(F.col("has_score"), F.col("has_score")).alias("scored"),
    )
    joined = members.groupBy(METHOD, F.col("since").alias("week")).agg(F.count(F.lit(1)).alias("learners"))
    weeks = members.groupBy(METHOD).agg(F.min("since").alias("start")).where(F.col("start") <= last).select(
        METHOD, F.explode(F.sequence("start", last, F.expr("interval 7 days"))).alias("week")
    )
    per_week = (
        added.unionByName(joined, allowMissingColumns=True).unionByName(weeks, allowMissingColumns=True)
        .groupBy(METHOD, "week").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in TOTALS])
    )
    so_far = Window.partitionBy(METHOD).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_week.select(METHOD, F.col("week").alias("as_of"), *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    return report_of_totals(totals.where(F.col("as_of") <= last), ["as_of"])


# DuckDB SQL over the stored tables, used by the tests as an independent check: a report per Monday.
REPORT_HISTORY_SQL = f"""
WITH {COHORT_CTE}, {MASTERY_CTE},
mondays AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(received_at)) + INTERVAL 7 DAY,
                                               date_trunc('week', max(received_at)) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS DATE) AS as_of
            FROM activity_logs),
members AS (SELECT m.as_of, c.recommendation_method, c._id FROM mondays m JOIN cohort c ON c.created_at < m.as_of
            WHERE c.recommendation_method IS NOT NULL),
counts AS (SELECT m.as_of, l.learner_id, count(*) AS n, nullif(count(*) FILTER (WHERE activity_id = 'launch'), 0) AS launches,
                  count(*) FILTER (WHERE activity_id = 'recommended_item_selected') AS clicks
           FROM mondays m JOIN activity_logs l ON l.received_at < m.as_of GROUP BY 1, 2),
scored AS (SELECT m.as_of, v.learner_id, count(DISTINCT o.outcome_key) FILTER (WHERE v.score > 0) AS mastered
           FROM mondays m JOIN (SELECT v.*, l.received_at FROM valid_scores v JOIN (SELECT DISTINCT event_id, received_at FROM activity_logs) l
                                USING (event_id)) v ON v.received_at < m.as_of
           LEFT JOIN outcome_pairs o USING (activity_id) GROUP BY 1, 2)
SELECT p.as_of, p.recommendation_method, count(*) AS group_size, coalesce(avg(c.launches), 0) AS retention,
       coalesce(avg(c.n), 0) AS engagement, coalesce(sum(c.clicks), 0) / count(*) AS CTR, coalesce(avg(s.mastered), 0) AS mastery_rate
FROM members p LEFT JOIN counts c ON c.as_of = p.as_of AND c.learner_id = p._id
LEFT JOIN scored s ON s.as_of = p.as_of AND s.learner_id = p._id GROUP BY 1, 2
"""
