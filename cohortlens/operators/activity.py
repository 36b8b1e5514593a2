"""Activity over time and per-method breakdowns of clicks, scores and outcomes.

All of these reduce the logs to one row per learner and day (or per learner
and activity) before attaching methods, so the join with the cohort never sees
raw log rows and a very active learner costs a handful of aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_kind, json_text, sql_kind
from cohortlens.functions.text import micros_between, utc_day
from cohortlens.operators.cohort import COHORT_CTE, METHOD, with_method
from cohortlens.operators.curriculum import KEY, outcome_activities, outcome_keys, parent_edges
from cohortlens.operators.logs import CLICK, HOUR_MICROS, LAUNCH, log_dedup, top_ranked, value_column
from cohortlens.operators.ordering import time_chunk
from cohortlens.operators.scores import BEST_SCORES_CTE, MASTERY_CTE, best_scores

DAY_MICROS = 86_400_000_000
WEEK_MICROS = 7 * DAY_MICROS


def members(cohort: DataFrame) -> DataFrame:
    """Cohort learners with a method, keyed for joining to log-derived rows."""
    return with_method(cohort).select(F.col("_id").alias("learner_id"), METHOD)


def learner_days(logs: DataFrame) -> DataFrame:
    """Per learner and UTC day of ts: rows, first and last ts, first launch ts."""
    return (
        logs.where(F.col("learner_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("learner_id", utc_day(F.col("ts")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min(F.when(F.col("activity_id") == LAUNCH, F.col("ts"))).alias("first_launch"),
        )
    )


def daily_active_learners(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Per method and UTC day: distinct active cohort learners and their log rows."""
    return (
        learner_days(logs)
        .join(members(cohort), "learner_id")
        .groupBy(METHOD, "day")
        .agg(F.count(F.lit(1)).alias("n_active"), F.sum("n_rows").alias("n_rows"))
    )


def approx_distinct_learners_by_method(
    cohort: DataFrame, logs: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Per method and day: HyperLogLog++ estimate of distinct active learners.

    HyperLogLog sketches merge across partitions, so the final aggregation
    holds one small sketch per (method, day); ``relative_error`` is the
    sketch's standard error.
    """
    # One row per learner and day (partial aggregation absorbs very active
    # learners) before the cohort join; the sketch then keeps the per-day
    # state bounded however many learners a method has.
    days = learner_days(logs).select("learner_id", "day")
    return (
        days.join(members(cohort), "learner_id")
        .groupBy(METHOD, "day")
        .agg(F.approx_count_distinct("learner_id", relative_error).cast("double").alias("approx_active"))
    )


def active_weeks(logs: DataFrame) -> DataFrame:
    """Per launching learner: ``start``, their first launch, and the distinct ``weeks`` of activity since then.

    Works from one row per learner and day: a day is shorter than a week, so
    the weeks in which a learner was active on a day are exactly the weeks of
    that day's first (not before the start) and last timestamps.  Week 0 holds
    the launch itself, so every learner has it.
    """
    learners = learner_days(logs).groupBy("learner_id").agg(
        F.min("first_launch").alias("start"), F.collect_list(F.struct("first_ts", "last_ts")).alias("days")
    )
    start = F.col("start")
    since = F.filter("days", lambda day: day["last_ts"] >= start)
    first = F.transform(since, lambda day: weeks_between(start, F.greatest(day["first_ts"], start)))
    last = F.transform(since, lambda day: weeks_between(start, day["last_ts"]))
    return learners.where(start.isNotNull()).select("learner_id", "start", F.array_union(first, last).alias("weeks"))


def weeks_between(start: Column, end: Column) -> Column:
    """Whole weeks from ``start`` to ``end``."""
    return F.floor(micros_between(start, end) / F.lit(WEEK_MICROS)).cast("int")


def weekly_retention_curve(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Share of launching learners active k weeks after their first launch, per method."""
    active = (
        active_weeks(logs)
        .join(members(cohort), "learner_id")
        .select(METHOD, F.explode("weeks").alias("week"))
        .groupBy(METHOD, "week")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    n_start = F.max(F.when(F.col("week") == 0, F.col("n_active"))).over(Window.partitionBy(METHOD))  # a row per week
    return active.withColumn("n_start", n_start).select(
        METHOD, "week", "n_start", "n_active", (F.col("n_active") / F.col("n_start")).alias("share")
    )


def weekly_retention_by_signup_week(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """The weekly retention curve per method and the week in which learners signed up.

    Late joiners have had fewer weeks, so a low share can mean that a week is
    not over yet: ``n_complete`` counts the learners whose week ended before the
    latest arrival in the logs.  It is read from a histogram of finished weeks
    with one entry per number of weeks.
    """
    group = [METHOD, "signup_week"]
    member = with_method(cohort).select(
        F.col("_id").alias("learner_id"), METHOD, F.date_trunc("week", "created_at").cast("date").alias("signup_week")
    )
    finished = weeks_between(F.col("start"), logs.agg(F.max("received_at")).scalar())
    active = (
        active_weeks(logs)
        .join(member.where(F.col("signup_week").isNotNull()), "learner_id")
        .select(*group, finished.alias("finished"), F.explode("weeks").alias("week"))
        .groupBy(*group, "week", "finished")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*group, "week")
        .agg(
            F.sum("n").alias("n_active"),
            # All learners of the group are active in week 0.
            F.collect_list(F.when(F.col("week") == 0, F.struct("finished", "n"))).alias("histogram"),
        )
    )
    whole = Window.partitionBy(*group).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def learners(histogram: Column) -> Column:
        return F.aggregate(histogram, F.lit(0).cast("bigint"), lambda total, h: total + h["n"])

    sized = active.withColumn("histogram", F.first("histogram").over(whole)).withColumn("n_start", learners(F.col("histogram")))
    return sized.select(
        *group,
        "week",
        "n_start",
        learners(F.filter("histogram", lambda h: h["finished"] > F.col("week"))).alias("n_complete"),
        "n_active",
        (F.col("n_active") / F.col("n_start")).alias("share"),
    )


def clicked_item(logs: DataFrame) -> Column:
    """The clicked item of a click row: its value when that is a JSON string, else NULL."""
    value = value_column(logs)
    text = json_text(value)
    return F.when(
        (F.col("activity_id") == CLICK) & (json_kind(value) == "string"),
        F.try_variant_get(F.try_parse_json(text), "$", "string"),
    )


def top_clicked_items(cohort: DataFrame, logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked items per method by competition rank, ties at the cut kept."""
    clicks = (
        logs.where(F.col("learner_id").isNotNull() & (F.col("activity_id") == CLICK))
        .select("learner_id", clicked_item(logs).alias("item"))
        .where(F.col("item").isNotNull())
        .groupBy("learner_id", "item")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_item = (
        clicks.join(members(cohort), "learner_id")
        .groupBy(METHOD, "item")
        .agg(F.sum("n").alias("n_clicks"))
    )
    ranked = top_ranked(per_item, "n_clicks", k, partition=[METHOD])
    return ranked.select(METHOD, "item", "n_clicks", F.col("rank").cast("int"))


def click_to_attempt_conversion(cohort: DataFrame, logs: DataFrame, hours: int = 24) -> DataFrame:
    """Share of clicks followed within ``hours`` by the same learner's activity on the item.

    The logs are reduced to the first and last time per (learner, item, hour).
    That is enough for an exact answer: an hour between the click's own and the
    last one lies wholly inside the time allowed, the click's own hour counts if
    its last time is not before the click, and the last hour if its first time is
    early enough.  Each click looks up those hours only, so neither a busy
    learner nor a popular item gathers in one task.
    """
    timed = logs.where(F.col("learner_id").isNotNull() & F.col("ts").isNotNull())
    hour = time_chunk("ts", 1)
    attempts = timed.groupBy("learner_id", F.col("activity_id").alias("item"), hour.alias("hour")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    clicks = log_dedup(
        timed.select("event_id", "learner_id", "ts", clicked_item(timed).alias("item")).where(F.col("item").isNotNull())
    )
    followed = (F.col("last") >= F.col("ts")) & (micros_between(F.col("ts"), F.col("first")) <= hours * HOUR_MICROS)
    return (
        clicks.withColumn("hour", F.explode(F.sequence(hour, hour + hours)))
        .join(attempts, ["learner_id", "item", "hour"], "left")
        .groupBy("learner_id", "event_id")
        .agg(F.max(F.coalesce(followed, F.lit(False))).alias("converted"))
        .groupBy("learner_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_if("converted").alias("converted"))
        .join(members(cohort), "learner_id")
        .groupBy(METHOD)
        .agg(F.sum("clicks").alias("n_clicks"), F.sum("converted").alias("n_converted"))
        .withColumn("rate", F.col("n_converted") / F.col("n_clicks"))
    )


def activity_scores_by_method(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Per method and activity: learners scored, their mean best score, valid-score rows."""
    return (
        best_scores(logs)
        .join(members(cohort), "learner_id")
        .groupBy(METHOD, "activity_id")
        .agg(
            F.count(F.lit(1)).alias("n_learners"),
            F.avg("best_score").alias("mean_best"),
            F.sum("n_valid").alias("n_attempts"),
        )
    )


def outcome_mastery_by_method(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per method and outcome: learners scored on it, learners who mastered it, and the rate."""
    bridge = outcome_activities(outcomes)
    per_outcome = (
        best_scores(logs)
        .join(bridge, "activity_id")
        .groupBy("learner_id", KEY)
        .agg(F.max(F.col("best_score") > 0).alias("mastered"))
    )
    return (
        per_outcome.join(members(cohort), "learner_id")
        .groupBy(METHOD, KEY)
        .agg(F.count(F.lit(1)).alias("n_scored"), F.count_if("mastered").alias("n_mastered"))
        .withColumn("rate", F.col("n_mastered") / F.col("n_scored"))
    )


def next_outcomes(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Knowledge-based next steps for each scored cohort learner.

    Candidates are assessed outcomes the learner has not mastered whose
    prerequisite is met: the outcome has no parent that is an outcome key, or
    the learner mastered one of its parent outcomes.  Each activity knows the
    outcomes it assesses and those they open, so one row per learner gathers
    what is mastered and what is open; both lists are bounded by the curriculum.
    """
    assessed = outcome_activities(outcomes)
    candidates = assessed.select(KEY).distinct()
    known_parent = parent_edges(outcomes).join(outcome_keys(outcomes).withColumnRenamed(KEY, "parent"), "parent")
    roots = candidates.join(known_parent.select(KEY).distinct(), KEY, "left_anti")
    root_list = roots.agg(F.collect_list(KEY)).scalar()
    children = known_parent.join(candidates, KEY).groupBy("parent").agg(F.collect_list(KEY).alias("children"))
    steps = (
        assessed.join(children.withColumnRenamed("parent", KEY), KEY, "left")
        .groupBy("activity_id")
        .agg(F.collect_list(KEY).alias("keys"), F.flatten(F.collect_list("children")).alias("opened"))
    )
    passed = F.col("best_score") > 0
    learners = (
        best_scores(logs)
        .join(steps, "activity_id", "left")
        .groupBy("learner_id")
        .agg(
            F.flatten(F.collect_list(F.when(passed, F.col("keys")))).alias("mastered"),
            F.flatten(F.collect_list(F.when(passed, F.col("opened")))).alias("opened"),
        )
        .join(cohort.select(F.col("_id").alias("learner_id")), "learner_id")
    )
    following = F.array_except(F.array_union(root_list, F.col("opened")), F.col("mastered"))
    return learners.select("learner_id", F.explode(following).alias(KEY))


# DuckDB SQL over the stored tables, used by the tests as an independent check.
MEMBER_LOGS_CTE = f"""
{COHORT_CTE},
member_logs AS (
  SELECT c.recommendation_method, l.* FROM activity_logs l JOIN cohort c ON l.learner_id = c._id
  WHERE c.recommendation_method IS NOT NULL)
"""

DAILY_ACTIVE_LEARNERS_SQL = f"""
WITH {MEMBER_LOGS_CTE}
SELECT recommendation_method, CAST(ts AS DATE) AS day, count(DISTINCT learner_id) AS n_active,
       count(*) AS n_rows
FROM member_logs WHERE ts IS NOT NULL GROUP BY 1, 2
"""

EXACT_DISTINCT_LEARNERS_BY_METHOD_SQL = f"""
WITH {MEMBER_LOGS_CTE}
SELECT recommendation_method, CAST(ts AS DATE) AS day,
       CAST(count(DISTINCT learner_id) AS DOUBLE) AS approx_active
FROM member_logs WHERE ts IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_RETENTION_CURVE_SQL = f"""
WITH {MEMBER_LOGS_CTE},
timed AS (SELECT * FROM member_logs WHERE ts IS NOT NULL),
starts AS (SELECT recommendation_method, learner_id, min(ts) AS start FROM timed
           WHERE activity_id = 'launch' GROUP BY 1, 2),
n_starts AS (SELECT recommendation_method, count(*) AS n_start FROM starts GROUP BY 1),
weeks AS (
  SELECT DISTINCT s.recommendation_method, s.learner_id,
         CAST(floor((epoch_us(t.ts) - epoch_us(s.start)) / 604800000000.0) AS INTEGER) AS week
  FROM timed t JOIN starts s USING (recommendation_method, learner_id) WHERE t.ts >= s.start)
SELECT recommendation_method, week, n_start, count(*) AS n_active, count(*) / n_start AS share
FROM weeks JOIN n_starts USING (recommendation_method) GROUP BY 1, 2, 3
"""

WEEKLY_RETENTION_BY_SIGNUP_WEEK_SQL = f"""
WITH {MEMBER_LOGS_CTE},
timed AS (SELECT m.*, CAST(date_trunc('week', c.created_at) AS DATE) AS signup_week
          FROM member_logs m JOIN cohort c ON m.learner_id = c._id WHERE m.ts IS NOT NULL),
starts AS (SELECT recommendation_method, signup_week, learner_id, min(ts) AS start FROM timed
           WHERE activity_id = 'launch' GROUP BY ALL),
weeks AS (
  SELECT DISTINCT s.recommendation_method, s.signup_week, s.learner_id,
         CAST(floor((epoch_us(t.ts) - epoch_us(s.start)) / 604800000000.0) AS INTEGER) AS week
  FROM timed t JOIN starts s USING (learner_id) WHERE t.ts >= s.start),
active AS (SELECT recommendation_method, signup_week, week, count(*) AS n_active FROM weeks GROUP BY ALL)
SELECT a.recommendation_method, a.signup_week, a.week, count(*) AS n_start,
       count(*) FILTER (WHERE s.start + to_days(7 * (a.week + 1)) <= (SELECT max(received_at) FROM activity_logs))
         AS n_complete,
       a.n_active, a.n_active / count(*) AS share
FROM active a JOIN starts s ON s.recommendation_method = a.recommendation_method AND s.signup_week = a.signup_week
GROUP BY a.recommendation_method, a.signup_week, a.week, a.n_active
"""

MEMBER_CLICKS_CTE = f"""
{MEMBER_LOGS_CTE},
member_clicks AS (
  SELECT *, json_extract_string(trim(value, ' \t\n\r'), '$') AS item FROM member_logs
  WHERE activity_id = 'recommended_item_selected' AND {sql_kind('value')} = 'string')
"""

TOP_CLICKED_ITEMS_SQL = f"""
WITH {MEMBER_CLICKS_CTE},
per_item AS (SELECT recommendation_method, item, count(*) AS n_clicks FROM member_clicks GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY recommendation_method ORDER BY n_clicks DESC) AS rk
           FROM per_item)
SELECT recommendation_method, item, n_clicks, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 10
"""

CLICK_TO_ATTEMPT_CONVERSION_SQL = f"""
WITH {MEMBER_CLICKS_CTE},
clicks AS (SELECT DISTINCT event_id, recommendation_method, learner_id, ts, item FROM member_clicks
           WHERE ts IS NOT NULL),
flagged AS (
  SELECT recommendation_method, EXISTS (
    SELECT 1 FROM activity_logs a WHERE a.learner_id = clicks.learner_id AND a.activity_id = clicks.item
      AND a.ts >= clicks.ts AND a.ts <= clicks.ts + INTERVAL 24 HOUR) AS converted
  FROM clicks)
SELECT recommendation_method, count(*) AS n_clicks, count(*) FILTER (WHERE converted) AS n_converted,
       count(*) FILTER (WHERE converted) / count(*) AS rate
FROM flagged GROUP BY 1
"""

ACTIVITY_SCORES_BY_METHOD_SQL = f"""
WITH {COHORT_CTE}, {BEST_SCORES_CTE}
SELECT c.recommendation_method, b.activity_id, count(*) AS n_learners, avg(b.best_score) AS mean_best,
       CAST(sum(b.n_valid) AS BIGINT) AS n_attempts
FROM best_scores b JOIN cohort c ON b.learner_id = c._id
WHERE c.recommendation_method IS NOT NULL GROUP BY 1, 2
"""

OUTCOME_MASTERY_BY_METHOD_SQL = f"""
WITH {COHORT_CTE}, {MASTERY_CTE},
per_outcome AS (SELECT learner_id, outcome_key, bool_or(best_score > 0) AS mastered
                FROM best_scores JOIN outcome_pairs USING (activity_id) GROUP BY 1, 2)
SELECT c.recommendation_method, p.outcome_key, count(*) AS n_scored,
       count(*) FILTER (WHERE mastered) AS n_mastered,
       count(*) FILTER (WHERE mastered) / count(*) AS rate
FROM per_outcome p JOIN cohort c ON p.learner_id = c._id
WHERE c.recommendation_method IS NOT NULL GROUP BY 1, 2
"""

NEXT_OUTCOMES_SQL = f"""
WITH {COHORT_CTE}, {MASTERY_CTE},
keys AS (SELECT DISTINCT outcome_key FROM keyed_outcomes),
candidates AS (SELECT DISTINCT outcome_key FROM outcome_pairs),
known_parents AS (SELECT outcome_key, parent FROM outcome_edges
                  WHERE parent IN (SELECT outcome_key FROM keys)),
scored AS (SELECT learner_id FROM learner_mastery WHERE learner_id IN (SELECT _id FROM cohort))
SELECT s.learner_id, c.outcome_key FROM scored s, candidates c
WHERE NOT EXISTS (SELECT 1 FROM mastered_outcomes m
                  WHERE m.learner_id = s.learner_id AND m.outcome_key = c.outcome_key)
  AND (NOT EXISTS (SELECT 1 FROM known_parents k WHERE k.outcome_key = c.outcome_key)
       OR EXISTS (SELECT 1 FROM known_parents k JOIN mastered_outcomes m ON m.outcome_key = k.parent
                  WHERE k.outcome_key = c.outcome_key AND m.learner_id = s.learner_id))
"""
