"""Activity-log cleaning and data-quality reports.

Logs are the largest table.  Every operator here aggregates before it joins,
so a very active learner (the load-test account sends about a tenth of all
rows) is absorbed by partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_kind, json_score, json_text, sql_kind, sql_score
from cohortlens.functions.text import micros_between, utc_day
from cohortlens.jobs.storage import staged
from cohortlens.operators.joins import salted_join

LAUNCH = "launch"
CLICK = "recommended_item_selected"
HOUR_MICROS = 3_600_000_000


def value_column(logs: DataFrame):
    """The raw value text, or NULL for every row when the logs carry no value field."""
    if "value" in logs.columns:
        return F.col("value")
    return F.lit(None).cast("string")


VALUE_TEXT = "value_text"


def with_value_text(logs: DataFrame, *cols: str) -> DataFrame:
    """``cols`` plus the value text trimmed once, for rules that read it several times."""
    return logs.select(*cols, json_text(value_column(logs)).alias(VALUE_TEXT))


def clean_logs(logs: DataFrame) -> DataFrame:
    """Every log row with the JSON kind of its value and its valid score (else NULL)."""
    rows = with_value_text(logs, "event_id", "learner_id", "activity_id", "value")
    text = F.col(VALUE_TEXT)
    kind = F.when(F.col("value").isNull(), F.lit("absent")).otherwise(json_kind(text, trimmed=True))
    return rows.select(
        "event_id",
        "learner_id",
        "activity_id",
        kind.alias("value_kind"),
        json_score(text, trimmed=True).alias("score"),
    )


def valid_scores(logs: DataFrame) -> DataFrame:
    """Log rows holding a valid score, with non-null learner and activity; repeats stay."""
    rows = with_value_text(
        logs.where(F.col("learner_id").isNotNull() & F.col("activity_id").isNotNull()),
        "event_id", "learner_id", "activity_id",
    )
    return rows.select(
        "event_id", "learner_id", "activity_id", json_score(F.col(VALUE_TEXT), trimmed=True).alias("score")
    ).where(F.col("score").isNotNull())


def log_dedup(logs: DataFrame) -> DataFrame:
    """One row per event_id: a redelivered event repeats its id with identical contents."""
    # Copies are few, so rows are dealt out first; else Spark also sorts each whole input split before the shuffle.
    return logs.repartition("event_id").dropDuplicates(["event_id"])


def learner_ids(learners: DataFrame) -> DataFrame:
    """Distinct learner ids as exact text."""
    return learners.select(F.col("_id").cast("string").alias("_id")).distinct()


def unknown_learner_logs(logs: DataFrame, learners: DataFrame) -> DataFrame:
    """Log learner ids that match no learner ``_id`` exactly, with row counts and arrival span.

    Logs are first reduced to one row per learner id, so the anti-join only
    sees aggregated rows.  A NULL learner id never matches and forms its own row.
    """
    per_id = logs.groupBy("learner_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    ids = learner_ids(learners)
    return per_id.join(ids, per_id["learner_id"] == ids["_id"], "left_anti")


def score_validity_summary(logs: DataFrame) -> DataFrame:
    """Per value kind and validity: log rows and distinct learners."""
    typed = clean_logs(logs).withColumn("valid", F.col("score").isNotNull())
    return typed.groupBy("value_kind", "valid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("learner_id").alias("n_learners"),
    )


def learner_event_counts(logs: DataFrame) -> DataFrame:
    """Per non-null learner id: all rows, exact 'launch' rows and exact click rows."""
    return (
        logs.where(F.col("learner_id").isNotNull())
        .groupBy("learner_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("activity_id") == LAUNCH).alias("n_launches"),
            F.count_if(F.col("activity_id") == CLICK).alias("n_clicks"),
        )
    )


def late_log_rows(logs: DataFrame) -> DataFrame:
    """Per arrival day: rows, rows more than a day late, rows without ts, greatest delay."""
    delay = micros_between(F.col("ts"), F.col("received_at"))
    return (
        logs.groupBy(utc_day(F.col("received_at")).alias("received_day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(delay > 24 * HOUR_MICROS).alias("n_late"),
            F.count_if(F.col("ts").isNull()).alias("n_no_ts"),
            (F.max(delay) / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
        )
    )


def learner_activity_span(logs: DataFrame) -> DataFrame:
    """Per non-null learner id: rows, first and last event time, distinct active days."""
    return (
        logs.where(F.col("learner_id").isNotNull())
        .groupBy("learner_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct(utc_day(F.col("ts"))).alias("active_days"),
        )
    )


def top_ranked(counts: DataFrame, value: str, k: int, partition: list[str] | None = None) -> DataFrame:
    """Rows whose competition rank by descending ``value`` is at most ``k``; ties at the cut kept.

    Without a partition, the k best rows are found with a distributed top-k
    (per-partition heaps merged on the driver, k rows each); every row ranked
    above any of them is among them, so ranks come from those k rows alone.
    With a partition, the rank is a window over already aggregated rows.
    """
    rank_col = F.rank().over(
        (Window.partitionBy(*partition) if partition else Window.partitionBy())
        .orderBy(F.col(value).desc())
    )
    if partition:
        return counts.withColumn("rank", rank_col).where(F.col("rank") <= k)
    best = counts.orderBy(F.col(value).desc()).limit(k)
    ranks = best.select(value).withColumn("rank", rank_col).distinct()
    cut = best.agg(F.min(value)).scalar()
    return counts.where(F.col(value) >= cut).join(F.broadcast(ranks), value)


def top_active_learners(logs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` learner ids with the most log rows (ties kept) and their share of all rows."""
    # Total, ranks and rows all come from these counts, so the logs are read once.
    counts = staged(logs.groupBy("learner_id").agg(F.count(F.lit(1)).alias("n_rows")))
    total = counts.agg(F.sum("n_rows")).scalar()
    ranked = top_ranked(counts.where(F.col("learner_id").isNotNull()), "n_rows", k)
    return ranked.select(
        "learner_id", "n_rows", F.col("rank").cast("int").alias("rank"),
        (F.col("n_rows") / total).alias("share"),
    )


def _split_on_gaps(rows: DataFrame, keys: list[str], start: str, end: str, gap_micros: int) -> DataFrame:
    """Number the runs of ``rows`` within ``keys``: a run ends where the next row
    starts more than ``gap_micros`` after the latest end so far."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_end = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(
        previous_end.isNull() | (micros_between(previous_end, F.col(start)) > gap_micros), 1
    ).otherwise(0)
    return rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(running))


def learner_sessions(logs: DataFrame, gap_minutes: int = 30, chunk_hours: int = 24) -> DataFrame:
    """Sessions per learner: a new one starts after more than ``gap_minutes`` of silence.

    Two levels, so that no task receives all the rows of a very active
    learner: events are first split into sessions inside (learner, chunk of
    ``chunk_hours``) groups; the partial sessions are then merged per learner
    with the same rule, which is exact because the gap between consecutive
    partial sessions is the gap between the events on either side of it.
    """
    gap = gap_minutes * 60_000_000
    rows = log_dedup(
        logs.where(F.col("learner_id").isNotNull() & F.col("ts").isNotNull()).select(
            "event_id", "learner_id", "ts"
        )
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = rows.withColumn(
        "_chunk", F.floor(micros_between(epoch, F.col("ts")) / F.lit(chunk_hours * HOUR_MICROS))
    )
    local = _split_on_gaps(rows.withColumn("_end", F.col("ts")), ["learner_id", "_chunk"], "ts", "_end", gap)
    partial = local.groupBy("learner_id", "_chunk", "_run").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
    )
    merged = _split_on_gaps(partial, ["learner_id"], "session_start", "session_end", gap)
    return merged.groupBy("learner_id", "_run").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"),
    ).drop("_run")


def quarantine_reasons(logs: DataFrame, learners: DataFrame) -> DataFrame:
    """One row per distinct event with its copy count, its row, and the first failed check.

    Copies of an event are identical, so the checks run once per event_id: the
    grouping collapses redelivered copies with partial aggregation, and only
    the deduplicated rows are joined to the learner ids, with hot learner ids
    salted (see ``cohortlens.operators.joins``).
    """
    events = logs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.struct(*logs.columns)).alias("row"),
    ).withColumn("learner_id", F.col("row.learner_id"))
    known = learner_ids(learners).select(F.col("_id").alias("learner_id"), F.lit(True).alias("known"))
    # A very active learner's events are spread over several tasks by event id.
    checked = salted_join(events, known, "learner_id", salt_by=["event_id"], how="left")
    kind = json_kind(F.col("row.value")) if "value" in logs.columns else F.lit("absent")
    reason = (
        F.when(F.col("row.learner_id").isNull(), F.lit("null_learner"))
        .when(F.col("known").isNull(), F.lit("unknown_learner"))
        .when(F.col("row.activity_id").isNull(), F.lit("null_activity"))
        .when(kind == "invalid", F.lit("invalid_json"))
    )
    return checked.select("event_id", "copies", "row", reason.alias("reason"))


def log_quarantine(logs: DataFrame, learners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split logs into (quarantined rows with a reason, passing rows).

    Each row gets the first reason that applies: null_learner, unknown_learner,
    null_activity, invalid_json, or duplicate_event for all but one of k
    identical copies.  Passing rows are the first copy of events with no reason.
    The checked rows are staged once for both results.
    """
    checked = staged(quarantine_reasons(logs, learners))
    repeats = F.when(F.col("reason").isNotNull(), F.col("copies")).otherwise(F.col("copies") - 1)
    reason = F.coalesce(F.col("reason"), F.lit("duplicate_event"))
    quarantined = checked.select(
        "event_id", F.explode(F.array_repeat(reason, repeats.cast("int"))).alias("reason")
    )
    passing = checked.where(F.col("reason").isNull()).select("row.*")
    return quarantined, passing


# DuckDB SQL over the stored tables, used by the tests as an independent check.

CLEAN_LOGS_SQL = f"""
SELECT event_id, learner_id, activity_id, {sql_kind('value')} AS value_kind,
       {sql_score('value')} AS score
FROM activity_logs
"""

VALID_SCORES_CTE = f"""
valid_scores AS (
  SELECT * FROM (
    SELECT event_id, learner_id, activity_id, {sql_score('value')} AS score FROM activity_logs
    WHERE learner_id IS NOT NULL AND activity_id IS NOT NULL) WHERE score IS NOT NULL)
"""

VALID_SCORES_SQL = f"WITH {VALID_SCORES_CTE} SELECT * FROM valid_scores"

LOG_DEDUP_SQL = "SELECT DISTINCT * FROM activity_logs"

UNKNOWN_LEARNER_LOGS_SQL = """
SELECT learner_id, count(*) AS n_rows, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM activity_logs
WHERE learner_id IS NULL OR learner_id NOT IN (SELECT _id FROM learners)
GROUP BY 1
"""

SCORE_VALIDITY_SUMMARY_SQL = f"""
SELECT value_kind, score IS NOT NULL AS valid, count(*) AS n_rows,
       count(DISTINCT learner_id) AS n_learners
FROM ({CLEAN_LOGS_SQL}) GROUP BY 1, 2
"""

LEARNER_EVENT_COUNTS_SQL = """
SELECT learner_id, count(*) AS n_rows,
       count(*) FILTER (WHERE activity_id = 'launch') AS n_launches,
       count(*) FILTER (WHERE activity_id = 'recommended_item_selected') AS n_clicks
FROM activity_logs WHERE learner_id IS NOT NULL GROUP BY 1
"""

LATE_LOG_ROWS_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 86400000000) AS n_late,
       count(*) FILTER (WHERE ts IS NULL) AS n_no_ts,
       max(epoch_us(received_at) - epoch_us(ts)) / 3600000000.0 AS max_delay_hours
FROM activity_logs GROUP BY 1
"""

LEARNER_ACTIVITY_SPAN_SQL = """
SELECT learner_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days
FROM activity_logs WHERE learner_id IS NOT NULL GROUP BY 1
"""

TOP_ACTIVE_LEARNERS_SQL = """
WITH counts AS (SELECT learner_id, count(*) AS n_rows FROM activity_logs
                WHERE learner_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, rank() OVER (ORDER BY n_rows DESC) AS rk FROM counts)
SELECT learner_id, n_rows, CAST(rk AS INTEGER) AS rank,
       n_rows / (SELECT count(*) FROM activity_logs) AS share
FROM ranked WHERE rk <= 20
"""

LEARNER_SESSIONS_SQL = """
WITH events AS (SELECT DISTINCT event_id, learner_id, ts FROM activity_logs
                WHERE learner_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE
                          THEN 1 ELSE 0 END AS starts
           FROM events WINDOW w AS (PARTITION BY learner_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY learner_id ORDER BY ts
                                          ROWS UNBOUNDED PRECEDING) AS session_no FROM marked)
SELECT learner_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events
FROM numbered GROUP BY learner_id, session_no
"""

LOG_QUARANTINE_SQL = f"""
WITH numbered AS (
  SELECT event_id, learner_id, activity_id, value,
         row_number() OVER (PARTITION BY event_id) AS copy_no FROM activity_logs),
checked AS (
  SELECT event_id,
         CASE WHEN learner_id IS NULL THEN 'null_learner'
              WHEN learner_id NOT IN (SELECT _id FROM learners) THEN 'unknown_learner'
              WHEN activity_id IS NULL THEN 'null_activity'
              WHEN {sql_kind('value')} = 'invalid' THEN 'invalid_json'
              WHEN copy_no > 1 THEN 'duplicate_event' END AS reason
  FROM numbered)
SELECT event_id, reason FROM checked WHERE reason IS NOT NULL
"""
