"""Chunked two-level plans give the same answer whatever the chunk size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.activity import click_to_attempt_conversion
from cohortlens.operators.logs import LEARNER_SESSIONS_SQL, learner_sessions
from cohortlens.sources.tables import Tables

from .conftest import assert_same_rows, folder, normalised


@pytest.mark.parametrize("chunk_hours", [1, 7])
def test_small_chunks_give_the_same_sessions(spark, chunk_hours):
    path = folder("sf0.01")
    sessions = learner_sessions(Tables(spark, path).logs, chunk_hours=chunk_hours)
    assert_same_rows(sessions, LEARNER_SESSIONS_SQL, path)


def test_gap_of_exactly_thirty_minutes_stays_in_session(spark):
    # Made-up events: gaps of 30 minutes, then 30 minutes and 1 microsecond.
    rows = [
        (1, "a", "2026-01-01 00:00:00"),
        (2, "a", "2026-01-01 00:30:00"),
        (3, "a", "2026-01-01 01:00:00.000001"),
        (3, "a", "2026-01-01 01:00:00.000001"),
        (4, "b", None),
    ]
    logs = spark.createDataFrame(rows, "event_id long, learner_id string, ts string").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")
    )
    got = sorted(tuple(r) for r in learner_sessions(logs, chunk_hours=1).collect())
    assert [(r[0], r[3]) for r in got] == [("a", 2), ("a", 1)]


def test_clicks_convert_up_to_exactly_a_day_later(spark):
    # Made-up events: each learner clicks item "x" once at 10:30, and opens it (or not) at one other time.
    opened = {
        "a": "2026-01-01 10:30:00",
        "b": "2026-01-02 10:30:00",
        "c": "2026-01-02 10:30:00.000001",
        "d": "2026-01-01 10:29:59",
        "e": "2026-01-01 23:00:00",
        "f": None,
    }
    clicks = [(i, name, "recommended_item_selected", '"x"', "2026-01-01 10:30:00") for i, name in enumerate(opened)]
    attempts = [(10 + i, name, "x", None, ts) for i, (name, ts) in enumerate(opened.items())]
    logs = spark.createDataFrame(
        [*clicks, *clicks, *attempts], "event_id long, learner_id string, activity_id string, value string, ts string"
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    # The method tells the learners apart.
    cohort = spark.createDataFrame([(name, name) for name in opened], "_id string, recommendation_method string")
    found = {r[0]: (r["n_clicks"], r["n_converted"]) for r in click_to_attempt_conversion(cohort, logs).collect()}
    assert found == {"a": (1, 1), "b": (1, 1), "c": (1, 0), "d": (1, 0), "e": (1, 1), "f": (1, 0)}


@pytest.mark.parametrize("chunk_hours", [1, 24 * 7, 24 * 3650])
def test_neighbour_value_equals_plain_window(spark, chunk_hours):
    from pyspark.sql import Window

    from cohortlens.operators.ordering import neighbour_value

    logs = Tables(spark, folder("odd")).logs.where(F.col("ts").isNotNull()).select(
        "learner_id", "ts", "event_id", "activity_id"
    )
    ordered = Window.partitionBy("learner_id").orderBy("ts", "event_id")
    value = F.struct(F.col("activity_id").alias("a"))
    for following, plain in ((True, F.lead(value)), (False, F.lag(value))):
        ours = neighbour_value(
            logs, ["learner_id"], "ts", ["event_id"], value, "n", following=following, chunk_hours=chunk_hours
        )
        want = logs.withColumn("n", plain.over(ordered)["a"])
        got = ours.withColumn("n", F.col("n")["a"])
        assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())
