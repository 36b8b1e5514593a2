"""Streaming jobs reach the batch answer, and a stop and restart loses or repeats nothing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators.cohort import clean_cohort
from cohortlens.operators.logs import LOG_DEDUP_SQL
from cohortlens.plans.report import DEDUPLICATED_GROUP_REPORT_SQL
from cohortlens.sources.tables import Tables
from cohortlens.jobs.storage import read_current
from cohortlens.streaming import logs as streaming
from cohortlens.streaming.live_report import live_group_report

from .conftest import duckdb_rows, folder, normalised

PARTS = 3


def _write_arrival_files(spark, src: str, slots) -> None:
    """Append the logs of the given arrival slots, one file per slot, in arrival order."""
    logs = Tables(spark, folder("sf0.01")).logs
    ranked = logs.withColumn("slot", F.ntile(PARTS).over(Window.orderBy("received_at", "event_id")))
    for slot in slots:
        ranked.where(F.col("slot") == slot).drop("slot").coalesce(1).write.mode("append").parquet(src)


def test_log_stream_resumes_without_loss_or_repeats(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("source", "table", "ckpt"))
    _write_arrival_files(spark, src, [1, 2])
    streaming.stream_logs_to_table(streaming.log_stream(spark, src, max_files_per_trigger=1), table, ckpt)
    schema = Tables(spark, folder("sf0.01")).logs.schema
    first = streaming.stored_events(spark, table, schema).count()
    # More files arrive after the stop; the restarted query resumes where it left off.
    _write_arrival_files(spark, src, [3])
    streaming.stream_logs_to_table(streaming.log_stream(spark, src, max_files_per_trigger=1), table, ckpt)
    _, expected = duckdb_rows(LOG_DEDUP_SQL, folder("sf0.01"))
    assert 0 < first < len(expected)
    assert normalised(streaming.stored_events(spark, table, schema).collect()) == normalised(expected)


def test_events_out_of_order_lose_nothing(spark, tmp_path):
    # Made-up events; the last file to arrive holds the oldest ones, and some repeats.
    schema = "event_id bigint, received_at timestamp_ntz, value string"
    rows = [(i, datetime(2024, 1, 20 - i // 10), str(i)) for i in range(100)]
    source, table, ckpt = (str(tmp_path / n) for n in ("source", "table", "ckpt"))
    for part in (rows[:40], rows[30:60] + rows[50:60], rows[60:] + rows[:5]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        streaming.stream_logs_to_table(streaming.log_stream(spark, source), table, ckpt)
    stored = streaming.stored_events(spark, table, spark.read.parquet(source).schema)
    assert sorted(tuple(r) for r in stored.collect()) == rows


def test_replayed_batches_count_once_and_read_only_the_batch_before(spark, tmp_path):
    events, totals = str(tmp_path / "events"), str(tmp_path / "totals")
    for number in (0, 0, 1, 2, 2, 2, 3):  # as after stops between writing a batch and recording it
        batch = spark.createDataFrame([("a", 1), ("b", number), ("a", 1)], "key string, n bigint")
        streaming.store_batch(batch, number, events)
        now = streaming.add_to_totals(batch, number, totals, ["key"])
        if number > 1:
            # A broken file among the totals before the last ones fails whoever reads them.
            broken = tmp_path / "totals" / f"batch_id={number - 2}" / "version=9"
            broken.mkdir(exist_ok=True)
            (broken / "part.parquet").write_text("made up for this test")
    assert sorted(tuple(r) for r in now.collect()) == [("a", 8), ("b", 6)]
    assert streaming.stored_events(spark, events, batch.schema).count() == 12


def test_single_files_and_folders_are_streamed_alike(spark, tmp_path):
    base, name = folder("sf0.001"), "activity_logs.parquet"
    spark.read.parquet(f"{base}/{name}").repartition(3).write.parquet(str(tmp_path / name))
    for i, source in enumerate((f"{base}/{name}", str(tmp_path / name))):
        table, ckpt = str(tmp_path / f"table{i}"), str(tmp_path / f"ckpt{i}")
        streaming.stream_logs_to_table(streaming.log_stream(spark, source), table, ckpt)
        stored = streaming.stored_events(spark, table, spark.read.parquet(source).schema)
        assert stored.count() == spark.read.parquet(source).select("event_id").distinct().count()


def test_streaming_report_equals_deduplicated_batch_report(spark, tmp_path):
    t = Tables(spark, folder("sf0.01"))
    src, report, state, ckpt = (str(tmp_path / n) for n in ("source", "report", "state", "ckpt"))

    def run():
        live_group_report(spark, src, None, t.learners, t.outcomes, report, state, ckpt, max_files_per_trigger=1)

    _write_arrival_files(spark, src, [1, 2])
    run()
    # More files arrive after the stop; the restarted query resumes.
    _write_arrival_files(spark, src, [3])
    run()
    _, expected = duckdb_rows(DEDUPLICATED_GROUP_REPORT_SQL, folder("sf0.01"))
    assert normalised(read_current(spark, report).collect()) == normalised(expected)


def test_streaming_daily_activity_matches_reference_sql(spark, tmp_path):
    t = Tables(spark, folder("sf0.01"))
    src, out, state, ckpt = (str(tmp_path / n) for n in ("source", "daily", "state", "ckpt"))
    _write_arrival_files(spark, src, range(1, PARTS + 1))
    stream = streaming.log_stream(spark, src, max_files_per_trigger=1)
    streaming.stream_daily_activity(stream, clean_cohort(t.learners), out, state, ckpt)
    _, expected = duckdb_rows(streaming.DAILY_ACTIVITY_SQL, folder("sf0.01"))
    assert normalised(read_current(spark, out).collect()) == normalised(expected)
