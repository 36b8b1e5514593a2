"""Write jobs: snapshots replace rather than append, validate first, and read back equal."""

from __future__ import annotations

import pytest

from cohortlens import api
from cohortlens.jobs import ingest, snapshots
from cohortlens.jobs.storage import current_version, read_current
from cohortlens.operators import logs as log_ops
from cohortlens.operators.cohort import clean_cohort
from cohortlens.sources.tables import Tables

from .conftest import duckdb_rows, folder, normalised


def test_snapshots_replace_and_read_back(spark, tmp_path):
    t = Tables(spark, folder("sf0.01"))
    cohort_path, report_path = str(tmp_path / "cohort"), str(tmp_path / "report")
    first = snapshots.refresh_snapshots(t.learners, t.logs, t.outcomes, cohort_path, report_path)
    rows_once = [tuple(r) for r in first.report.collect()]
    second = snapshots.refresh_snapshots(t.learners, t.logs, t.outcomes, cohort_path, report_path)
    assert [tuple(r) for r in second.report.collect()] == rows_once
    methods = [r[0] for r in rows_once]
    assert methods == sorted(methods)
    assert normalised(read_current(spark, cohort_path).collect()) == normalised(
        clean_cohort(t.learners).collect()
    )
    assert rows_once == [tuple(r) for r in api.group_report(spark, folder("sf0.01")).collect()]


def test_refresh_without_method_column_keeps_old_snapshots(spark, tmp_path):
    t = Tables(spark, folder("sf0.01"))
    cohort_path, report_path = str(tmp_path / "cohort"), str(tmp_path / "report")
    snapshots.refresh_snapshots(t.learners, t.logs, t.outcomes, cohort_path, report_path)
    before = normalised(read_current(spark, report_path).collect())
    with pytest.raises(KeyError):
        snapshots.refresh_snapshots(
            t.learners.drop("recommendation_method"), t.logs, t.outcomes, cohort_path, report_path
        )
    assert normalised(read_current(spark, report_path).collect()) == before


def test_empty_cohort_keeps_columns(spark, tmp_path):
    t = Tables(spark, folder("sf0.01"))
    path = str(tmp_path / "cohort")
    written = snapshots.write_cohort_snapshot(clean_cohort(t.learners.limit(0)), path)
    assert written.count() == 0
    assert written.columns == clean_cohort(t.learners).columns


def test_report_json_keeps_zero_metrics(spark, tmp_path):
    report = api.group_report(spark, folder("sf0.01"))
    published = snapshots.publish_report_json(report, str(tmp_path / "json"))
    assert normalised(published.collect()) == normalised(report.collect())
    # A made-up report row whose metrics are all zero must keep every field.
    idle = spark.createDataFrame([("idle", 4, 0.0, 0.0, 0.0, 0.0)], snapshots.REPORT_SCHEMA)
    snapshots.publish_report_json(idle, str(tmp_path / "idle"))
    text = spark.read.text(current_version(spark, str(tmp_path / "idle"))).first()[0]
    for field in ("retention", "engagement", "CTR", "mastery_rate"):
        assert f'"{field}":0.0' in text


def test_log_quarantine_matches_reference_sql(spark):
    path = folder("sf0.01")
    t = Tables(spark, path)
    quarantined, passing = log_ops.log_quarantine(t.logs, t.learners)
    _, expected = duckdb_rows(log_ops.LOG_QUARANTINE_SQL, path)
    assert normalised(quarantined.collect()) == normalised(expected)
    assert passing.count() + quarantined.count() == t.logs.count()


def test_learner_import_quarantines_conflicts(spark, tmp_path):
    learners = Tables(spark, folder("sf0.01")).learners
    result = ingest.ingest_learners(learners, str(tmp_path / "t"), str(tmp_path / "q"))
    quarantined = read_current(spark, str(tmp_path / "q"))
    written_ids = {r[0] for r in result.table.select("_id").collect()}
    assert written_ids.isdisjoint({r[0] for r in quarantined.select("_id").collect()})
    assert result.rows_written == result.table.count() == result.table.distinct().count()
    assert result.table.count() + quarantined.distinct().count() == learners.distinct().count()


def test_failed_import_leaves_table(spark, tmp_path):
    learners = Tables(spark, folder("sf0.01")).learners
    table = str(tmp_path / "t")
    ingest.ingest_learners(learners, table, str(tmp_path / "q"))
    before = read_current(spark, table).count()
    bad = tmp_path / "bad.json"
    bad.write_text('{"_id": "a", "recommendation_method": "cf"}\n{"_id": \n', encoding="utf-8")
    broken = ingest.read_json_export(spark, str(bad), ingest.LEARNERS_SCHEMA, ["selected", "launch_count"])
    with pytest.raises(Exception):
        ingest.ingest_learners(broken, table, str(tmp_path / "q"))
    assert read_current(spark, table).count() == before


def test_first_matching_file_and_none(spark, tmp_path):
    for name in ("logs_b", "logs_a"):
        (tmp_path / f"{name}.json").write_text('{"event_id": 1}\n', encoding="utf-8")
    assert ingest.first_matching_file(spark, str(tmp_path / "logs_*.json")).endswith("logs_a.json")
    with pytest.raises(FileNotFoundError):
        ingest.first_matching_file(spark, str(tmp_path / "nothing_*.json"))


def test_replacing_keeps_earlier_versions_and_reads_the_latest(spark, tmp_path):
    from cohortlens.jobs.storage import replace_table

    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1,), (2,)], "n int")
    assert replace_table(first, path) == 2
    assert replace_table(first.limit(0), path) == 0
    assert read_current(spark, path).count() == 0
    assert replace_table(first.limit(1), path) == 1
    assert [r[0] for r in read_current(spark, path).collect()] == [1]
    assert spark.read.parquet(f"{path}/commits").count() == 3
