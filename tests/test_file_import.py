"""From export files to tables and the report in one call, and what single readers make of odd files."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cohortlens.jobs.imports import import_files
from cohortlens.jobs.ingest import ingest_learners, read_learner_export
from cohortlens.jobs.storage import read_current
from cohortlens.operators.structure import read_structure_files, structure_documents

# Made-up exports: a learner without an id, one with a number as id, an unknown field and scores of several types.
LEARNERS = [
    {"_id": "a", "recommendation_method": "cf", "selected": 0, "school": {"name": "One, \"Two\"]"}},
    {"recommendation_method": "cf", "selected": "0"},
    {"_id": 7, "recommendation_method": "kb", "launch_count": 3},
    {"_id": "x", "recommendation_method": "kb", "selected": True},
]
LOGS = [
    {"event_id": 1, "learner_id": "a", "activity_id": "launch", "ts": "2024-01-01T10:00:00"},
    {"event_id": 2, "learner_id": "a", "activity_id": "quiz", "value": "1"},
    {"event_id": 3, "learner_id": "7", "activity_id": "quiz", "value": 0},
    {"event_id": 4, "learner_id": "7", "activity_id": "note", "value": {"text": "}] ,"}},
]


def test_four_files_become_tables_and_a_report(spark, tmp_path):
    (tmp_path / "learners.json").write_text(json.dumps(LEARNERS))
    (tmp_path / "logs_1.json").write_text("﻿" + json.dumps(LOGS), encoding="utf-8")
    (tmp_path / "logs_2.json").write_text("[]")
    (tmp_path / "outcomes.csv").write_text('Outcome ID,Outcome,Parent,Promotes,Assesses\no1,"One, two",-,,quiz\n')
    (tmp_path / "structure").mkdir()
    (tmp_path / "structure" / "module.json").write_text('[{"module_id": 1}, {"module_id": 2}]')
    location = lambda name: str(tmp_path / "tables" / name)
    files = [str(tmp_path / name) for name in ("learners.json", "logs_*.json", "outcomes.csv", "structure")]
    expected = [("cf", 2, 1.0, 2.0, 0.0, 1.0), ("kb", 1, 0.0, 2.0, 0.0, 0.0)]
    run = import_files(spark, *files, location)
    assert [tuple(r) for r in run.report.collect()] == expected
    counts = {r[0]: r[1] for r in run.rows_written.collect()}
    assert (counts["learners"], counts["activity_logs"], counts["outcomes"], counts["app_structure"]) == (4, 4, 1, 2)
    other = {r["_id"]: r["other"] for r in read_current(spark, location("learners")).collect()}
    assert json.loads(other["a"]) == {"school": {"name": 'One, "Two"]'}}

    for name, rows in (("learners.json", LEARNERS), ("logs_1.json", LOGS)):
        (tmp_path / name).write_text("\n".join(map(json.dumps, rows)))
    assert [tuple(r) for r in import_files(spark, *files, location).report.collect()] == expected


def test_arrays_and_lines_have_the_same_learners(spark, tmp_path):
    rows = [{**r, "_id": str(r.get("_id"))} for r in LEARNERS]
    (tmp_path / "array.json").write_text(json.dumps(rows))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, rows)))
    lines = read_learner_export(spark, str(tmp_path / "lines.json"), raw_values=True)
    array = read_learner_export(spark, str(tmp_path / "array.json"), raw_values=True, multi_line=True)
    assert array.columns == lines.columns and "school" in array.columns
    assert sorted(map(repr, array.collect())) == sorted(map(repr, lines.collect()))


def test_learners_without_an_id_are_kept(spark, tmp_path):
    rows = [("a", "cf"), ("a", "cf"), (None, "cf"), (None, "cf"), (None, None), ("b", "cf"), ("b", "kb")]
    learners = spark.createDataFrame(rows, "_id string, recommendation_method string")
    paths = str(tmp_path / "learners"), str(tmp_path / "quarantine")
    first = {r[0] for r in ingest_learners(learners, *paths).table.collect()}
    assert len(first) == 4 and len([i for i in first if i.startswith("generated-")]) == 3
    assert {r[0] for r in ingest_learners(learners.repartition(3), *paths).table.collect()} == first
    assert read_current(spark, paths[1]).count() == 2


def test_structure_files_keep_their_names(spark, tmp_path):
    names = {("007", 3_000_000_000), ("a:b +%41 é", 2)}
    documents = spark.createDataFrame([(*n, "{}") for n in names], "doc_id string, version bigint, document string")
    documents.write.partitionBy("doc_id", "version").text(str(tmp_path / "named"))
    found = read_structure_files(spark, str(tmp_path / "named"))
    assert {(r["doc_id"], r["version"]) for r in found.collect()} == names
    assert structure_documents(found)[0].count() == 2
    (tmp_path / "plain.json").write_text("[1]")
    plain = read_structure_files(spark, str(tmp_path / "plain.json")).select("doc_id", F.col("version")).first()
    assert tuple(plain) == ("plain.json", 1)
