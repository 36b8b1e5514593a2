"""Anonymised exports, and the run from raw exports to the report."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from cohortlens import api
from cohortlens.jobs.anonymise import anonymise, pseudonym, write_anonymised_exports
from cohortlens.jobs.imports import export_to_report
from cohortlens.jobs.storage import read_current
from cohortlens.operators.cohort import clean_cohort
from cohortlens.operators.structure import read_structure_files
from cohortlens.plans.report import group_report
from cohortlens.sources.tables import Tables

from .conftest import folder, normalised


def test_pseudonyms_are_keyed_digests(spark):
    ids = ["a", "", "é", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pseudonym(F.col("id"), b"key"))
    for name, found in rows.collect():
        assert found == (None if name is None else hmac.new(b"key", name.encode(), hashlib.sha256).hexdigest())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_anonymised_exports_give_the_same_report(spark, tmp_path, tables):
    t = Tables(spark, folder(tables))
    events = write_anonymised_exports(t.learners, t.logs, str(tmp_path / "learners"), str(tmp_path / "logs"))
    learners, _ = anonymise(t.learners, t.logs, b"any")
    people = read_current(spark, str(tmp_path / "learners"), fmt="json", schema=learners.schema)
    assert events.count() == t.logs.count()
    assert people.join(t.learners, "_id", "left_semi").isEmpty()
    report = group_report(clean_cohort(people), events, t.outcomes)
    assert normalised(report.collect()) == normalised(api.group_report(spark, folder(tables)).collect())


def test_free_text_is_removed(spark):
    # Made-up rows: a score, a clicked item, and an answer that names a person.
    rows = [(1, "a", "quiz", " 0.5"), (2, "a", "recommended_item_selected", '"x"'), (3, None, "note", '"I am Ann"'), (4, "a", None, "1")]
    logs = spark.createDataFrame(rows, "event_id bigint, learner_id string, activity_id string, value string")
    learners = spark.createDataFrame([("a", "cf")], "_id string, recommendation_method string")
    found = {r["event_id"]: r for r in anonymise(learners, logs, b"key")[1].collect()}
    assert [found[i]["value"] for i in (1, 2, 3, 4)] == [" 0.5", '"x"', None, "1"]
    assert found[3]["learner_id"] is None


def test_exports_become_a_report(spark, tmp_path):
    # Made-up exports: two learners, one without an id, a conflict and a text that is no object.
    documents = [
        (1, '{"_id": "a", "recommendation_method": "cf", "selected": 0}'),
        (2, '{"recommendation_method": "cf", "selected": "0"}'),
        (3, '{"_id": "b", "recommendation_method": "cf"}'),
        (4, '{"_id": "b", "recommendation_method": "kb"}'),
        (5, "7"),
    ]
    documents = spark.createDataFrame(documents, "doc_no bigint, document string")
    logs = spark.createDataFrame(
        [(1, "a", "launch", None), (2, "a", "quiz", "1")],
        "event_id bigint, learner_id string, activity_id string, value string",
    )
    outcomes = spark.createDataFrame(
        [("o", None, "O", "-", None, "quiz")],
        "outcome_id string, outcome_id_alt string, outcome string, parent string, promotes string, assesses string",
    )
    (tmp_path / "module.json").write_text('[{"module_id": 1},\n {"module_id": 2}]')
    structure = read_structure_files(spark, str(tmp_path / "module.json"))
    location = lambda name: str(tmp_path / name)
    for _ in range(2):
        run = export_to_report(documents, logs, outcomes, structure, location)
        assert [tuple(r) for r in run.report.collect()] == [("cf", 2, 1.0, 2.0, 0.0, 1.0)]
        assert {r[0]: r[1] for r in run.rows_written.collect()} == {
            "learners": 2, "activity_logs": 2, "outcomes": 1, "app_structure": 2,
            "learners_conflicting": 2, "learners_unreadable": 1, "app_structure_rejected": 0,
        }
    with pytest.raises(KeyError):
        export_to_report(documents.where("doc_no = 5"), logs.limit(0), outcomes, structure, location)
    broken = logs.selectExpr("event_id", "learner_id", "activity_id", "raise_error('unreadable') AS value")
    with pytest.raises(Exception, match="unreadable"):
        export_to_report(documents.where("doc_no = 1"), broken, outcomes, structure, location)
    assert read_current(spark, location("learners")).count() == 2
    assert read_current(spark, location("activity_logs")).count() == 2
