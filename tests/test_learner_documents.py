"""Loading learner documents that follow no schema."""

from __future__ import annotations

import json

import pytest

from cohortlens.jobs.ingest import ingest_learner_documents, read_learner_export
from cohortlens.jobs.storage import read_current

# Made-up documents: a copy with other key order, a conflict, missing ids, and texts that are no object.
DOCUMENTS = [
    (1, '{"_id": "a", "recommendation_method": "cf", "selected": 0, "school": {"b": null, "a": [1]}}'),
    (2, '{"school": {"a": [1], "b": null}, "selected": 0, "recommendation_method": "cf", "_id": "a"}'),
    (3, '{"_id": "b", "recommendation_method": "kb"}'),
    (4, '{"_id": "b", "recommendation_method": "cf"}'),
    (5, '{"selected": null, "last.seen at": "x", "gone": null}'),
    (6, '{"selected": null, "last.seen at": "x", "gone": null}'),
    (7, '{"_id": 6, "recommendation_method": null, "launch_count": "3", "_ID": 1, "launch_count": 4}'),
    (8, '{"_id": "6", "launch_count": 4, "_ID": 1}'),
    (9, "[1]"),
    (10, '{"_id": "c"} rest'),
    (11, None),
]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_no bigint, document string")


def test_documents_load(spark, tmp_path):
    places = [str(tmp_path / name) for name in ("learners", "quarantine", "rejected")]
    for _ in range(2):
        result = ingest_learner_documents(documents(spark, DOCUMENTS), *places)
        rows = {r["doc_no"]: r for r in result.table.collect()}
        assert set(rows) == {1, 5, 6, 7} and result.rows_written == 4
        assert json.loads(rows[1]["other"]) == {"school": {"a": [1], "b": None}}
        assert (rows[1]["_id"], rows[1]["selected"], rows[1]["launch_count"]) == ("a", "0", None)
        assert rows[5]["source_id"] is None and rows[5]["_id"] != rows[6]["_id"]
        assert rows[5]["selected"] == "null"
        assert json.loads(rows[5]["other"]) == {"last.seen at": "x", "gone": None}
        assert (rows[7]["_id"], rows[7]["launch_count"], rows[7]["recommendation_method"]) == ("6", "4", None)
        assert json.loads(rows[7]["other"]) == {"_ID": 1}
        assert {r["doc_no"] for r in read_current(spark, places[1]).collect()} == {3, 4}
        assert {r["doc_no"] for r in read_current(spark, places[2]).collect()} == {9, 10, 11}


def test_documents_without_any_method_change_nothing(spark, tmp_path):
    places = [str(tmp_path / name) for name in ("learners", "quarantine", "rejected")]
    ingest_learner_documents(documents(spark, DOCUMENTS), *places)
    with pytest.raises(KeyError):
        ingest_learner_documents(documents(spark, [(1, '{"_id": "a"}')]), *places)
    assert read_current(spark, places[0]).count() == 4


def test_export_keeps_undeclared_fields(spark, tmp_path):
    path = tmp_path / "learners.json"
    path.write_text(
        '\ufeff{"_id": "a", "recommendation_method": "cf", "selected": 0, "school": {"last.seen at": 2}}\n'
        '{"_id": "b", "streak": 3}\n',
        encoding="utf-8",
    )
    rows = {r["_id"]: r for r in read_learner_export(spark, str(path), raw_values=True).collect()}
    assert rows["a"]["selected"] == "0" and rows["a"]["school"]["last.seen at"] == 2
    assert rows["b"]["streak"] == 3 and rows["b"]["recommendation_method"] is None


def test_export_without_methods_fails(spark, tmp_path):
    path = tmp_path / "learners.json"
    path.write_text('{"_id": "a", "selected": "0"}\n')
    with pytest.raises(KeyError):
        read_learner_export(spark, str(path))
