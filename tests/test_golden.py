"""A small hand-worked example, loaded from raw export files, through to the report.

The learners, logs and curriculum below are made up for the test.  They
separate the four denominators of the report: learners with launches
(retention), with any log row (engagement), with a valid score (mastery) and
the whole group (click-through).
"""

from __future__ import annotations

import json

import pytest

from cohortlens.jobs import ingest
from cohortlens.operators.cohort import clean_cohort
from cohortlens.plans.report import group_report

LEARNERS = [
    {"_id": "u1", "recommendation_method": "cf", "selected": 0, "launch_count": 3},
    {"_id": "u2", "recommendation_method": "cf", "selected": "0", "launch_count": "7"},
    {"_id": "u3", "recommendation_method": "cf"},
    {"_id": "u4", "recommendation_method": "cf", "selected": 1, "launch_count": 9},
    {"_id": "u5", "recommendation_method": "kb", "selected": "abc", "launch_count": "x"},
    {"_id": 6, "recommendation_method": "kb", "selected": 0.7, "launch_count": 2.9},
    {"_id": "u7", "recommendation_method": "fixed", "selected": False, "launch_count": 0},
    {"_id": "u8", "recommendation_method": None, "selected": 0, "launch_count": 1},
    {"_id": "u9", "recommendation_method": "kb", "selected": True, "launch_count": 4},
]

LOGS_TEXT = """[{"learner_id": "u1", "activity_id": "launch"},
 {"learner_id": "u1", "activity_id": "launch"},
 {"learner_id": "u1", "activity_id": "recommended_item_selected", "value": "q1"},
 {"learner_id": "u1", "activity_id": "recommended_item_selected", "value": "q1"},
 {"learner_id": "u1", "activity_id": "recommended_item_selected", "value": "q2"},
 {"learner_id": "u1", "activity_id": "recommended_item_selected", "value": "q3"},
 {"learner_id": "u1", "activity_id": "q1", "value": "0"},
 {"learner_id": "u1", "activity_id": "q1", "value": 1},
 {"learner_id": "u1", "activity_id": "q2", "value": "0.5"},
 {"learner_id": "u2", "activity_id": "q4", "value": 0},
 {"learner_id": "u2", "activity_id": "q3", "value": "-1"},
 {"learner_id": "u2", "activity_id": "q1", "value": true},
 {"learner_id": "u4", "activity_id": "launch"},
 {"learner_id": "u4", "activity_id": "q1", "value": 1},
 {"learner_id": "u5", "activity_id": "launch"},
 {"learner_id": "u5", "activity_id": "q4", "value": "1e3"},
 {"learner_id": "u5", "activity_id": null, "value": 1},
 {"learner_id": "6",  "activity_id": "launch"},
 {"learner_id": 6,    "activity_id": "launch"},
 {"learner_id": 6,    "activity_id": "recommended_item_selected"},
 {"learner_id": 6,    "activity_id": "q3", "value": ".5"},
 {"learner_id": 6,    "activity_id": "q4", "value": 1e3},
 {"learner_id": "u8", "activity_id": "launch"},
 {"learner_id": "u9", "activity_id": "launch"},
 {"learner_id": "zz", "activity_id": "launch"}]"""

OUTCOMES_CSV = (
    "Outcome ID,Outcome,Parent,Promotes,Assesses\r\n"
    'o1,First,-,lesson_a,"q1, q2"\r\n'
    'o2,"Second, with a comma",o1,"lesson_a, lesson_b","q2, q3, "\r\n'
    "o3,Third,o1,lesson_c ,q4\r\n"
    "o4,Never assessed,missing,lesson_d,\r\n"
)

EXPECTED = [
    ("cf", 3, 2.0, 6.0, 4 / 3, 1.0),
    ("fixed", 1, 0.0, 0.0, 0.0, 0.0),
    ("kb", 2, 1.5, 4.0, 0.5, 2.0),
]


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "learners.json").write_text(json.dumps(LEARNERS), encoding="utf-8")
    (tmp_path / "logs.json").write_text("\ufeff" + LOGS_TEXT, encoding="utf-8")
    (tmp_path / "outcomes.csv").write_text("\ufeff" + OUTCOMES_CSV, encoding="utf-8")
    return tmp_path


def _load(spark, exports):
    learners = ingest.read_json_export(
        spark, str(exports / "learners.json"), ingest.LEARNERS_SCHEMA,
        ingest.LOOSE_FIELDS["learners"], raw_values=True, multi_line=True,
    )
    logs = ingest.read_json_export(
        spark, str(exports / "logs.json"), ingest.LOGS_SCHEMA,
        ingest.LOOSE_FIELDS["activity_logs"], raw_values=True, multi_line=True,
    )
    outcomes = ingest.read_outcomes_csv(spark, str(exports / "outcomes.csv"))
    return learners, logs, outcomes


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _assert_report(got, expected):
    assert [r[:2] for r in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert g[2:] == pytest.approx(e[2:], rel=1e-12)


def test_golden_report(spark, exports):
    learners, logs, outcomes = _load(spark, exports)
    cohort = clean_cohort(learners)
    assert sorted((r["_id"], r["launch_count"]) for r in cohort.collect()) == sorted(
        [("u1", 3), ("u2", 7), ("u3", 0), ("u5", 0), ("6", 2), ("u7", 0), ("u8", 1)]
    )
    _assert_report(_rows(group_report(cohort, logs, outcomes)), EXPECTED)


def test_without_value_field_mastery_is_zero(spark, exports):
    learners, logs, outcomes = _load(spark, exports)
    report = _rows(group_report(clean_cohort(learners), logs.drop("value"), outcomes))
    _assert_report(report, [e[:5] + (0.0,) for e in EXPECTED])


def test_without_log_rows_only_sizes_remain(spark, exports):
    learners, logs, outcomes = _load(spark, exports)
    report = _rows(group_report(clean_cohort(learners), logs.limit(0), outcomes))
    _assert_report(report, [e[:2] + (0.0, 0.0, 0.0, 0.0) for e in EXPECTED])


def test_doubling_logs_doubles_counts_but_not_mastery(spark, exports):
    learners, logs, outcomes = _load(spark, exports)
    cohort = clean_cohort(learners)
    doubled = _rows(group_report(cohort, logs.unionAll(logs), outcomes))
    expected = [(m, n, 2 * r, 2 * e, 2 * c, ms) for m, n, r, e, c, ms in EXPECTED]
    _assert_report(doubled, expected)


def test_missing_method_column_fails(spark, exports):
    learners, _, _ = _load(spark, exports)
    with pytest.raises(KeyError):
        clean_cohort(learners.drop("recommendation_method"))


def test_csv_reader_keeps_text(spark, exports):
    outcomes = ingest.read_outcomes_csv(spark, str(exports / "outcomes.csv"))
    rows = {r["outcome_id"]: r for r in outcomes.collect()}
    assert rows["o2"]["outcome"] == "Second, with a comma"
    assert rows["o2"]["assesses"] == "q2, q3, "
    assert rows["o3"]["promotes"] == "lesson_c "
    assert rows["o4"]["assesses"] is None
    assert outcomes.columns == ingest.OUTCOME_COLUMNS
