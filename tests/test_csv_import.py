"""The curriculum reader accepts each key-column spelling and keeps field text as written."""

from __future__ import annotations

import pytest

from cohortlens.jobs import ingest
from cohortlens.operators.curriculum import outcome_activities


@pytest.mark.parametrize(
    "header, column", [("Outcome ID", "outcome_id"), ("Outcome_ID", "outcome_id_alt"), ("OutcomeID", "outcome_id_alt")]
)
def test_key_spellings_and_awkward_fields(spark, tmp_path, header, column):
    # A made-up curriculum: doubled quotes, a line break inside quotes, a trailing
    # space, non-ASCII text, a short row, and CRLF line ends after a byte-order mark.
    text = (
        "\ufeff" + f"{header},Outcome,Parent,Promotes,Assesses\r\n"
        'o1,"Says ""hello""",-,lesson_a ,"q1,\tq2 , "\r\n'
        'o2,"Two\nlines",o1,,q3\r\n'
        "o3,Ünïcode\r\n"
    )
    path = tmp_path / "outcomes.csv"
    path.write_text(text, encoding="utf-8")
    outcomes = ingest.read_outcomes_csv(spark, str(path))
    assert outcomes.columns == ingest.OUTCOME_COLUMNS
    rows = {r[column]: r for r in outcomes.collect()}
    assert set(rows) == {"o1", "o2", "o3"}
    assert rows["o1"]["outcome"] == 'Says "hello"'
    assert rows["o1"]["promotes"] == "lesson_a "
    assert rows["o2"]["outcome"] == "Two\nlines"
    assert rows["o3"]["outcome"] == "Ünïcode"
    assert rows["o3"]["assesses"] is None
    pairs = sorted(tuple(r) for r in outcome_activities(outcomes).collect())
    assert pairs == [("o1", "q1"), ("o1", "q2"), ("o2", "q3")]
