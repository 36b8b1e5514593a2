"""What the live report does in Python: one call updates many learners, and rows are merged before they travel."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from cohortlens.plans.report import TOTALS
from cohortlens.streaming.live_report import COUNTS, FIELDS, _counter, _updater


class Held:
    """Stands in for Spark's state of one part."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def learner(name, method, changed_at=None):
    fields = dict.fromkeys(FIELDS) | {"recommendation_method": method, "changed_at": changed_at, "in_cohort": "true"}
    return {"learner_id": name, **fields, **dict.fromkeys(COUNTS), "keys": None}


def counts(name, *numbers, keys=()):
    return {"learner_id": name, **dict.fromkeys(FIELDS), **dict(zip(COUNTS, numbers)), "keys": list(keys)}


def test_one_call_updates_all_learners_of_a_part():
    # Made-up learners; both are in one part, and one switches method later.
    state, update = Held(), _updater()

    def differences(*rows):
        found = pd.concat([pd.DataFrame(columns=["recommendation_method", *TOTALS]), *update((0,), iter([pd.DataFrame(rows)]), state)])
        return {method: tuple(sums) for method, *sums in found.itertuples(index=False)}

    first = differences(
        learner("a", "X"), counts("a", 3, 1, 0, 1, keys=['["k1","k2"]', '["k2"]']), learner("b", "X"), counts("b", 2, 0, 1, 0)
    )
    assert first == {"X": (2, 1, 1, 5, 2, 1, 2, 1)}
    assert differences(learner("a", "Y", "2024-01-02")) == {"X": (-1, -1, -1, -3, -1, 0, -2, -1), "Y": (1, 1, 1, 3, 1, 0, 2, 1)}
    assert differences(learner("b", "X")) == {}


def test_rows_of_a_batch_are_merged_by_learner():
    rows = [("a", 1, 1, 0, 0, None), ("b", 1, 0, 0, 1, '["k"]'), ("a", 1, 0, 0, 1, '["k"]'), ("a", 1, 0, 0, 1, '["k"]')]
    columns = ["learner_id", *COUNTS, "keys"]
    batch = pa.RecordBatch.from_pylist([dict(zip(columns, row)) for row in rows])
    merged = [tuple(row.values()) for out in _counter()(iter([batch])) for row in out.to_pylist()]
    assert sorted(merged) == [("a", 3, 1, 0, 2, ['["k"]']), ("b", 1, 0, 0, 1, ['["k"]'])]
