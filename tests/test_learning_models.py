"""Knowledge tracing and learning paths against plain counts over small, made-up histories."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import permutations, product

import numpy as np
import pytest

from cohortlens.operators.paths import frequent_learning_paths
from cohortlens.operators.tracing import START, knowledge_tracing

LOGS = "event_id bigint, learner_id string, activity_id string, value string, received_at timestamp_ntz"
OUTCOMES = "outcome_id string, outcome_id_alt string, outcome string, parent string, promotes string, assesses string"


@pytest.fixture
def curriculum(spark):
    return spark.createDataFrame([("o1", None, "", "-", "l1,l2", "q1,q2"), ("o2", None, "", "-", None, "q3,q4")], OUTCOMES)


def log_rows(spark, rows):
    start = datetime(2024, 1, 1)
    made = [(i, learner, activity, value, start + timedelta(minutes=at)) for i, (learner, activity, value, at) in enumerate(rows)]
    return spark.createDataFrame(made + made[:5], LOGS).repartition(3)  # the first events are delivered twice


def expected_chances(histories, steps):
    """Expectation-maximisation over every hidden history of every learner."""
    known, learn, guess, slip = START
    for _ in range(steps):
        sums = np.zeros(8)
        for right in histories:
            total, part = 0.0, np.zeros(8)
            for states in product((0, 1), repeat=len(right)):
                if any(a > b for a, b in zip(states, states[1:])):
                    continue  # nobody forgets
                p = known if states[0] else 1 - known
                for a, b in zip(states, states[1:]):
                    p *= 1 if a else (learn if b else 1 - learn)
                for s, r in zip(states, right):
                    p *= (1 - slip if r else slip) if s else (guess if r else 1 - guess)
                moves = [b for a, b in zip(states, states[1:]) if not a]
                part += p * np.array([
                    states[0], 1, sum(moves), len(moves), sum(r for s, r in zip(states, right) if not s), states.count(0),
                    sum(not r for s, r in zip(states, right) if s), states.count(1),
                ])
                total += p
            sums += part / total
        known, learn, guess, slip = ((sums[2 * i] + 1) / (sums[2 * i + 1] + 2) for i in range(4))
    return known, learn, guess, slip


def test_knowledge_tracing_equals_all_hidden_histories(spark, curriculum):
    rng = np.random.default_rng(1)
    histories = [list(map(int, rng.random(rng.integers(1, 7)) < 0.5)) for _ in range(40)]
    rows = [(f"l{i}", rng.choice(["q1", "q2"]), str(r), at) for i, own in enumerate(histories) for at, r in enumerate(own)]
    rows += [("l0", "q1", '"skipped"', 0), (None, "q1", "1", 0), ("x", "q9", "1", 0)]
    fit = knowledge_tracing(log_rows(spark, [(a, str(b), c, d) for a, b, c, d in rows]), curriculum, steps=5)
    (row,) = fit.outcomes.collect()
    assert tuple(row)[:3] == ("o1", 40, sum(map(len, histories)))
    assert tuple(row)[3:] == pytest.approx(expected_chances(histories, 5), rel=1e-9)
    knows = {r["learner_id"]: r["knows"] for r in fit.learners.collect()}
    assert len(knows) == 40 and all(0 <= k <= 1 for k in knows.values())


def test_knowledge_tracing_recovers_known_chances(spark, curriculum):
    rng, rows = np.random.default_rng(2), []
    for i in range(3000):
        knows = rng.random() < 0.25
        for at in range(8):
            rows.append((f"l{i}", "q3", str(int(rng.random() < (0.95 if knows else 0.15))), at))
            knows = knows or rng.random() < 0.2
    (row,) = knowledge_tracing(log_rows(spark, rows), curriculum).outcomes.collect()
    assert tuple(row)[3:] == pytest.approx((0.25, 0.2, 0.15, 0.05), abs=0.03)
    assert knowledge_tracing(log_rows(spark, rows).limit(0), curriculum).outcomes.count() == 0


def test_paths_equal_a_count_over_all_paths(spark, curriculum):
    rng, rows = np.random.default_rng(3), []
    activities = ["l1", "l2", "q1", "q2", "q3"]
    for i in range(60):
        for activity in rng.permutation(activities)[: rng.integers(1, 6)] if i % 2 else activities[: i % 6]:
            rows.append((f"l{i}", str(activity), None, int(rng.integers(0, 6)) if i % 2 else activities.index(activity)))
    rows += [("l1", "launch", None, 0), (None, "q1", None, 0)]
    first = {}
    for learner, activity, _, at in rows:
        if learner and activity in activities:
            own = first.setdefault(learner, {})
            own[activity] = min(at, own.get(activity, at))
    follows = lambda own, path: all(a in own for a in path) and all(own[a] < own[b] for a, b in zip(path, path[1:]))
    counts = {p: sum(follows(own, p) for own in first.values()) for k in range(2, 6) for p in permutations(activities, k)}
    longer = lambda p: (q for q in counts if len(q) == len(p) + 1 and any(q[:i] + q[i + 1 :] == p for i in range(len(q))))
    expected = {p: n for p, n in counts.items() if n >= 3 and n / len(first) >= 0.1 and all(counts[q] != n for q in longer(p))}
    found = frequent_learning_paths(log_rows(spark, rows), curriculum, min_share=0.1).collect()
    assert {tuple(r["path"]): r["n_learners"] for r in found} == expected and len(found) == len(expected) > 5
    assert all(r["share"] == r["n_learners"] / len(first) for r in found)
    assert frequent_learning_paths(log_rows(spark, rows).limit(0), curriculum).count() == 0
