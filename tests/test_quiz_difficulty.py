"""Fitted difficulties are at the minimum, and recover those that made-up results come from."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlens.operators.difficulty import quiz_difficulty


@pytest.fixture
def made_up_results(spark):
    """Results of 600 invented learners on 12 quizzes; two learners pass everything or nothing."""
    rng = np.random.default_rng(3)
    ability, difficulty = rng.normal(0, 1, 600), np.linspace(-1.5, 1.5, 12)
    rows = []
    for i, a in enumerate(ability):
        # Able learners choose hard quizzes, which makes those look easy.
        for j in np.flatnonzero(rng.random(12) < 1 / (1 + np.exp(-a * difficulty * 2))):
            passed = i == 0 or (i != 1 and rng.random() < 1 / (1 + np.exp(difficulty[j] - a)))
            rows += [(len(rows), f"l{i}", f"q{j:02}", "1" if passed else "0"), (len(rows), f"l{i}", f"q{j:02}", "0")]
    rows += [(-1, "l5", "launch", "1"), (-2, None, "q00", "1"), (-3, "l5", "q00", '"none"')]
    return difficulty, spark.createDataFrame(rows, "event_id bigint, learner_id string, activity_id string, value string")


def test_recovers_known_difficulties(made_up_results):
    difficulty, logs = made_up_results
    fit = quiz_difficulty(logs)
    quizzes = {r["activity_id"]: r for r in fit.quizzes.collect()}
    abilities = {r["learner_id"]: r["ability"] for r in fit.abilities.collect()}
    found = np.array([quizzes[f"q{j:02}"]["difficulty"] for j in range(12)])
    assert len(quizzes) == 12 and np.corrcoef(found, difficulty)[0, 1] > 0.98
    assert np.abs(found - difficulty).max() < 0.8  # the pull towards 0 makes extreme quizzes milder
    assert np.isfinite(list(abilities.values())).all() and abilities["l0"] > 0 > abilities["l1"]

    # No value can be moved to a smaller loss: every slope is 0.
    passed = {}
    for r in logs.where("learner_id IS NOT NULL AND activity_id != 'launch'").collect():
        if r["value"] in "01":
            key = (r["learner_id"], r["activity_id"])
            passed[key] = max(passed.get(key, 0), int(r["value"]))
    slopes = {**{i: a for i, a in abilities.items()}, **{q: r["difficulty"] for q, r in quizzes.items()}}
    for (learner, quiz), result in passed.items():
        miss = result - 1 / (1 + np.exp(quizzes[quiz]["difficulty"] - abilities[learner]))
        slopes[learner] -= miss
        slopes[quiz] += miss
    assert max(map(abs, slopes.values())) < 1e-6
    assert quizzes["q03"]["n_learners"] == sum(q == "q03" for _, q in passed)


def test_no_scores(made_up_results):
    fit = quiz_difficulty(made_up_results[1].limit(0))
    assert fit.quizzes.count() == fit.abilities.count() == 0
