"""Models: similarity equals the brute-force count, recommendations equal a brute-force
rescoring of the fitted factors, and the mastery model beats chance on held-out learners."""

from __future__ import annotations

from collections import Counter

import numpy as np

from cohortlens.operators import recommend
from cohortlens.operators.cohort import clean_cohort
from cohortlens.operators.prediction import mastery_prediction
from cohortlens.sources.tables import Tables

from .conftest import assert_same_rows, folder


def test_activity_similarity_matches_brute_force(spark):
    path = folder("sf0.01")
    logs = Tables(spark, path).logs
    # Small blocks and tiles, so that several of them are summed per pair.
    for limits in ({"block_rows": 2_000}, {"block_rows": 2_000, "tile_activities": 20}):
        assert_same_rows(recommend.activity_similarity(logs, **limits), recommend.ACTIVITY_SIMILARITY_SQL, path)


def test_recommendations_are_the_best_unattempted_activities(spark):
    t = Tables(spark, folder("sf0.01"))
    cohort = clean_cohort(t.learners)
    cf = recommend.fit_cf_model(t.logs, max_iter=5)
    recs = recommend.cf_recommendations(cohort, t.logs, k=10, cf=cf).collect()
    name_of = {r["item"]: r["activity_id"] for r in cf.items.collect()}
    items = {name_of[r["id"]]: np.array(r["features"]) for r in cf.model.itemFactors.collect()}
    users = {r["learner_id"]: r["user"] for r in cf.users.collect()}
    factors = {r["id"]: np.array(r["features"]) for r in cf.model.userFactors.collect()}
    done = {}
    for r in cf.ratings.select("learner_id", "activity_id").collect():
        done.setdefault(r[0], set()).add(r[1])
    popular = Counter(name for names in done.values() for name in names)
    favourites = sorted(popular, key=lambda name: (-popular[name], name))[:10]
    by_learner = {}
    for r in sorted(recs, key=lambda r: r["rank"]):
        by_learner.setdefault(r["learner_id"], []).append(r)
    left = {r["_id"]: len(items.keys() - done.get(r["_id"], set())) for r in cohort.collect()}
    assert {k: len(v) for k, v in by_learner.items()} == {k: min(10, n) for k, n in left.items() if n}
    for learner, rows in by_learner.items():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        if learner not in done:
            assert [r["activity_id"] for r in rows] == favourites
            continue
        assert not done[learner] & {r["activity_id"] for r in rows}
        best = sorted((v @ factors[users[learner]] for name, v in items.items() if name not in done[learner]), reverse=True)
        assert np.allclose([r["predicted_score"] for r in rows], best[:10], atol=1e-5)


def test_mastery_model_beats_chance_on_held_out_learners(spark):
    t = Tables(spark, folder("sf0.01"))
    result = mastery_prediction(clean_cohort(t.learners), t.logs, t.outcomes)
    scored = result.scored
    assert scored.count() == clean_cohort(t.learners).count()
    assert scored.where("probability < 0 or probability > 1").count() == 0
    assert result.test_auc is not None and result.test_auc > 0.6
