"""Adjusted effects equal a fit on one machine; audience estimates stay within their error."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens import api
from cohortlens.operators.audience import EXACT_AUDIENCE_OVERLAP_SQL, audience_between, daily_audiences
from cohortlens.operators.cohort import clean_cohort, with_method
from cohortlens.operators.regression import METRIC_COUNTS, adjusted_method_effect
from cohortlens.operators.stats import learner_values
from cohortlens.sources.tables import Tables

from .conftest import duckdb_rows, folder


def one_machine_fit(cohort, t):
    """{(metric, method): (learners, difference, standard error)} with a design matrix of all learners."""
    traits = with_method(cohort).select(F.col("_id").alias("learner_id"), "platform", "locale", "profile")
    rows = learner_values(cohort, t.logs, t.outcomes).join(traits, "learner_id").collect()
    out = {}
    for metric, column in METRIC_COUNTS.items():
        used = [r for r in rows if metric == "CTR" or r[column] is not None]
        keys = [[("m", r["recommendation_method"]), ("p", r["platform"]), ("l", r["locale"]),
                 ("c", r["profile"] and r["profile"]["country"]), ("a", r["profile"] and r["profile"]["age_band"])] for r in used]
        places = {k: i + 1 for i, k in enumerate(sorted({k for own in keys for k in own}, key=repr))}
        x, y = np.zeros((len(used), len(places) + 1)), np.array([float(r[column] or 0) for r in used])
        x[:, 0] = 1
        for row, own in zip(x, keys):
            row[[places[k] for k in own]] = 1
        solution, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
        variance = ((y - x @ solution) ** 2).sum() / (len(y) - rank)
        inverse = np.linalg.pinv(x.T @ x, rcond=1e-10, hermitian=True)
        for (kind, method), place in places.items():
            if kind == "m" and method != "fixed":
                contrast = np.zeros(x.shape[1])
                contrast[[place, places["m", "fixed"]]] = 1, -1
                error = np.sqrt(variance * contrast @ inverse @ contrast)
                out[metric, method] = (int(x[:, place].sum()), contrast @ solution, error)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_effects_equal_one_machine_fit(spark, tables):
    t = Tables(spark, folder(tables))
    cohort = clean_cohort(t.learners)
    found = {(r["metric"], r["recommendation_method"]): tuple(r)[2:] for r in adjusted_method_effect(cohort, t.logs, t.outcomes).collect()}
    expected = one_machine_fit(cohort, t)
    assert found.keys() == expected.keys() and len(found) >= 12
    for key, (n, difference, error) in expected.items():
        assert found[key][0] == n
        assert found[key][1:] == pytest.approx((difference, error), rel=1e-6, abs=1e-7)


def test_effects_that_the_data_leave_open(spark):
    # Made-up learners: each method has a platform of its own, so neither's effect can be told from the other's.
    learners = [(m + str(i), m, p, "en", ("18", c)) for i, (m, p, c) in enumerate([("cf", "ios", "A"), ("fixed", "web", "A"), ("cf", "ios", "B"), ("fixed", "web", "B")])]
    cohort = spark.createDataFrame(learners, "_id string, recommendation_method string, platform string, locale string, profile struct<age_band: string, country: string>")
    t = Tables(spark, folder("sf0.001"))
    rows = adjusted_method_effect(cohort, t.logs.limit(0), t.outcomes).collect()
    assert [tuple(r) for r in rows] == [("CTR", "cf", 2, None, None)]


def test_audience_estimates(spark):
    _, exact = duckdb_rows(EXACT_AUDIENCE_OVERLAP_SQL, folder("sf0.01"))
    exact = {row[:3]: row[3:] for row in exact}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in api.audience_overlap(spark, folder("sf0.01")).collect()}
    assert found.keys() == exact.keys() and len(found) > 50
    for key, (either, both) in exact.items():
        assert abs(found[key][0] - either) <= 0.05 * either and abs(found[key][1] - both) <= 0.05 * either
    t = Tables(spark, folder("sf0.01"))
    days = daily_audiences(clean_cohort(t.learners), t.logs)
    everyone = {r[0]: r[1] for r in audience_between(days, "1900-01-01", "2999-01-01").collect()}
    active = {r["recommendation_method"]: r["n"] for r in api.engagement_confidence_intervals(spark, folder("sf0.01")).collect()}
    assert all(abs(everyone[m] - n) <= 0.05 * n for m, n in active.items())
