"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import math

from cohortlens import api
from cohortlens.operators import activity, stats
from cohortlens.operators.cohort import clean_cohort
from cohortlens.sources.tables import Tables

from .conftest import duckdb_rows, folder


def test_approx_distinct_learners_within_five_percent(spark):
    path = folder("sf0.01")
    got = {(r[0], r[1]): r[2] for r in api.approx_distinct_learners_by_method(spark, path).collect()}
    _, exact = duckdb_rows(activity.EXACT_DISTINCT_LEARNERS_BY_METHOD_SQL, path)
    want = {(r[0], r[1]): r[2] for r in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n


def _exact_quantile(counts: list[int], q: float) -> int:
    ordered = sorted(counts)
    need = math.ceil(q * len(ordered) - 1e-12)
    return ordered[max(need, 1) - 1]


def test_approx_engagement_quantiles_within_tolerance(spark):
    path = folder("sf0.01")
    counts = {}
    t = Tables(spark, path)
    for method, n_rows in stats.engagement_counts(clean_cohort(t.learners), t.logs).select(
        "recommendation_method", "n_rows"
    ).collect():
        counts.setdefault(method, []).append(n_rows)
    rows = api.approx_engagement_quantiles(spark, path).collect()
    assert {r["recommendation_method"] for r in rows} == set(counts)
    for r in rows:
        values = sorted(counts[r["recommendation_method"]])
        assert r["n"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact = _exact_quantile(values, q)
            rank = sum(1 for v in values if v <= got)
            assert abs(got - exact) <= 0.1 * exact or abs(rank - q * len(values)) <= 0.01 * len(values) + 1


def test_bootstrap_intervals_bracket_the_estimate(spark):
    path = folder("sf0.01")
    rows = api.metric_bootstrap_intervals(spark, path).collect()
    report = {r["recommendation_method"]: r for r in api.group_report(spark, path).collect()}
    assert {(r["recommendation_method"]) for r in rows} == set(report)
    for r in rows:
        assert 0 < r["n_replicates"] <= 200
        assert r["lower"] <= r["upper"]
        estimate = report[r["recommendation_method"]][r["metric"]]
        assert math.isclose(r["estimate"], estimate, rel_tol=1e-9, abs_tol=1e-12)
        if report[r["recommendation_method"]]["group_size"] >= 30:
            assert r["n_replicates"] == 200
            assert r["lower"] <= estimate * 1.0000001 + 1e-9
            assert r["upper"] >= estimate * 0.9999999 - 1e-9
