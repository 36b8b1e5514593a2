"""The fused report reads the logs once, stays in the JVM, and ignores row order and partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import api
from cohortlens.operators.cohort import clean_cohort
from cohortlens.plans.report import group_report
from cohortlens.sources.tables import Tables

from .conftest import folder, normalised


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_logs_once_without_python(spark):
    t = Tables(spark, folder("sf0.01"))
    report = group_report(clean_cohort(t.learners), t.logs, t.outcomes)
    plan = _plan_text(report)
    assert plan.count("activity_logs.parquet") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize(
    ("query", "reads"),
    [
        (api.next_outcomes, 1),
        (api.mastery_trajectory, 1),
        (api.weekly_retention_curve, 1),
        (api.weekly_retention_by_signup_week, 2),  # the second one reads only the latest arrival time
    ],
)
def test_learner_reports_read_the_logs_once(spark, query, reads):
    assert _plan_text(query(spark, folder("sf0.001"))).count("activity_logs.parquet") == reads


def test_report_ignores_row_order_and_partitioning(spark):
    t = Tables(spark, folder("sf0.01"))
    cohort = clean_cohort(t.learners)
    baseline = normalised(group_report(cohort, t.logs, t.outcomes).collect())
    shuffled_logs = t.logs.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    shuffled_learners = t.learners.repartition(3, "platform")
    again = group_report(clean_cohort(shuffled_learners), shuffled_logs, t.outcomes.coalesce(1))
    assert normalised(again.collect()) == baseline


def test_redelivered_events_are_dropped_after_the_shuffle_only(spark):
    plan = _plan_text(api.log_dedup(spark, folder("sf0.001")))
    above, below = plan.split("Exchange hashpartitioning(event_id", 1)
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
