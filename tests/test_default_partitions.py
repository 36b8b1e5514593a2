"""Jobs that count shuffle partitions also run in a session that leaves their number to Spark."""

from __future__ import annotations

import pytest

from cohortlens import api

from .conftest import folder, normalised

SETTING = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize("job", [
    api.clustered_group_report,
    api.log_quarantine,
    api.mastery_prediction,
    api.recommendation_funnel,
])
def test_same_rows_without_the_setting(spark, job):
    chosen, rows = spark.conf.get(SETTING), normalised(job(spark, folder("sf0.001")).collect())
    spark.conf.unset(SETTING)
    try:
        assert normalised(job(spark, folder("sf0.001")).collect()) == rows
    finally:
        spark.conf.set(SETTING, chosen)
