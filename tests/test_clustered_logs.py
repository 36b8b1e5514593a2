"""The report on logs clustered by learner is the same, without a shuffle of log rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cohortlens import api
from cohortlens.operators.cohort import clean_cohort
from cohortlens.sources.clustered import clustered_group_report, read_clustered_logs, store_clustered_logs
from cohortlens.sources.tables import Tables

from .conftest import folder, normalised


def test_same_report_without_a_shuffle_of_log_rows(spark, tmp_path):
    t = Tables(spark, folder("sf0.01"))
    store_clustered_logs(t.logs, str(tmp_path / "logs"), 6)
    stored = read_clustered_logs(spark, str(tmp_path / "logs"))
    assert stored.by_learner.count() + stored.apart.count() == t.logs.count()
    assert 0 < stored.apart.where(F.col("learner_id").isNotNull()).select("learner_id").distinct().count() < 10
    report = clustered_group_report(clean_cohort(t.learners), stored, t.outcomes)
    assert normalised(report.collect()) == normalised(api.group_report(spark, folder("sf0.01")).collect())

    rows = stored.by_learner.groupBy("learner_id", "activity_id").count().groupBy("learner_id").count()
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and re.search("Bucketed: true", plan)
    assert rows.count() > 0

    store_clustered_logs(t.logs.limit(10), str(tmp_path / "logs"), 2)
    again = read_clustered_logs(spark, str(tmp_path / "logs"))
    assert again.by_learner.count() + again.apart.count() == 10
    for table in spark.catalog.listTables():
        if table.name.startswith("clustered_logs_"):
            spark.sql(f"DROP TABLE {table.name}")  # another session does not know the tables
    assert read_clustered_logs(spark, str(tmp_path / "logs")).by_learner.count() == again.by_learner.count()
