"""Stored logs clustered by learner, so that work per learner needs no shuffle of log rows.

The rows are written in buckets by a hash of ``learner_id``.  Spark knows the
layout and aggregates or joins by learner where the rows lie.  A learner with a
large share of all rows would fill one bucket; such busy learners are found when
the logs are stored, and their rows lie apart in ordinary files, which any number
of tasks can read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.jobs.storage import new_version, read_current, replace_table
from cohortlens.operators.cohort import METHOD, with_method
from cohortlens.operators.joins import hot_keys
from cohortlens.plans.report import REPORT_COLUMNS, learner_activity, learner_summary, summarise


@dataclass
class ClusteredLogs:
    """Log rows in buckets by learner, and the rows of busy learners (and of none) apart."""

    by_learner: DataFrame
    apart: DataFrame


def store_clustered_logs(logs: DataFrame, path: str, buckets: int) -> None:
    """Make ``logs`` the current contents of the clustered table at ``path``.

    Choose ``buckets`` so that one bucket's rows suit one task.  Earlier contents
    stay until an operator removes them.
    """
    spark = logs.sparkSession
    folder = f"{path.rstrip('/')}/contents={new_version()}"
    busy = hot_keys(logs, "learner_id")
    marked = logs.join(F.broadcast(busy), "learner_id", "left").select(
        *logs.columns, (F.col("_hot").isNotNull() | F.col("learner_id").isNull()).alias("_apart")
    )
    marked.where("_apart").drop("_apart").write.parquet(f"{folder}/apart")
    (
        # Dealt like the buckets, so that each is one file.
        marked.where("not _apart").drop("_apart").repartition(buckets, "learner_id")
        .write.bucketBy(buckets, "learner_id").option("path", f"{folder}/by_learner").saveAsTable(_table_name(folder))
    )
    replace_table(spark.createDataFrame([(folder, buckets)], "folder string, buckets int"), f"{path.rstrip('/')}/layout")


def _table_name(folder: str) -> str:
    return "clustered_logs_" + hashlib.sha256(folder.encode()).hexdigest()[:24]


def read_clustered_logs(spark: SparkSession, path: str) -> ClusteredLogs:
    """The current contents of a clustered table, in any session: its files are registered if need be."""
    layout = read_current(spark, f"{path.rstrip('/')}/layout").first()
    folder, name = layout["folder"], _table_name(layout["folder"])
    if not spark.catalog.tableExists(name):
        schema = spark.read.parquet(f"{folder}/apart").schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}/by_learner' "
            f"CLUSTERED BY (learner_id) INTO {layout['buckets']} BUCKETS"
        )
    return ClusteredLogs(spark.table(name), spark.read.parquet(f"{folder}/apart"))


def clustered_group_report(cohort: DataFrame, logs: ClusteredLogs, outcomes: DataFrame) -> DataFrame:
    """The group report from clustered logs; only rows per learner are shuffled.

    Each learner's rows lie in one of the two parts, so each part gives whole learners.
    """
    parts = [learner_summary(learner_activity(part), outcomes) for part in (logs.by_learner, logs.apart)]
    members = with_method(cohort).select("_id", METHOD)
    return summarise(members, parts[0].unionByName(parts[1]), [METHOD]).select(*REPORT_COLUMNS).orderBy(METHOD)
