"""Refresh job: clean learners, compute the group report, replace the snapshot tables.

Each run makes a new version of the cohort snapshot and of the report
snapshot the current one (see ``storage``), so a rerun on the same inputs
leaves identical current tables and never doubles rows.  Both results are built and
staged before either table is touched: a missing input or a learners table
without the method column fails while the plans are built, and a failure while
computing fails before any overwrite.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortlens.jobs.storage import read_current, replace_table, staged
from cohortlens.operators.cohort import METHOD, clean_cohort
from cohortlens.plans.report import group_report

REPORT_SCHEMA = StructType(
    [
        StructField("recommendation_method", StringType()),
        StructField("group_size", LongType()),
        StructField("retention", DoubleType()),
        StructField("engagement", DoubleType()),
        StructField("CTR", DoubleType()),
        StructField("mastery_rate", DoubleType()),
    ]
)


def write_cohort_snapshot(cohort: DataFrame, path: str) -> DataFrame:
    """Replace the cohort snapshot at ``path`` and return it as read back."""
    replace_table(staged(cohort), path)
    return read_current(cohort.sparkSession, path)


def write_report_snapshot(report: DataFrame, path: str) -> DataFrame:
    """Replace the report snapshot at ``path`` (rows in method order) and return it read back."""
    replace_table(staged(report).orderBy(METHOD), path)
    return read_current(report.sparkSession, path).orderBy(METHOD)


def publish_report_json(report: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per report row to ``path``, replacing earlier output.

    Zero metrics are written as 0; the records are returned as read back.
    """
    replace_table(staged(report).orderBy(METHOD), path, fmt="json")
    return read_current(report.sparkSession, path, fmt="json", schema=REPORT_SCHEMA).orderBy(METHOD)


@dataclass
class RefreshResult:
    report: DataFrame
    cohort_rows: int
    report_rows: int


def refresh_snapshots(
    learners: DataFrame,
    logs: DataFrame,
    outcomes: DataFrame,
    cohort_path: str,
    report_path: str,
) -> RefreshResult:
    """Clean learners, compute the report, and replace both snapshots.

    Returns the report as read back from its snapshot, in code-point order of
    the method.
    """
    cohort = staged(clean_cohort(learners))
    report = staged(group_report(cohort, logs, outcomes))
    cohort_rows = replace_table(cohort, cohort_path)
    report_rows = replace_table(report.orderBy(METHOD), report_path)
    spark: SparkSession = learners.sparkSession
    written = read_current(spark, report_path).orderBy(F.col(METHOD))
    return RefreshResult(written, cohort_rows, report_rows)
