"""The whole run from raw exports to the published report."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import ingest
from cohortlens.jobs.ingest import learner_document_tables, load_counts
from cohortlens.jobs.snapshots import refresh_snapshots
from cohortlens.jobs.storage import read_current, replace_tables
from cohortlens.operators.structure import read_structure_files, structure_documents
from cohortlens.sources.json_arrays import is_json_array


@dataclass
class ExportRun:
    """The report, and how many rows each table got."""

    report: DataFrame
    rows_written: DataFrame


def export_to_report(
    learner_documents: DataFrame,
    logs: DataFrame,
    outcomes: DataFrame,
    app_structure: DataFrame,
    location: Callable[[str], str],
) -> ExportRun:
    """Load the four exports into their tables, then replace the cohort and report snapshots.

    ``location`` gives the folder of a named table.  Learner documents that are
    no object or that contradict each other, and app structure documents that
    are neither an object nor a list, are set aside in tables of their own.  All
    tables are written before the first one is replaced: when an input is missing
    or broken, or no learner has a method, every old table stays.
    """
    learners, conflicting, unreadable = learner_document_tables(learner_documents)
    structure, rejected = structure_documents(app_structure)
    tables = {
        "learners": learners,
        "activity_logs": logs,
        "outcomes": outcomes,
        "app_structure": structure,
        "learners_conflicting": conflicting,
        "learners_unreadable": unreadable,
        "app_structure_rejected": rejected,
    }
    written = replace_tables({location(name): rows for name, rows in tables.items()})
    spark = logs.sparkSession
    loaded = {name: read_current(spark, location(name)) for name in ("learners", "activity_logs", "outcomes")}
    refreshed = refresh_snapshots(*loaded.values(), location("cohort_snapshot"), location("report_snapshot"))
    counts = {name: written[location(name)] for name in tables}
    return ExportRun(refreshed.report, load_counts(counts, spark))


def import_files(
    spark: SparkSession,
    learners: str,
    logs: str,
    outcomes: str,
    app_structure: str,
    location: Callable[[str], str],
) -> ExportRun:
    """``export_to_report`` from the paths of the four export files or folders.

    Learners and logs may be JSON arrays or JSON Lines; ``logs`` may be a
    pattern, of which the first matching file by sorted path is loaded.  The
    curriculum is CSV, and each app structure file holds one JSON document.
    """
    log_file = ingest.first_matching_file(spark, logs)
    log_rows = ingest.read_json_export(
        spark, log_file, ingest.LOGS_SCHEMA, ingest.LOOSE_FIELDS["activity_logs"],
        raw_values=True, multi_line=is_json_array(spark, log_file),
    )
    return export_to_report(
        ingest.read_documents(spark, learners),
        log_rows,
        ingest.read_outcomes_csv(spark, outcomes),
        read_structure_files(spark, app_structure),
        location,
    )
