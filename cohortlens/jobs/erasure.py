"""Erase learners who were deleted in the change feed from every stored table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_kind, parsed_json
from cohortlens.jobs.snapshots import refresh_snapshots
from cohortlens.jobs.storage import read_current, replace_tables, staged
from cohortlens.operators.history import CHANGES_CTE, latest_changes


def document_id(document: Column) -> Column:
    """The ``_id`` of a learner document as text; NULL without one, and for texts that are no JSON object."""
    fields = F.try_variant_get(parsed_json(document), "$", "map<string, variant>")
    return F.when(json_kind(document) == "object", F.try_variant_get(fields["_id"], "$", "string"))


def erase_deleted_learners(
    learners: DataFrame,
    updates: DataFrame,
    logs: DataFrame,
    documents: DataFrame,
    outcomes: DataFrame,
    location: Callable[[str], str],
) -> DataFrame:
    """Rewrite the stored tables without erased learners; returns rows erased and kept per table.

    Erased are the ids whose latest change is a delete.  Their rows leave the
    learners, the activity logs and the learner documents; then the cohort and
    report snapshots are made anew.  Ids match as exact text; rows without an id
    stay, and so do all other rows, repeats included.  ``location`` gives the
    folder of a named table.  Earlier versions of the tables still hold the
    erased rows until an operator removes those folders.
    """
    spark = learners.sparkSession
    erased = staged(latest_changes(updates).where("is_delete").select(F.col("_id").alias("_erased")))
    ids = {
        "learners": (learners, F.col("_id").cast("string")),
        "activity_logs": (logs, F.col("learner_id")),
        "learner_documents": (documents, document_id(F.col("document"))),
    }
    kept = {
        name: table.withColumn("_key", key).join(erased, F.col("_key") == F.col("_erased"), "left_anti").drop("_key")
        for name, (table, key) in ids.items()
    }
    written = replace_tables({location(name): rows for name, rows in kept.items()})
    refresh_snapshots(
        read_current(spark, location("learners")), read_current(spark, location("activity_logs")), outcomes,
        location("cohort_snapshot"), location("report_snapshot"),
    )
    rows = [(name, table.count() - written[location(name)], written[location(name)]) for name, (table, _) in ids.items()]
    return spark.createDataFrame(rows, "table_name string, rows_erased bigint, rows_kept bigint")


# DuckDB SQL over the stored tables, used by the tests as an independent check.
ERASE_DELETED_LEARNERS_SQL = f"""
WITH {CHANGES_CTE},
erased AS (SELECT _id FROM latest_changes WHERE is_delete),
ids AS (
  SELECT 'learners' AS table_name, _id AS id FROM learners
  UNION ALL SELECT 'activity_logs', learner_id FROM activity_logs
  UNION ALL SELECT 'learner_documents',
    CASE WHEN json_valid(document) THEN CASE WHEN json_type(document) = 'OBJECT' THEN json_extract_string(document, '$._id') END END
  FROM learner_documents)
SELECT table_name, count(*) FILTER (WHERE id IN (SELECT _id FROM erased)) AS rows_erased,
       count(*) FILTER (WHERE id IS NULL OR id NOT IN (SELECT _id FROM erased)) AS rows_kept
FROM ids GROUP BY 1
"""
