"""App structure documents: published JSON describing modules, lessons and activities.

Each stored row is one version of one document.  A document that is a JSON
object is one structure row; a list gives one row per element; a bare scalar
or invalid JSON is rejected.  Parsing uses Spark's VARIANT type, so documents
are parsed once per row on the executors and navigated with typed paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_kind, parsed_json
from cohortlens.operators.curriculum import OUTCOME_CTE, outcome_items


def _parsed(app_structure: DataFrame) -> DataFrame:
    return app_structure.select(
        "doc_id", "version", "published_at", "document",
        json_kind(F.col("document")).alias("kind"),
        parsed_json(F.col("document")).alias("v"),
    )


def read_structure_files(spark: SparkSession, path: str) -> DataFrame:
    """App structure documents from files, one document per file, published when the file was written.

    In folders named ``doc_id=<id>/version=<number>`` those names count;
    otherwise a document is named by its file and has version 1.
    """
    # Without partition discovery, which would turn a document named 007 into the number 7.
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    # Paths are URL-encoded, and folder names escape some characters once more.
    decoded = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    folder = lambda name: decoded(decoded(F.regexp_extract(F.col("_metadata.file_path"), f"/{name}=([^/]*)/", 1)))
    return files.select(
        F.coalesce(F.nullif(folder("doc_id"), F.lit("")), F.col("_metadata.file_name")).alias("doc_id"),
        F.coalesce(folder("version").try_cast("bigint"), F.lit(1).cast("bigint")).alias("version"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("published_at"),
        F.col("value").alias("document"),
    )


def structure_documents(app_structure: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (structure rows, rejected documents).

    Structure rows are (doc_id, version, position, element) with the element
    as JSON text; rejected rows are (doc_id, version, kind) for documents that
    are neither an object nor a list.  Repeated copies of a version count once.
    """
    docs = _parsed(app_structure.dropDuplicates(["doc_id", "version"]))
    objects = docs.where(F.col("kind") == "object").select(
        "doc_id", "version", F.lit(0).alias("position"), F.to_json("v").alias("element")
    )
    lists = docs.where(F.col("kind") == "array").select(
        "doc_id",
        "version",
        F.posexplode(F.try_variant_get("v", "$", "array<variant>")).alias("position", "item"),
    ).select("doc_id", "version", F.col("position").cast("int"), F.to_json("item").alias("element"))
    accepted = objects.unionByName(lists)
    rejected = docs.where(~F.col("kind").isin("object", "array")).select("doc_id", "version", "kind")
    return accepted, rejected


def latest_structure_versions(app_structure: DataFrame) -> DataFrame:
    """Greatest version of each document whose text is valid JSON, with its publish time."""
    valid = _parsed(app_structure).where(F.col("kind") != "invalid")
    latest = valid.groupBy("doc_id").agg(F.max(F.struct("version", "published_at")).alias("m"))
    return latest.select("doc_id", "m.version", "m.published_at")


def activity_catalog(app_structure: DataFrame) -> DataFrame:
    """One row per activity of the current module documents, with its lesson and type."""
    current = latest_structure_versions(app_structure).select("doc_id", "version")
    docs = _parsed(app_structure.dropDuplicates(["doc_id", "version"])).join(
        current, ["doc_id", "version"]
    )
    lessons = docs.select(
        "doc_id",
        F.try_variant_get("v", "$.module_id", "string").alias("module_id"),
        F.explode(F.try_variant_get("v", "$.lessons", "array<variant>")).alias("lesson"),
    )
    activities = lessons.select(
        "doc_id",
        "module_id",
        F.try_variant_get("lesson", "$.lesson_id", "string").alias("lesson_id"),
        F.coalesce(F.try_variant_get("lesson", "$.hidden", "boolean"), F.lit(False)).alias("hidden"),
        F.explode(F.try_variant_get("lesson", "$.activities", "array<variant>")).alias("activity"),
    )
    return activities.select(
        "doc_id",
        "module_id",
        "lesson_id",
        F.try_variant_get("activity", "$.activity_id", "string").alias("activity_id"),
        F.try_variant_get("activity", "$.type", "string").alias("type"),
        "hidden",
    )



def activity_reconciliation(outcomes: DataFrame, app_structure: DataFrame, logs: DataFrame) -> DataFrame:
    """Where each activity id is known: curriculum, published app, logs.

    One row per id found anywhere, compared as exact text: whether an outcome
    lists it as assessing or promoting, whether a current module publishes it,
    and its log rows.  An id that one side lacks is a typing error in the
    curriculum, an unpublished quiz, or a lesson that nobody opens.
    """
    def found(ids: DataFrame, **where: Column) -> DataFrame:
        known = {"assessed": F.lit(False), "promoted": F.lit(False), "published": F.lit(False), "n_rows": F.lit(0)}
        return ids.select("activity_id", *[value.alias(name) for name, value in (known | where).items()])

    logged = logs.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        found(outcome_items(outcomes, "assesses"), assessed=F.lit(True))
        .unionByName(found(outcome_items(outcomes, "promotes"), promoted=F.lit(True)))
        .unionByName(found(activity_catalog(app_structure), published=F.lit(True)))
        .unionByName(found(logged, n_rows=F.col("n")))
        .where(F.col("activity_id").isNotNull())
        .groupBy("activity_id")
        .agg(*[F.max(c).alias(c) for c in ("assessed", "promoted", "published")], F.sum("n_rows").alias("n_rows"))
    )

# DuckDB SQL over the stored tables, used by the tests as an independent check.
# Elements are JSON text; compare them as JSON values.
STRUCTURE_DOCUMENTS_SQL = """
WITH docs AS (SELECT DISTINCT doc_id, version, document FROM app_structure
              WHERE json_valid(document))
SELECT doc_id, version, 0 AS position, document AS element FROM docs
WHERE CASE WHEN json_valid(document) THEN json_type(document) = 'OBJECT' ELSE false END
UNION ALL
SELECT doc_id, version, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position,
       CAST(unnest(items) AS VARCHAR) AS element
FROM (SELECT doc_id, version, json_extract(document, '$[*]') AS items FROM docs
      WHERE CASE WHEN json_valid(document) THEN json_type(document) = 'ARRAY' ELSE false END)
"""

LATEST_STRUCTURE_VERSIONS_SQL = """
SELECT doc_id, max(version) AS version, arg_max(published_at, version) AS published_at
FROM app_structure WHERE json_valid(document) GROUP BY 1
"""

ACTIVITY_CATALOG_SQL = f"""
WITH latest AS ({LATEST_STRUCTURE_VERSIONS_SQL}),
docs AS (SELECT DISTINCT a.doc_id, a.document FROM app_structure a JOIN latest USING (doc_id, version)
         WHERE CASE WHEN json_valid(a.document)
                    THEN json_type(a.document) = 'OBJECT'
                         AND json_type(a.document, '$.lessons') = 'ARRAY'
                    ELSE false END),
lessons AS (SELECT doc_id, json_extract_string(document, '$.module_id') AS module_id,
                   unnest(json_extract(document, '$.lessons[*]')) AS lesson FROM docs),
activities AS (
  SELECT doc_id, module_id, json_extract_string(lesson, '$.lesson_id') AS lesson_id,
         coalesce(TRY_CAST(json_extract_string(lesson, '$.hidden') AS BOOLEAN), false) AS hidden,
         unnest(json_extract(lesson, '$.activities[*]')) AS activity
  FROM lessons WHERE json_type(lesson, '$.activities') = 'ARRAY')
SELECT doc_id, module_id, lesson_id, json_extract_string(activity, '$.activity_id') AS activity_id,
       json_extract_string(activity, '$.type') AS type, hidden
FROM activities
"""

ACTIVITY_RECONCILIATION_SQL = f"""
WITH {OUTCOME_CTE}, catalog AS ({ACTIVITY_CATALOG_SQL}),
places AS (
  SELECT activity_id, 'assessed' AS place FROM outcome_pairs
  UNION ALL SELECT activity_id, 'promoted' FROM promoted_pairs
  UNION ALL SELECT activity_id, 'published' FROM catalog
  UNION ALL SELECT activity_id, 'logged' FROM activity_logs)
SELECT activity_id, bool_or(place = 'assessed') AS assessed, bool_or(place = 'promoted') AS promoted,
       bool_or(place = 'published') AS published, count(*) FILTER (WHERE place = 'logged') AS n_rows
FROM places WHERE activity_id IS NOT NULL GROUP BY 1
"""
