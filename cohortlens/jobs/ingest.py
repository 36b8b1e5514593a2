"""Import job: load the app's exports into the stored tables.

Exports:

* learners and activity logs as JSON, either JSON Lines (one document per
  line) or one JSON array per file (``multi_line=True``); many tasks read either.
  A leading byte-order mark is accepted.  Loosely typed fields (``selected``,
  ``launch_count``, ``value``) are stored as the JSON text of the value: with
  ``raw_values=False`` (the default) the export already carries that text as a
  string; with ``raw_values=True`` the export carries the raw JSON value and it
  is turned into canonical JSON text through Spark's VARIANT type.
* the curriculum as CSV with a header; the key column may be headed
  ``Outcome ID``, ``Outcome_ID`` or ``OutcomeID``.
* learner documents without a schema as a table of JSON texts: fields that no
  table declares are kept in one JSON column, and missing ids are generated.
* app structure documents as a table of JSON texts (see ``structure``).

Every load writes all its rows before it replaces a table, so a failing load
leaves the old tables as they were.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortlens.functions.json_values import json_kind, parsed_json
from cohortlens.jobs.storage import read_current, replace_table, replace_tables, staged
from cohortlens.operators.cohort import METHOD
from cohortlens.operators.structure import structure_documents
from cohortlens.sources.json_arrays import is_json_array, read_json_array

# Declared fields of the exports, as (name, Spark SQL type).
LEARNERS_SCHEMA = [
    ("_id", "STRING"),
    ("recommendation_method", "STRING"),
    ("selected", "STRING"),
    ("launch_count", "STRING"),
    ("created_at", "TIMESTAMP_NTZ"),
    ("locale", "STRING"),
    ("platform", "STRING"),
    ("tags", "ARRAY<STRING>"),
    ("profile", "STRUCT<age_band: STRING, country: STRING, timezone: STRING>"),
]
LOGS_SCHEMA = [
    ("event_id", "BIGINT"),
    ("learner_id", "STRING"),
    ("activity_id", "STRING"),
    ("value", "STRING"),
    ("ts", "TIMESTAMP_NTZ"),
    ("received_at", "TIMESTAMP_NTZ"),
    ("session_id", "STRING"),
    ("client", "STRUCT<app_version: STRING, platform: STRING, os_version: STRING>"),
]
LOOSE_FIELDS = {"learners": ["selected", "launch_count"], "activity_logs": ["value"]}

# Header spellings of the curriculum columns, mapped to table columns.
OUTCOME_HEADERS = {
    "Outcome ID": "outcome_id",
    "Outcome_ID": "outcome_id_alt",
    "OutcomeID": "outcome_id_alt",
    "Outcome": "outcome",
    "Parent": "parent",
    "Promotes": "promotes",
    "Assesses": "assesses",
}
OUTCOME_COLUMNS = ["outcome_id", "outcome_id_alt", "outcome", "parent", "promotes", "assesses"]

BYTE_ORDER_MARK = "\ufeff"


@dataclass
class LoadResult:
    table: DataFrame
    rows_written: int


def read_json_export(
    spark: SparkSession,
    path: str,
    schema: list[tuple[str, str]],
    loose_fields: list[str],
    raw_values: bool = False,
    multi_line: bool = False,
    undeclared: Iterable[StructField] = (),
) -> DataFrame:
    """Read a JSON export with a declared schema, and ``undeclared`` fields after it.

    Malformed documents fail the read.
    """
    declared = ", ".join(
        f"`{name}` {'VARIANT' if raw_values and name in loose_fields else sql_type}"
        for name, sql_type in schema
    )
    read_schema = StructType([*StructType.fromDDL(declared), *undeclared])
    if multi_line:
        parsed = F.from_json("value", read_schema, {"mode": "FAILFAST"}).alias("document")
        df = read_json_array(spark, path).select(parsed).select("document.*")
    else:
        df = spark.read.schema(read_schema).option("mode", "FAILFAST").json(path)
    if raw_values:
        df = df.select(
            *[F.to_json(F.col(c)).alias(c) if c in loose_fields else F.col(c) for c in df.columns]
        )
    return df


def _array_schema(spark: SparkSession, path: str) -> StructType:
    """The fields found in the documents of JSON arrays, with numbers as long or double; mixed types are text."""
    merged = read_json_array(spark, path).agg(F.schema_of_variant_agg(F.parse_json("value"))).first()[0]
    names = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING", r"DECIMAL\(\d+,\s*\d+\)": "DOUBLE"}
    for variant_name, name in names.items():
        merged = re.sub(rf"(?<=[<\s]){variant_name}(?=[<>,]|$)|^{variant_name}(?=<)", name, merged)
    found = StructType.fromDDL(f"document {merged}")["document"].dataType
    return found if isinstance(found, StructType) else StructType()


def read_learner_export(
    spark: SparkSession, path: str, raw_values: bool = False, multi_line: bool = False
) -> DataFrame:
    """Read a learner export, with the fields that no schema declares as further columns.

    A first pass over the export finds which fields it has; the read fails when
    no learner has a method.
    """
    found = _array_schema(spark, path) if multi_line else spark.read.option("mode", "FAILFAST").json(path).schema
    if METHOD not in found.names:
        raise KeyError(f"the learner export has no '{METHOD}' field")
    declared = {name for name, _ in LEARNERS_SCHEMA}
    undeclared = [field for field in found if field.name not in declared]
    return read_json_export(
        spark, path, LEARNERS_SCHEMA, LOOSE_FIELDS["learners"], raw_values, multi_line, undeclared
    )


def first_matching_file(spark: SparkSession, pattern: str) -> str:
    """The first file, by sorted path, matching a glob pattern; an error when none match.

    Only file names are listed: the ``content`` column of the binary-file
    source is never read.
    """
    try:
        listing = spark.read.format("binaryFile").load(pattern).select("path")
        first = listing.agg(F.min("path")).first()[0]
    except Exception as err:
        raise FileNotFoundError(f"no export file matches {pattern}") from err
    if first is None:
        raise FileNotFoundError(f"no export file matches {pattern}")
    return first


def learners_to_load(learners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows to write, quarantined rows).

    Rows to write are the distinct rows of _ids whose rows all agree; the
    quarantine gets every row (copies included) of an _id whose rows differ.
    Every row without an _id is a learner of its own and gets an id made from a
    hash of the row and the number of the copy, the same in every run.
    Verbatim copies are collapsed first by a grouping on all columns, whose
    partial aggregation runs before the shuffle, so a row exported many times
    travels as one row with a count.
    """
    if METHOD not in learners.columns:
        raise KeyError(f"learners have no '{METHOD}' column")
    cols = learners.columns
    variants = learners.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    fields = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    made = F.concat_ws("-", F.lit("generated"), F.substring(F.sha2(fields, 256), 1, 24), F.col("_copy").cast("string"))
    nameless = variants.where(F.col("_id").isNull()).withColumn("_copy", copies).withColumn("_id", made).select(*cols)
    per_id = variants.groupBy("_id").agg(F.count(F.lit(1)).alias("_variants"))
    flagged = variants.join(per_id, "_id")
    good = flagged.where(F.col("_variants") == 1).select(*cols).unionByName(nameless)
    bad = flagged.where(F.col("_variants") > 1).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")
    ).select(*cols)
    return good, bad


def ingest_learners(
    learners: DataFrame, table_path: str, quarantine_path: str
) -> LoadResult:
    """Validate the learner export, quarantine conflicting _ids, and replace the table."""
    good, bad = learners_to_load(learners)
    written = replace_tables({quarantine_path: bad, table_path: good})
    return LoadResult(read_current(learners.sparkSession, table_path), written[table_path])


def learner_fields(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(learners, rejected documents) of a table of JSON texts (doc_no, document).

    A learner has its id and method as text, ``selected`` and ``launch_count``
    as JSON text (NULL when missing) and all remaining fields as one JSON object,
    ``other``.  ``has_method`` tells whether the document has a method field,
    null or not.  Texts that are no JSON object are rejected.
    """
    kind = json_kind(F.col("document"))
    objects = documents.where(kind == "object").select(
        "doc_no", F.try_variant_get(parsed_json(F.col("document")), "$", "map<string, variant>").alias("fields")
    )

    def text(name: str) -> Column:
        return F.try_variant_get(F.col("fields")[name], "$", "string")

    def json(name: str) -> Column:
        return F.to_json(F.col("fields")[name])

    named = ["_id", METHOD, "selected", "launch_count"]
    learners = objects.select(
        "doc_no",
        text("_id").alias("source_id"),
        text(METHOD).alias(METHOD),
        json("selected").alias("selected"),
        json("launch_count").alias("launch_count"),
        F.to_json(F.map_filter("fields", lambda name, _: ~name.isin(named)), {"ignoreNullFields": "false"}).alias("other"),
        F.map_contains_key("fields", METHOD).alias("has_method"),
    )
    return learners, documents.where(kind != "object")


def learner_document_tables(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(learners to load, conflicting learners, rejected documents) of schemaless documents.

    Documents that share an id count once, with the least ``doc_no``, when they
    agree; otherwise all of them are conflicting.  A document without an id gets
    one made from its ``doc_no``, the same in every run, and is never merged.
    Fails when no document has a method field.
    """
    learners, rejected = learner_fields(documents)
    learners = staged(learners)
    if learners.where("has_method").isEmpty():
        raise KeyError(f"no learner document has a '{METHOD}' field")
    values = [METHOD, "selected", "launch_count", "other"]
    columns = ["doc_no", "_id", "source_id", *values]
    per_id = learners.where(F.col("source_id").isNotNull()).groupBy("source_id").agg(
        F.min("doc_no").alias("doc_no"), F.min(F.struct(*values)).alias("least"), F.max(F.struct(*values)).alias("most")
    )
    agreed = per_id.where(F.col("least").eqNullSafe(F.col("most"))).select(
        "doc_no", F.col("source_id").alias("_id"), "source_id", "least.*"
    )
    nameless = learners.where(F.col("source_id").isNull()).withColumn(
        "_id", F.concat(F.lit("generated-"), F.col("doc_no").cast("string"))
    )
    conflicts = per_id.where(~F.col("least").eqNullSafe(F.col("most"))).select("source_id")
    good = agreed.unionByName(nameless.select(columns))
    bad = learners.join(conflicts, "source_id", "left_semi").select("doc_no", "source_id", *values)
    return good, bad, rejected


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a JSON export, as a table (doc_no, document) of JSON texts.

    Takes JSON arrays and JSON Lines.  The numbers only tell documents apart.
    """
    if is_json_array(spark, path):
        texts = read_json_array(spark, path)
    else:
        texts = spark.read.text(path).where(F.trim("value") != "")
    return texts.select(F.monotonically_increasing_id().alias("doc_no"), F.col("value").alias("document"))


def ingest_learner_documents(
    documents: DataFrame, table_path: str, quarantine_path: str, rejected_path: str
) -> LoadResult:
    """Replace the learners table with the learners of schemaless documents.

    Conflicting learners go to the quarantine, unreadable documents to the
    rejected ones.  A failing load leaves every table as it was.
    """
    good, bad, rejected = learner_document_tables(documents)
    written = replace_tables({rejected_path: rejected, quarantine_path: bad, table_path: good})
    return LoadResult(read_current(documents.sparkSession, table_path), written[table_path])


def ingest_activity_logs(logs: DataFrame, table_path: str) -> LoadResult:
    """Replace the logs table with every exported row, repeats included."""
    n = replace_table(logs, table_path)
    return LoadResult(read_current(logs.sparkSession, table_path), n)


def read_outcomes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the curriculum CSV as strings under the table's column names.

    Quoted commas, doubled quotes, line breaks inside quotes, CRLF line ends
    and a byte-order mark are handled; white space is kept as is.  A quoted
    empty field reads as ''.  An empty field without quotes, which is how CSV
    writers put NULL, and a field missing from a short row read as NULL.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    renamed = {}
    for c in raw.columns:
        name = c.lstrip(BYTE_ORDER_MARK)
        target = OUTCOME_HEADERS.get(name, name if name in OUTCOME_COLUMNS else None)
        if target is not None and target not in renamed.values():
            renamed[c] = target
    cols = {target: F.col(f"`{src}`") for src, target in renamed.items()}
    return raw.select(
        *[cols.get(c, F.lit(None).cast("string")).alias(c) for c in OUTCOME_COLUMNS]
    )


def ingest_outcomes(outcomes: DataFrame, table_path: str) -> LoadResult:
    """Replace the outcomes table with the curriculum rows, all columns strings."""
    n = replace_table(outcomes, table_path)
    return LoadResult(read_current(outcomes.sparkSession, table_path), n)


def ingest_app_structure(app_structure: DataFrame, table_path: str, rejected_path: str) -> LoadResult:
    """Load object and list documents into the structure table; report the rejected ones."""
    accepted, rejected = structure_documents(app_structure)
    written = replace_tables({rejected_path: rejected, table_path: accepted})
    return LoadResult(read_current(app_structure.sparkSession, table_path), written[table_path])


def load_counts(rows_written: dict[str, int], spark: SparkSession) -> DataFrame:
    """One row per loaded table with the rows written."""
    return spark.createDataFrame(list(rows_written.items()), "table_name string, rows_written bigint")
