"""Helpers shared by the corpus operators: text columns, staged tables, numbering."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import cohortlens
from cohortlens.jobs.storage import output_root
from cohortlens.operators.joins import shuffle_partitions

#: Archives of this library by Spark application; removed when the process ends.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_library(spark: SparkSession) -> None:
    """Give the executors this library, once per application, so that tasks can import it."""
    context, package = spark.sparkContext, Path(cohortlens.__file__).parent
    if context.applicationId not in _shipped and package.is_dir():
        _shipped[context.applicationId] = folder = tempfile.TemporaryDirectory(prefix="cohortlens-")
        context.addPyFile(shutil.make_archive(f"{folder.name}/cohortlens", "zip", package.parent, package.name))


def map_batches(
    df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``kernel`` over the Arrow batches of each partition, with this library at hand."""
    ship_library(df.sparkSession)
    return df.mapInArrow(kernel, schema)


def text_of(column: str) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_of(column: str) -> Column:
    """The text's UTF-8 bytes, with NULL as no bytes."""
    return text_of(column).cast("binary")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder and read back.

    The folder lies under ``spark.checkpoint.dir`` when that is set, else under
    the output root, so finished rows outlive the executors that made them.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or output_root(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, key: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: numbers from 0 without gaps within each value of ``key``.

    A key may hold most rows, so its rows are first dealt to chunks by a hash of
    ``order`` and numbered inside each (key, chunk); a running total over the
    chunk sizes, one row per chunk, then shifts them.  ``order`` must tell the
    rows of a key apart for the numbers to be the same in every run.  ``rows``
    is read twice and should be a written table.
    """
    chunks = 8 * shuffle_partitions(rows.sparkSession)
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sizes = rows.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(key, "_chunk").orderBy(*order)
    return (
        rows.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, [key, "_chunk"])
        .withColumn(out, F.col("_start") + F.col("_place"))
        .drop("_chunk", "_place", "_start")
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def kept_documents(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that ``decisions`` (doc_id, kept) lets stay.

    Rows that repeat an id and a text stay once; rows without an id cannot be
    named by a decision and stay.  Only ids that are dropped or repeated are
    joined with, so texts are not shuffled when those are few.
    """
    by_id = decisions.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias(id_col))
    marked = by_id.agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("not _kept or _n > 1")
    marked = written(marked, "decisions")
    repeated = docs.join(marked.where("_kept").select(id_col), id_col, "left_semi")
    return docs.join(marked.select(id_col), id_col, "left_anti").unionByName(
        repeated.dropDuplicates([id_col, text_col]).select(docs.columns)
    ).select(docs.columns)
