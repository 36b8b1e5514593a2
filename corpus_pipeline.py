"""From raw documents to training sequences, in stages that each read the table before it.

Low-quality documents go first, then exact copies, near copies and documents
that hold benchmark items; what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import queries
from cohortlens.llm.common import kept_documents, utf8_of, written
from cohortlens.llm.decontamination import benchmark_leaks
from cohortlens.llm.exact_copies import exact_copies
from cohortlens.llm.near_copies import near_copies
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.quality import quality_score
from cohortlens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(spark, docs, sf_dir)
    return docs.where(quality_score(utf8_of("text"), model) >= queries.QUALITY_THRESHOLD)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return kept_documents(docs, exact_copies(docs))


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    found = near_copies(docs)
    return kept_documents(docs, found.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    # Written first, so that Spark knows how few they are and leaves the texts where they lie.
    leaked = written(leaks.select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs, queries.vocabulary_file())


#: Each stage's documents are written and read again before the next stage.
STAGES = [
    ("quality", good_quality),
    ("exact_copies", distinct_texts),
    ("near_copies", no_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
