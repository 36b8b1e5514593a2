"""Corpus jobs over a folder of stored tables, each with its production settings."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import language, personal_data, quality, secret_scan
from cohortlens.llm.common import map_batches, span_list, utf8_of
from cohortlens.llm.decontamination import benchmark_leaks
from cohortlens.llm.exact_copies import exact_copies
from cohortlens.llm.licenses import find_licenses
from cohortlens.llm.near_copies import near_copies
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.repeated_lines import kept_lines, line_bitmaps, with_bitmaps
from cohortlens.llm.sharding import shard_documents
from cohortlens.sources.tables import read_table

#: Documents with at least this probability of good quality pass.
QUALITY_THRESHOLD = 0.7
SHARDS = 24


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text; false without an id."""
    digest = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(F.pmod(digest, F.lit(folds)) == fold, F.lit(False))


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and digest of the spans of the given kinds, and the list of all spans."""
    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(of(*kinds)), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, and accounts."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return _span_columns(found, personal_data.BASE_KINDS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, vocabulary_file(), payload=F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the copy of it that stays."""
    return exact_copies(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other credentials."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _span_columns(found, tuple(rule.kind for rule in secret_scan.BASE_RULES))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, and the places of the usual short names."""
    found = find_licenses(read_table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        "score",
    )


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """The classifier, fitted on labels outside the held-out fold."""
    return quality.fit_quality(docs, read_table(spark, folder, "labels"), allowed=~in_fold("doc_id", 4, 2))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, and whether it passes."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        "doc_id",
        in_fold("doc_id", 4, 2).alias("held_out"),
        quality.quality_score(utf8_of("text"), quality_model(spark, docs, folder)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a network fitted outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    network = language.fit_language(docs, allowed=~in_fold("doc_id", 3, 1))
    found = language.identify_languages(docs, network)
    return found.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot for each document, with shards of near equal size."""
    return shard_documents(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in each document."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    return near_copies(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of lines, how many are dropped as shared, and a digest of what stays."""
    docs = read_table(spark, folder, "documents")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, dropped, digests = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist(), strict=True):
                kept = kept_lines(text, keep)
                lines.append(text.count(b"\n") + 1)
                dropped.append(lines[-1] - len(kept))
                digests.append(hashlib.sha256(b"\n".join(kept)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_sha256"],
            )

    rows = with_bitmaps(docs, line_bitmaps(docs))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, digest, f"doc_id {id_type}, n_lines bigint, n_dropped bigint, kept_sha256 string")
