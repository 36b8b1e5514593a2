"""Near copies of texts: SimHash fingerprints linked through covering hash tables.

A fingerprint has 64 bits, each the majority vote of the text's word shingles.
To find all pairs of fingerprints that differ in at most ``distance`` bits,
every bit position is given a non-zero vector of ``distance + 1`` bits, and each
non-zero vector v makes a hash table whose mask keeps the positions whose vector
has an odd product with v.  The vectors of the differing positions do not span
the space, so some v is orthogonal to them all: in that table's mask no
differing bit is kept and the two fingerprints collide.  No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, utf8_of, written
from cohortlens.llm.components import smallest_reachable

BITS = 64
SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
#: Fingerprints of a hash bucket that are compared at once; larger buckets are cut into tiles.
TILE = 4096


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    shingles = max(1, len(words) - shingle_words + 1) if words else 0
    votes = np.zeros(BITS, np.int64)
    for first in range(0, shingles, 1 << 14):
        last = min(shingles, first + (1 << 14))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(first, last)),
            np.dtype(">u8"),
            last - first,
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > shingles).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: doc_id and its fingerprint as a signed number."""
    source = docs.select(docs[id_col].alias("doc_id"), utf8_of(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "print"]
            )

    return map_batches(source, scan, f"doc_id {id_type}, print bigint")


def covering_masks(distance: int) -> list[int]:
    """Masks, as signed numbers, such that any ``distance`` positions are left out by one of them."""
    vectors = (1 << (distance + 1)) - 1
    kept = [
        [((position % vectors + 1) & v).bit_count() % 2 for position in range(BITS)] for v in range(1, vectors + 1)
    ]
    masks = [sum(bit << position for position, bit in enumerate(bits)) for bits in kept]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (as positions) that join all fingerprints, unsigned, in reach by steps of at most ``distance`` bits."""
    links, left = [], np.arange(len(prints))
    while len(left):
        first, left = left[0], left[1:]
        frontier = [first]
        while frontier and len(left):
            near = np.bitwise_count(prints[left] ^ prints[frontier.pop()]) <= distance
            links += [(first, other) for other in left[near]]
            frontier += list(left[near])
            left = left[~near]
    return links


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between documents that stand for fingerprints within ``distance`` bits."""
    id_type = prints.schema["first_id"].dataType.simpleString()
    tables = F.array(
        *[F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
          for t, m in enumerate(covering_masks(distance))]
    )
    keyed = prints.select("print", "first_id", F.inline(tables))
    shared = keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A bucket of more than TILE fingerprints is cut into parts, and each pair of parts is one tile.
    parts = F.ceil(F.col("n") / F.lit(TILE))
    part = F.pmod(F.xxhash64("print"), parts)
    # Spark sizes ``keyed`` like the table of fingerprints, of which it has a row per hash table, and would broadcast it.
    tiles = (
        keyed.hint("merge").join(shared, ["t", "key"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
        .groupBy("t", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("print").alias("prints"), F.collect_list("first_id").alias("ids"))
        .select("prints", "ids")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for values, ids in zip(batch.column("prints"), batch.column("ids"), strict=True):
                ids = ids.as_py()
                for i, j in spanning_links(values.values.to_numpy().view(np.uint64), distance):
                    a.append(ids[i])
                    b.append(ids[j])
            kind = batch.schema.field("ids").type.value_type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], names=["a", "b"])

    return map_batches(tiles, link, f"a {id_type}, b {id_type}")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  NULL, empty and blank texts have fingerprint zero and are linked
    like any other.  Repeated rows each give a row.  A row without an id gets the
    component of its fingerprint, but makes no link of its own; its component is
    NULL if no row with an id shares the fingerprint.  Other columns are not read.
    """
    rows = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    prints = written(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = smallest_reachable(_links(prints.where(F.col("first_id").isNotNull()), distance))
    components = prints.join(linked, prints["first_id"] == linked["node"], "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return rows.join(components, "print").select("doc_id", digits, "component_id")
