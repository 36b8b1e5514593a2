"""Shards of near equal size, by longest-processing-time scheduling.

Copies of a text must stay in one shard.  Groups of copies are placed in order
of size, largest first, each on the shard with the least load so far, which a
heap gives.  Only groups of more than a small share of all bytes are placed one
by one; the many smaller ones are bundled by a hash first, and bundles are
placed like groups.  So the schedule has a fixed number of entries, however
many documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import numbered, text_of, utf8_of, written

#: Bundles of small groups per shard; also, groups above 1 / this of a shard are placed alone.
BUNDLES_PER_SHARD = 1024
#: Bytes that a document takes besides its text.
ROW_BYTES = 8


def least_loaded(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (size, key): largest first, ties by key, to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, key in sorted(sizes, key=lambda s: (-s[0], s[1])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[key] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8, ``slot`` the place in the shard,
    from 0 without gaps.  Equal texts share a shard; a NULL text counts as
    empty.  A group larger than a fair share fills its shard alone and the rest
    stay even.  Repeated rows each take a slot; an empty table gives no rows.
    """
    rows = written(
        docs.select(
            docs[id_col].alias("doc_id"),
            (F.octet_length(text_of(text_col)) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
            F.crc32(utf8_of(text_col)).alias("text_crc32"),
            F.unhex(F.sha2(utf8_of(text_col), 256)).alias("_text"),
        ),
        "sharding",
    )
    bundles = BUNDLES_PER_SHARD * shards
    bundle = F.pmod(F.xxhash64("_text"), F.lit(bundles)).cast("int")
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("_text").agg(F.sum("size").alias("weight"))
    alone = F.col("weight") > F.lit(total // bundles)
    # At most `bundles` groups can exceed 1 / bundles of the total, and there are as many bundles.
    entries = (
        groups.groupBy(F.when(alone, F.col("_text")).alias("_text"), F.when(~alone, bundle).alias("_bundle"))
        .agg(F.sum("weight").alias("weight"))
        .collect()
    )
    keyed = [(r["weight"], (r["_bundle"] is None, r["_bundle"] or 0, bytes(r["_text"] or b""))) for r in entries]
    placed = least_loaded(keyed, shards)
    spark = docs.sparkSession
    by_text = spark.createDataFrame(
        [(bytearray(k[2]), shard) for k, shard in placed.items() if k[0]], "_text binary, _own int"
    )
    by_bundle = spark.createDataFrame(
        [(k[1], shard) for k, shard in placed.items() if not k[0]], "_bundle int, _shared int"
    )
    sharded = (
        rows.join(F.broadcast(by_text), "_text", "left")
        .withColumn("_bundle", bundle)
        .join(F.broadcast(by_bundle), "_bundle", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"))
    )
    return numbered(sharded, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
