"""Lines that many documents share, such as menus and notices, kept in one document only.

Each distinct line of a document becomes a small record: a hash of the line, the
document and the line's places.  The records are dealt to ranges of the hash and
sorted by document and place, so a task meets the document that keeps a line
first and streams past all others.  What comes back is a compressed bitmap of
kept lines for each document that loses some; texts never travel.

A line found in very many documents does not fill one range: each task that
reads documents settles what it can by itself.  Once it has seen a line in enough
documents, only the one with the greatest id is still open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, utf8_of
from cohortlens.operators.joins import shuffle_partitions

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Distinct lines that a reading task remembers before it hands them on.
REMEMBERED = 200_000
ROWS = 20_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of the line without outer white space and ASCII case; None for short lines."""
    if len(line) < min_chars:
        return None
    line = line.strip().lower()
    if len(line) < 4 * min_chars and (len(line) < min_chars or len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line)


def line_places(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Places, from 0, of each line of a text that is long enough to count."""
    places: dict[bytes, list[int]] = {}
    for place, line in enumerate(text.split(b"\n")):
        key = line_key(line, min_chars)
        if key is not None:
            places.setdefault(key, []).append(place)
    return places


class _Output:
    """Rows gathered into Arrow batches."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows = schema, []

    def batches(self, least: int = 1) -> Iterator[pa.RecordBatch]:
        if len(self.rows) >= least:
            columns = zip(*self.rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, self.schema.types, strict=True)], schema=self.schema)
            self.rows = []


def _order(document: tuple) -> tuple:
    """Sort key of a document (id, text hash); documents without an id are the smallest."""
    return document[0] is not None, *((document[0],) if document[0] is not None else ()), document[1]


def _line_records(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_documents: int, remembered: int) -> DataFrame:
    """Records (line, doc_id, text_hash, places, common); a record without a line is a settled loss.

    ``common`` tells that the line is in enough documents to be lost by all but one.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(utf8_of(text_col)).alias("text_hash"), utf8_of(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        seen: dict[bytes, tuple[bool, dict]] = {}

        def hand_on() -> None:
            for line, (common, holders) in seen.items():
                out.rows += [(line, *document, places, common) for document, places in holders.items()]
            seen.clear()

        for batch in batches:
            out = out or _Output(pa.schema([
                ("line", pa.binary()), batch.schema.field("doc_id"), ("text_hash", pa.int64()), ("places", pa.list_(pa.int32())), ("common", pa.bool_()),
            ]))
            for doc_id, text_hash, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text")), strict=True):
                document = (doc_id, text_hash)
                for line, places in line_places(text, min_chars).items():
                    common, holders = seen.get(line, (False, {}))
                    holders[document] = places
                    if common or len(holders) >= min_documents:
                        common, last = True, max(holders, key=_order)
                        out.rows += [(None, *other, lost, None) for other, lost in holders.items() if other != last]
                        holders = {last: holders[last]}
                    seen[line] = (common, holders)
                if len(seen) >= remembered:
                    hand_on()
                yield from out.batches(ROWS)
        if out:
            hand_on()
            yield from out.batches()

    return map_batches(source, read, f"line binary, doc_id {id_type}, text_hash bigint, places array<int>, common boolean")


def _losses(records: DataFrame, min_documents: int) -> DataFrame:
    """Places that each document loses, from records sorted by line and falling document."""
    id_type = records.schema["doc_id"].dataType.simpleString()

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, line, first, waiting, is_common = None, None, None, {}, False
        for batch in batches:
            out = out or _Output(pa.schema([batch.schema.field(c) for c in ("doc_id", "text_hash", "places")]))
            for now, doc_id, text_hash, places, common in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                document = (doc_id, text_hash)
                if now is None:
                    out.rows.append((*document, places))
                    continue
                if now != line:
                    line, first, waiting, is_common = now, document, {}, False
                is_common = is_common or common
                if document != first:
                    waiting[document] = places
                if is_common or len(waiting) + 1 >= min_documents:
                    is_common = True
                    out.rows += [(*other, lost) for other, lost in waiting.items()]
                    waiting = {}
            yield from out.batches(ROWS)
        if out:
            yield from out.batches()

    return map_batches(records, stream, f"doc_id {id_type}, text_hash bigint, places array<int>")


def pack_bitmap(lost: np.ndarray) -> bytes:
    """Compressed bitmap with a 0 for each lost line; lines beyond its end are kept."""
    bits = np.ones((int(lost.max()) // 8 + 1) * 8, np.uint8)
    bits[lost] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(text: bytes, bitmap: bytes | None) -> list[bytes]:
    """The lines of a text that its bitmap keeps; all without a bitmap."""
    lines = text.split(b"\n")
    if bitmap is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)].tolist()
    return [line for line, bit in zip(lines, bits, strict=False) if bit] + lines[len(bits) :]


def line_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    remembered: int = REMEMBERED,
) -> DataFrame:
    """Documents that lose lines: doc_id, text_hash, n_dropped and ``keep``, a compressed bitmap of kept lines.

    Lines are equal when they are so without outer ASCII white space and ASCII
    case.  A line of at least ``min_chars`` characters in at least
    ``min_documents`` documents stays only in the one with the greatest id, there
    in all its places.  ``kept_lines`` applies a bitmap.

    NULL and empty texts have one empty line, which always stays.  Rows equal in
    id and text are one document with one bitmap.  Rows that share an id (or have
    none; those are the smallest) but not the text are separate documents, ordered
    by ``text_hash``, Spark's ``xxhash64`` of the text.  Other columns are not read.
    """
    records = _line_records(docs, id_col, text_col, min_chars, min_documents, remembered)
    partitions = shuffle_partitions(docs.sparkSession)
    # The first 32 bits of a hash are even over their range, so equal ranges hold as many lines.
    start = F.conv(F.hex(F.substring("line", 1, 4)), 16, 10).cast("bigint")
    settled = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(2**32))
    place = F.floor(F.coalesce(start, settled) * partitions / F.lit(2**32)).cast("int")
    ordered = records.repartitionById(partitions, place).sortWithinPartitions(
        "line", F.col("doc_id").desc_nulls_last(), F.col("text_hash").desc()
    )
    lost = _losses(ordered, min_documents).groupBy("doc_id", "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("lost")
    )
    id_type = lost.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = [pack_bitmap(x.values.to_numpy()) for x in batch.column("lost")]
            sizes = batch.column("lost").value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), sizes, pa.array(maps, pa.binary())],
                names=["doc_id", "text_hash", "n_dropped", "keep"],
            )

    return map_batches(lost, pack, f"doc_id {id_type}, text_hash bigint, n_dropped bigint, keep binary")


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns doc_id, text (UTF-8) and keep of every row; ``keep`` is NULL for documents that lose nothing."""
    rows = docs.select(F.col(id_col).alias("_id"), utf8_of(text_col).alias("text"), F.xxhash64(utf8_of(text_col)).alias("_hash"))
    same: Column = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))
    return rows.join(bitmaps.select("doc_id", "text_hash", "keep"), same, "left").select(F.col("_id").alias("doc_id"), "text", "keep")
