"""Large JSON arrays read by many tasks at once.

An export can be one array of documents in a single file, possibly on a single
line.  Whether a bracket in the middle of such a file is structure or part of a
text depends on all that comes before it, so a plain reader needs one task for
the whole file.  Here the file is read twice in byte ranges:

1. Each range reports whether it holds an odd number of quotes, and how many
   brackets it opens, both if it starts inside a text and if it doesn't.  Running
   over these small reports gives the state in which each range starts.
2. Each range, now with a known start, is cut at the commas between documents.
   Whole documents are passed on where they are; only the pieces at the ends of
   a range, two at most, travel to be joined with their other half.

Spark's text source makes the ranges.  It splits at ``}``, which ends every
document but leaves no document, text or character escape half-read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATOR = "}"
RANGE = ["path", "start"]


def _fragments(spark: SparkSession, path: str) -> DataFrame:
    """The files' texts between separators, in order within each byte range."""
    return spark.read.option("lineSep", SEPARATOR).text(path).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    )


def is_json_array(spark: SparkSession, path: str) -> bool:
    """Whether the first file at ``path`` with any text starts with a bracket."""
    text = F.ltrim("text", F.lit(" \t\r\n﻿"))
    first = _fragments(spark, path).where(text != "").select(text.startswith("[")).first()
    return bool(first and first[0])


def _kernels():
    """Functions for the tasks, sent to the workers by value."""

    class Scanner:
        """Quotes, brackets and document ends of a text that comes in parts."""

        def __init__(self, inside: int = 0, depth: int = 0):
            self.inside, self.depth = inside, depth

        def scan(self, text: bytes) -> tuple[np.ndarray, int]:
            """Places where documents begin or end, and how much deeper the text leads if it starts inside a string."""
            if b"\\" in text:
                text = re.sub(rb"\\.", b"..", text, flags=re.DOTALL)
            data = np.frombuffer(text, np.uint8)
            quotes = np.cumsum(data == ord('"'), dtype=np.int32) + self.inside
            outside = quotes % 2 == 0
            step = np.isin(data, np.frombuffer(b"[{", np.uint8)).astype(np.int32) - np.isin(data, np.frombuffer(b"]}", np.uint8))
            depth = np.cumsum(step * outside, dtype=np.int32) + self.depth
            ends = outside & (((data == ord(",")) & (depth == 1)) | ((step > 0) & (depth == 1)) | ((step < 0) & (depth == 0)))
            other = int((step * ~outside).sum())
            if len(data):
                self.inside, self.depth = int(quotes[-1]) % 2, int(depth[-1])
            return np.flatnonzero(ends), other

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        """(a range's first row, its text) in order; a range may come in parts.

        The separator after each fragment is put back, so the last fragment of a
        file gets one too many, behind the closing bracket.
        """
        for batch in batches:
            keys = list(zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True))
            texts = batch.column("text").to_pylist()
            first = 0
            while first < len(keys):
                last = first
                while last < len(keys) and keys[last] == keys[first]:
                    last += 1
                yield batch.slice(first, 1).to_pylist()[0], "".join(text + "}" for text in texts[first:last]).encode()
                first = last

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each part of a range: odd quotes, and brackets opened if it starts outside or inside a text."""
        rows = []
        for part, (row, text) in enumerate(ranges(batches)):
            scanner = Scanner()
            _, inside = scanner.scan(text)
            rows.append((row["path"], row["start"], part, scanner.inside, scanner.depth, inside))
        if rows:
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "start", "part", "quotes", "outside", "inside"])

    def cut(edges: bool):
        """Whole documents, or with ``edges`` the pieces at both ends of each range."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, scanner, place, open_text, in_array = None, None, 0, [], False
            values: list[str] = []
            pieces: list[tuple] = []
            for row, text in ranges(batches):
                if not row["complete"]:
                    raise ValueError(f"the JSON array in {row['path']} is cut off")
                key = (row["path"], row["start"])
                if key != now:
                    if now:
                        pieces.append((*now, place, False, b"".join(open_text)))
                    now, place, open_text, in_array = key, 0, [], row["depth_before"] > 0
                    scanner = Scanner(row["inside_before"], row["depth_before"])
                begin = 0
                for end in scanner.scan(text)[0].tolist():
                    value = b"".join([*open_text, text[begin:end]]) if in_array else b""
                    if place == 0:
                        pieces.append((*key, place, True, value))
                    elif not edges and (value := value.strip()):
                        values.append(value.decode())
                    begin, place, open_text, in_array = end + 1, 1, [], text[end] != ord("]")
                open_text.append(text[begin:] if in_array else b"")
                if values:
                    yield pa.RecordBatch.from_arrays([pa.array(values)], names=["value"])
                    values = []
            if now:
                pieces.append((*now, place, False, b"".join(open_text)))
            if edges and pieces:
                columns = [pa.array(c) for c in zip(*[(*p[:4], p[4].decode()) for p in pieces], strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "start", "place", "closes", "piece"])

        return run

    return summarise, cut


def _range_starts(fragments: DataFrame) -> DataFrame:
    """Per byte range: whether it starts inside a text, and how many brackets are open there."""
    summarise, _ = _kernels()
    parts = fragments.mapInArrow(summarise, "path string, start bigint, part bigint, quotes bigint, outside bigint, inside bigint")
    before = Window.partitionBy("path").orderBy("start", "part").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.pmod(F.coalesce(F.sum("quotes").over(before), F.lit(0)), F.lit(2)).cast("int")
    opened = F.when(F.col("inside_before") == 0, F.col("outside")).otherwise(F.col("inside"))
    known = parts.withColumn("inside_before", inside).withColumn("opened", opened)
    known = known.withColumn("depth_before", F.coalesce(F.sum("opened").over(before), F.lit(0)).cast("int"))
    # One separator too many leads one level out of a complete array.
    file = Window.partitionBy("path")
    complete = (F.sum("opened").over(file) == -1) & (F.sum("quotes").over(file) % 2 == 0)
    known = known.withColumn("complete", complete)
    first = F.min_by(F.struct("inside_before", "depth_before", "complete"), "part")
    return known.groupBy(*RANGE).agg(first.alias("state")).select(*RANGE, "state.*")


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """The elements of the JSON arrays in the files at ``path``, as JSON texts in a column ``value``.

    The elements come in no particular order.  A byte-order mark, white space
    and empty arrays are accepted; a file that ends inside its array is an error.
    Elements are not checked to be valid JSON.  Tasks read as much of a file at a
    time as ``spark.sql.files.maxPartitionBytes`` says, and files of any size can
    be read as long as each element fits in a task's memory.
    """
    fragments = _fragments(spark, path)
    # A row for each byte range, so some hundred bytes for each 128 MB of input; the join keeps the order of fragments.
    ranges = fragments.join(F.broadcast(_range_starts(fragments)), RANGE)
    _, cut = _kernels()
    whole = ranges.mapInArrow(cut(edges=False), "value string")
    edges = ranges.mapInArrow(cut(edges=True), "path string, start bigint, place bigint, closes boolean, piece string")
    before = Window.partitionBy("path").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, -1)
    number = F.coalesce(F.sum(F.col("closes").cast("bigint")).over(before), F.lit(0))
    pieces = F.sort_array(F.collect_list(F.struct("start", "place", "piece")))
    text = F.btrim(F.array_join(F.transform(pieces, lambda p: p["piece"]), ""), F.lit(" \t\r\n"))
    across = edges.withColumn("number", number).groupBy("path", "number").agg(text.alias("value"))
    return whole.unionByName(across.where("value != ''").select("value"))
