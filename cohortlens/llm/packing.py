"""Documents packed into training sequences, by linear grouping and best fit.

Texts are tokenised and cut where they exceed a sequence.  The packing itself is
planned from the histogram of piece lengths, which has at most as many entries
as a sequence has tokens, however many documents there are:

1. Large lengths are sorted, dealt to groups of equal cardinality and rounded up
   to the largest of their group, which leaves few different sizes.
2. Configurations of sizes that fill a sequence best are chosen, each for as many
   sequences as there are pieces for it.
3. The rounded pieces are replaced by actual lengths, which frees what was
   rounded up.
4. Small lengths go, longest first, where they fit best.

The plan says which run of pieces of a length goes to which run of sequences.
Pieces are numbered within their length and look up their place in it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.common import map_batches, numbered, text_of, written

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Groups of equal cardinality that large lengths are rounded up in.
GROUPS = 1024
#: Lengths up to this share of a sequence are small and placed by best fit.
SMALL_SHARE = 8

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that both tokeniser libraries put in the same classes; others depend on Unicode versions.
BEYOND_LATIN = re.compile(r"[^\x00-\u024f\u2010-\u2027]")
#: Runs of white space on which the faster library's expression could overflow its stack (it does at a million).
#: The look-behind lets a search try each run once.
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")


class ByteBpe:
    """A byte-level BPE vocabulary: the faster library where both agree, else the reference one."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # Token texts spell bytes as printable characters; the others are shifted beyond U+00FF.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_str(vocabulary)
        self.special = tuple(special)

    def ids(self, text: str) -> list[int]:
        if BEYOND_LATIN.search(text) or LONG_SPACE.search(text) or any(s in text for s in self.special):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=2)
def _bpe(vocabulary: str) -> ByteBpe:
    return ByteBpe(vocabulary)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids): each text's token ids, cut to pieces."""
    source = docs.select(docs[id_col].alias("doc_id"), text_of(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(vocabulary)
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                rows, known = [], {}
                for doc, text in enumerate(map(pa.StringScalar.as_py, part.column("text"))):
                    if text not in known:  # copies often lie near each other
                        known[text] = np.array([*bpe.ids(text), END_OF_TEXT], "<u4")
                    ids = known[text]
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [
                        (doc, piece, a, b - a, ids[a:b].tobytes())
                        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
                    ]
                doc, piece, start, length, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return map_batches(source, tokenise, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


class PackingPlan:
    """Runs of equally packed sequences, planned from a histogram of lengths.

    ``rows`` holds (length, first number, first sequence, offset): the pieces of
    that length from that number on go to consecutive sequences, at that offset.
    """

    def __init__(self, lengths: dict[int, int], capacity: int, groups: int = GROUPS):
        self.capacity, self.rows, self.sequences = capacity, [], 0
        self.taken: Counter = Counter()  # pieces of each length that have a place
        self.open: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, count)
        small = capacity // SMALL_SHARE
        self._place_large({n: c for n, c in lengths.items() if n > small}, groups)
        for length in sorted((n for n in lengths if n <= small), reverse=True):
            self._place_small(length, lengths[length])

    def _put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.rows.append((length, self.taken[length], sequence, offset))
        self.taken[length] += count

    def _place_large(self, lengths: dict[int, int], groups: int) -> None:
        share = max(1, -(-sum(lengths.values()) // groups))
        # Each size stands for a list of [actual length, pieces left], longest first.
        members: dict[int, list[list[int]]] = {}
        room = size = 0
        for length in sorted(lengths, reverse=True):
            left = lengths[length]
            while left:
                if room == 0:
                    # A length that fills whole groups by itself keeps them as one size.
                    size, room = length, max(share, left // share * share)
                part = min(left, room)
                members.setdefault(size, []).append([length, part])
                left, room = left - part, room - part
        counts = {s: sum(n for _, n in parts) for s, parts in members.items()}
        while counts:
            config = Counter(self._best_configuration(counts))
            times = min(counts[s] // n for s, n in config.items())
            self._substitute([members[s] for s in config.elements()], times)
            for s, n in config.items():
                counts[s] -= n * times
                if not counts[s]:
                    del counts[s]

    def _best_configuration(self, counts: dict[int, int]) -> list[int]:
        """The largest size left and others that fill the sequence best, by subset sums."""
        sizes = sorted(counts, reverse=True)
        free = self.capacity - sizes[0]
        within = (1 << (free + 1)) - 1
        sums, steps = 1, []  # bit n of sums: n tokens can be filled exactly
        for size in sizes:
            if size > free:
                continue
            steps.append((size, sums))
            new = sums
            for _ in range(min(counts[size] - (size == sizes[0]), free // size)):
                new = (new << size) & within & ~sums
                if not new:
                    break
                sums |= new
            if sums >> free:
                break
        filled, config = sums.bit_length() - 1, [sizes[0]]
        for size, before in reversed(steps):
            while not before >> filled & 1:
                config.append(size)
                filled -= size
        return config

    def _substitute(self, slots: list[list[list[int]]], times: int) -> None:
        """Fill ``times`` new sequences with actual pieces, a run per combination of lengths."""
        runs = []
        for parts in slots:
            taken, left = [], times
            while left:
                part = parts[0]
                n = min(left, part[1])
                taken.append([part[0], n])
                part[1] -= n
                left -= n
                if not part[1]:
                    parts.pop(0)
            runs.append(taken)
        while runs[0]:
            count = min(run[0][1] for run in runs)
            offset = 0
            for run in runs:
                self._put(run[0][0], count, self.sequences, offset)
                offset += run[0][0]
                run[0][1] -= count
                if not run[0][1]:
                    run.pop(0)
            self.open.setdefault(self.capacity - offset, []).append((self.sequences, count))
            self.sequences += count

    def _place_small(self, length: int, left: int) -> None:
        while left:
            free = min((f for f, runs in self.open.items() if f >= length and runs), default=None)
            if free is None:
                free, count = self.capacity, -(-left // (self.capacity // length))
                sequence, self.sequences = self.sequences, self.sequences + count
            else:
                sequence, count = self.open[free].pop()
                if not self.open[free]:
                    del self.open[free]
            if count > left:  # only the first sequences of the run are needed
                self.open.setdefault(free, []).append((sequence + left, count - left))
                count = left
            times = min(free // length, left // count)
            for i in range(times):
                self._put(length, count, sequence, self.capacity - free + i * length)
            left -= count * times
            self.open.setdefault(free - times * length, []).append((sequence, count))

    def lookup(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys (length and first number in one), and the sequence and offset of each."""
        rows = np.array(self.rows or [(0, 0, 0, 0)], np.int64)
        keys = (rows[:, 0] << 48) + rows[:, 1]
        order = np.argsort(keys)
        return keys[order], rows[order, 2], rows[order, 3]


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    payload: Column | None = None,
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, payload, sequence_id and offset.

    A document is its token ids and an end-of-text id.  Longer ones than
    ``capacity`` are cut; the first piece takes the remainder, the others are
    full.  ``payload`` is an expression over the binary column ``ids`` (unsigned
    32-bit little-endian ids), which is what rows carry when it is not given.
    A NULL or empty text is one piece of one id; repeated rows are packed each;
    other columns are not read; an empty table gives no rows.
    ``vocabulary_file`` is read by the driver and shipped to the tasks.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    pieces = written(token_pieces(docs, vocabulary, capacity, id_col, text_col), "token-pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    keys, sequences, offsets = PackingPlan(histogram, capacity).lookup()

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 48) + number.to_numpy(np.int64)
        row = np.searchsorted(keys, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[row] + wanted - keys[row], "offset": offsets[row]})

    carried = F.col("ids") if payload is None else payload
    rows = pieces.select("doc_id", "piece", "start", "length", carried)
    placed = numbered(rows, "length", ["doc_id", "piece", "start"], "_number").withColumn(
        "_place", place("length", "_number")
    )
    return placed.select(*rows.columns, "_place.sequence_id", "_place.offset")
