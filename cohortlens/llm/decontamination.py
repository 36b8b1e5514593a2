"""Benchmark items that leaked into training texts, found with a BM25 index.

The test items are indexed, not the corpus: each item's words get BM25 weights,
scaled so that an item matches itself with score 1.  Every passage of every
document is a query, answered by block-max WAND: postings are cut into blocks
with known greatest weights, and items that cannot reach the threshold are
skipped.  All items above the threshold are retrieved and then verified word
by word: both the item's question and its answer (its last sentence, if it has
several) must occur in the passage.

Passages overlap by half and are twice as long as the longest item that they
are matched with, so every item that occurs at all lies within one passage.

Tasks weigh the items and put them into parts of bounded size.  One scan of the
documents then searches all parts in turn; a benchmark of more than ``SCAN_BYTES``
takes one scan for each so many bytes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, ship_library, text_of, utf8_of, written
from cohortlens.llm.licenses import words_of

#: BM25: saturation of repeated words, and influence of the item's length.
K1, B = 1.2, 0.75
#: Share of an item's BM25 weight that a passage must hold to be retrieved.
THRESHOLD = 0.7
#: Share of the question's, and of the answer's, word n-grams that must occur in the passage.
OVERLAP = 0.8
NGRAM = 3
#: Items in a posting block, and words of all items in one part of the index.
BLOCK_ITEMS = 4
INDEX_WORDS = 50_000
#: Compressed parts that one scan of the documents takes along, and parts that a task keeps unpacked.
SCAN_BYTES = 64 << 20
UNPACKED_PARTS = 8
#: Bytes of text whose words a task holds while the parts take turns.
TEXT_BYTES = 8 << 20
SHORTEST_PASSAGE = 64


def ngrams(words: list[bytes]) -> set[tuple[bytes, ...]]:
    size = min(NGRAM, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


class ItemIndex:
    """Postings of some items by word: item numbers and weights, with each block's greatest weight."""

    def __init__(self, items: list[tuple[object, str, dict[bytes, float]]]):
        self.ids = [item[0] for item in items]
        self.parts = []
        postings = defaultdict(list)
        for number, (_, text, weights) in enumerate(items):
            sentences = re.split(r"(?<=[.!?])\s+", text.strip())
            question, answer = (sentences[:-1], sentences[-1]) if len(sentences) > 1 else (sentences, "")
            self.parts.append([ngrams(words_of(t.encode())) for t in (" ".join(question), answer)])
            for word, weight in weights.items():
                postings[word].append((number, weight))
        self.words = {word: i for i, word in enumerate(postings)}
        self.postings = list(postings.values())
        self.greatest = np.zeros((len(self.words), -(-len(items) // BLOCK_ITEMS)), np.float32)
        for i, listed in enumerate(self.postings):
            for number, weight in listed:
                self.greatest[i, number // BLOCK_ITEMS] = max(weight, self.greatest[i, number // BLOCK_ITEMS])

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """(item, score) of all items whose weights in ``terms`` sum to the threshold, by block-max WAND."""
        blocks = self.greatest[terms]
        bounds = blocks.sum(axis=0)
        if not (bounds >= threshold).any():
            return []
        tops = blocks.max(axis=1)
        cursors = [[self.postings[t][0][0], i, 0] for i, t in enumerate(terms)]  # item, term, place
        found = []

        def advance(cursor: list[int], item: int) -> None:
            listed = self.postings[terms[cursor[1]]]
            while cursor[2] < len(listed) and listed[cursor[2]][0] < item:
                cursor[2] += 1
            cursor[0] = listed[cursor[2]][0] if cursor[2] < len(listed) else len(self.ids)

        while True:
            cursors = sorted(c for c in cursors if c[0] < len(self.ids))
            bound, pivot = 0.0, None
            for cursor in cursors:
                bound += tops[cursor[1]]
                if bound >= threshold:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return found
            if bounds[pivot // BLOCK_ITEMS] < threshold:
                target = (pivot // BLOCK_ITEMS + 1) * BLOCK_ITEMS  # nothing in this block can reach it
            else:
                for cursor in cursors:
                    if cursor[0] < pivot:
                        advance(cursor, pivot)
                score = sum(self.postings[terms[c[1]]][c[2]][1] for c in cursors if c[0] == pivot)
                if score >= threshold:
                    found.append((pivot, score))
                target = pivot + 1
            for cursor in cursors:
                if cursor[0] < target:
                    advance(cursor, target)

    def leaks(self, words: list[bytes], half: int, threshold: float, overlap: float) -> dict[int, tuple[float, int]]:
        """Verified items in a text's words: item -> (best score, first word of the passage)."""
        numbers = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        places = np.flatnonzero(numbers >= 0)
        if not len(places):
            return {}
        # Distinct indexed words of each half passage, and how much each block may gain from them.
        keys = np.unique(places // half * len(self.words) + numbers[places])
        halves, terms = np.divmod(keys, len(self.words))
        starts = np.flatnonzero(np.diff(halves, prepend=-1))
        gains = np.zeros((halves[-1] + 2, self.greatest.shape[1]), np.float32)
        gains[halves[starts]] = np.add.reduceat(self.greatest[terms], starts, axis=0)
        passages = np.flatnonzero((gains[:-1] + gains[1:]).max(axis=1) >= threshold - 1e-4)
        found = {}
        for passage in passages:
            inside = (halves == passage) | (halves == passage + 1)
            held = None
            for item, score in self.search(np.unique(terms[inside]), threshold - 1e-4):
                held = held or ngrams_by_size(words[passage * half : (passage + 2) * half])
                whole = all(
                    len(part & held[len(next(iter(part)))]) >= overlap * len(part) for part in self.parts[item] if part
                )
                if whole and score > found.get(item, (0, 0))[0]:
                    found[item] = (float(score), int(passage * half))
        return found


def ngrams_by_size(words: list[bytes]) -> dict[int, set[tuple[bytes, ...]]]:
    return {n: {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} for n in range(1, NGRAM + 1)}


def _weighted_items(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows (item, text, n_words, weights): BM25 weight of each word, all weights of an item summing to 1."""
    lower = F.translate(text_of(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    listed = F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    # Items that repeat a text stay apart: each is named by its id and a hash of its text.
    rows = items.select(items[id_col].alias("item"), text_of(text_col).alias("text"), listed.alias("words"))
    rows = rows.where(F.size("words") > 0).distinct().withColumn("n_words", F.size("words"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("n_words").alias("mean")).first()
    count, mean = totals["n"], totals["mean"] or 1.0
    counts = rows.select("item", "text", "n_words", F.explode("words").alias("word")).groupBy(
        "item", "text", "n_words", "word"
    ).agg(F.count(F.lit(1)).alias("tf"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (F.lit(count) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damped = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("n_words") / mean))
    weighted = counts.join(spread, "word").withColumn("weight", idf * damped)
    return weighted.groupBy("item", "text", "n_words").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.col("weight")))).alias("weights"),
        F.sum("weight").alias("total"),
    )


def _packed_part(items: pa.Table) -> pa.Table:
    """One part of the index as a row: its items, compressed."""
    sink = pa.BufferOutputStream()
    items = items.sort_by([("item", "ascending"), ("text", "ascending")])
    with pa.ipc.new_stream(sink, items.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(items)
    return pa.table({"half": items["half"][:1], "items": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def _index_parts(weighted: DataFrame, index_words: int) -> DataFrame:
    """Rows (half, items): parts of about ``index_words`` words, each of items with passages of one length."""
    ship_library(weighted.sparkSession)
    half = F.greatest(F.lit(SHORTEST_PASSAGE), F.pow(2, F.ceil(F.log2("n_words"))).cast("int"))
    weighted = weighted.withColumn("half", half)
    # A row per power of two.
    sizes = weighted.groupBy("half").agg(F.ceil(F.sum("n_words") / index_words).alias("parts"))
    dealt = weighted.join(F.broadcast(sizes), "half").withColumn("part", F.pmod(F.xxhash64("item", "text"), "parts"))
    return dealt.groupBy("half", "part").applyInArrow(_packed_part, "half int, items binary")


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = THRESHOLD,
    overlap: float = OVERLAP,
    index_words: int = INDEX_WORDS,
    scan_bytes: int = SCAN_BYTES,
) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, score and start.

    ``score`` is the share of the item's BM25 weight that the passage holds and
    ``start`` the first word of that passage.  NULL and empty texts match
    nothing; repeated rows each give their matches; other columns are not read;
    without documents or items there are no rows.  ``index_words`` and
    ``scan_bytes`` bound memory and do not change the rows.
    """
    source = docs.select(docs[id_col].alias("doc_id"), utf8_of(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    item_type = items.schema[item_id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, score double, start bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    taken, size = [], 0
    parts = written(_index_parts(_weighted_items(items, item_id_col, item_text_col), index_words), "benchmark-index")
    for half, part in parts.toLocalIterator():
        if taken and size + len(part) > scan_bytes:
            found = found.unionByName(map_batches(source, _scan(taken, threshold, overlap), schema))
            taken, size = [], 0
        taken.append((half, bytes(part)))
        size += len(part)
    return found.unionByName(map_batches(source, _scan(taken, threshold, overlap), schema)) if taken else found


def _scan(parts: list[tuple[int, bytes]], threshold: float, overlap: float):
    """The function that searches all ``parts`` for the passages of each batch of documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_type = pa.ipc.open_stream(parts[0][1]).schema.field("item").type

        @lru_cache(UNPACKED_PARTS)
        def unpacked(number: int) -> ItemIndex:
            rows = pa.ipc.open_stream(parts[number][1]).read_all().to_pylist()
            return ItemIndex(
                [(r["item"], r["text"], {w.encode(): v / r["total"] for w, v in r["weights"]}) for r in rows]
            )

        for batch in batches:
            rows = []
            # Parts that stay unpacked can take turns at every text, while its words are in the CPU's cache.
            for chunk in _word_lists(batch.column("text"), 0 if len(parts) <= UNPACKED_PARTS else TEXT_BYTES):
                for number, (half, _) in enumerate(parts):
                    index = unpacked(number)
                    for doc, words in chunk:
                        leaks = index.leaks(words, half, threshold, overlap)
                        rows += [(doc, index.ids[item], *where) for item, where in sorted(leaks.items())]
            if rows:
                doc, item, score, start = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(item, item_type), pa.array(score), pa.array(start)],
                    names=["doc_id", "item_id", "score", "start"],
                )

    return scan


def _word_lists(texts: pa.Array, text_bytes: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(place, words) of each text, in lists of about ``text_bytes`` of text."""
    chunk, size = [], 0
    for place, text in enumerate(texts):
        text = text.as_py()
        chunk.append((place, words_of(text)))
        size += len(text)
        if size >= text_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
