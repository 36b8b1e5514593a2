"""Benchmark leaks against planted items and against a search of all items in all passages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cohortlens.llm.decontamination import (
    K1,
    NGRAM,
    OVERLAP,
    SHORTEST_PASSAGE,
    THRESHOLD,
    B,
    benchmark_leaks,
)


def test_leaks_equal_a_search_for_whole_items(spark, documents, no_documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)] + ["the", "of"] * 300
    items = [" ".join(rng.choices(vocabulary, k=rng.choice([12, 40, 90]))) + ". Answer " + f"a{i} b{i} c{i}." for i in range(60)]
    texts, planted = [], set()
    for doc in range(200):
        words = rng.choices(vocabulary, k=rng.randint(5, 700))
        if doc % 3 == 0:
            item = rng.randrange(60)
            words.insert(rng.randint(0, len(words)), items[item].upper())
            planted.add((doc, item))
        elif doc % 3 == 1:  # the question without its answer
            words.insert(rng.randint(0, len(words)), items[rng.randrange(60)].split(".")[0])
        texts.append(" ".join(words))
    table = spark.createDataFrame(
        [*enumerate(items), (99, None), (98, ""), (97, "!"), (None, "unknown words only here")], "item_id bigint, text string"
    )
    found = benchmark_leaks(documents(texts), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found if r["doc_id"] is not None} == planted
    assert benchmark_leaks(no_documents, table).count() == 0
    assert benchmark_leaks(documents(texts), table.limit(0)).count() == 0


def words_in(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def runs(words, size):
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def exhaustive(texts, items):
    """(document, item): score, with BM25 computed for every passage and every item."""
    counts = [Counter(words_in(item)) for item in items]
    lengths = [c.total() for c in counts]
    mean, spread = sum(lengths) / len(items), Counter(w for c in counts for w in c)
    found = {}
    for number, (item, count, length) in enumerate(zip(items, counts, lengths)):
        damping = K1 * (1 - B + B * length / mean)
        weights = {
            w: math.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5)) * tf * (K1 + 1) / (tf + damping)
            for w, tf in count.items()
        }
        half = max(SHORTEST_PASSAGE, 2 ** math.ceil(math.log2(length)))
        sentences = [words_in(part) for part in item.rsplit(". ", 1)]
        for doc, text in enumerate(texts):
            words = words_in(text)
            for start in range(0, len(words), half):
                passage = words[start : start + 2 * half]
                score = sum(weights[w] for w in weights.keys() & set(passage)) / sum(weights.values())
                whole = all(
                    len(runs(part, min(NGRAM, len(part))) & runs(passage, min(NGRAM, len(part))))
                    >= OVERLAP * len(runs(part, min(NGRAM, len(part))))
                    for part in sentences
                )
                if score >= THRESHOLD and whole:
                    found[doc, number] = max(score, found.get((doc, number), 0))
    return found


@pytest.mark.parametrize(("index_words", "scan_bytes", "scans"), [(50_000, 64 << 20, 1), (100, 64 << 20, 1), (400, 8_000, None)])
def test_parts_of_any_size_equal_an_exhaustive_search(spark, index_words, scan_bytes, scans):
    rng = random.Random(4)
    vocabulary = [f"v{i}" for i in range(150)]
    items = [" ".join(rng.choices(vocabulary, k=rng.choice([8, 30, 80]))) + f". Answer {i} v{i}." for i in range(40)]
    texts = []
    for _ in range(60):  # items with some words replaced, so that scores lie around the threshold
        words = rng.choices(vocabulary, k=rng.randint(0, 300))
        for item in rng.sample(items, 2):
            share = rng.choice([0, 0.03, 0.1, 0.3])
            words += [w if rng.random() >= share else "other" for w in item.split()]
        texts.append(" ".join(words))
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    table = spark.createDataFrame([*enumerate(items)], "item_id int, text string")
    leaks = benchmark_leaks(docs, table, index_words=index_words, scan_bytes=scan_bytes)
    if scans:
        assert leaks._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == scans
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks.collect()}
    expected = exhaustive(texts, items)
    assert len(expected) > 40 and found.keys() == expected.keys()
    assert all(abs(found[pair] - score) < 1e-4 for pair, score in expected.items())


def test_items_without_an_id_are_found(spark):
    text = "an item that has no id of its own. Yes it has none."
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, text)], "item_id bigint, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()] == [(1, None)]
