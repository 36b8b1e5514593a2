"""Each stage of the corpus pipeline keeps and drops the right documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm.queries import vocabulary_file

WORDS = "river stone market letter window garden engine winter cotton silver bridge candle forest harbour ladder mirror".split()
ITEM = "Which planet of the solar system has the most moons today? Astronomers count more than one hundred for Saturn."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of made-up tables, and the ids of documents of each kind."""
    rng = random.Random(11)
    text = lambda n=120: " ".join(rng.choice(WORDS) + str(rng.randint(0, 40)) for _ in range(n)) + "."
    documents = {i: text() for i in range(300)}
    kinds = {"poor": range(300, 400), "exact": (400, 401), "near": (410,), "leaks": (420,)}
    documents |= {i: "$$$ ### !!! click buy " * 30 + str(i) for i in kinds["poor"]}
    documents |= {400: documents[7], 401: "  " + documents[7].replace(" ", "\n")}
    documents[410] = text(2000)
    documents[411] = documents[410] + " end"
    documents[420] = f"{documents[8]} {ITEM} {text(30)}"
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t)) for i, t in documents.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in kinds["poor"])) for i in documents]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, documents


def test_stages(spark, corpus):
    folder, documents = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = set(documents)
    dropped = {
        "quality": set(range(300, 400)),
        "exact_copies": {7, 400},  # the copy with the most characters stays
        "near_copies": {411},
        "decontamination": {420},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), f"test-{name}")
        expected -= dropped[name]
        rows = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(r["doc_id"] for r in rows) == sorted(expected), name
        assert all(documents[r["doc_id"]] == r["text"] for r in rows)
    name, stage = corpus_pipeline.STAGES[-1]
    pieces = sorted(stage(spark, docs, folder).collect(), key=lambda r: (r["doc_id"], r["piece"]))
    tokenizer, ids = Tokenizer.from_file(vocabulary_file()), {}
    for r in pieces:
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert ids.keys() == expected
    assert all(own == [*tokenizer.encode(documents[i], add_special_tokens=False).ids, 0] for i, own in ids.items())
