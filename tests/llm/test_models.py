"""The classifiers by held-out accuracy, on texts made here."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.llm.common import utf8_of
from cohortlens.llm.language import fit_language, identify_languages
from cohortlens.llm.quality import fit_quality, quality_score

SYLLABLES = {"aa": ["the", "ing", "and", "er", "sh"], "bb": ["der", "ch", "ung", "ß", "ein"], "cc": ["que", "ñ", "os", "ión"]}


def _text(rng, lang, words=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark, documents, no_documents):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(240)]
    docs = documents([_text(rng, lang) for lang in langs]).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, langs)), F.when(F.col("doc_id") < 240, F.col("doc_id") + 1).cast("int"))
    )
    network = fit_language(docs, allowed=F.col("doc_id") % 3 != 1)
    assert network.languages == sorted(SYLLABLES)
    rows = identify_languages(docs, network).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    held = [r["lang_pred"] == langs[r["doc_id"]] for r in rows if r["doc_id"] is not None and r["doc_id"] < 240 and r["doc_id"] % 3 == 1]
    assert np.mean(held) > 0.95
    no_letters = {r["doc_id"] for r in docs.collect() if not any(c.isalpha() for c in r["text"] or "")}
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == no_letters
    nothing = fit_language(no_documents.withColumn("lang", F.lit("aa")))
    assert {r["lang_pred"] for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, documents, no_documents):
    rng = random.Random(2)
    good = [rng.random() < 0.7 for _ in range(400)]
    texts = [_text(rng, "aa") if g else _text(rng, "aa").replace(" ", rng.choice(["### ", "$$$ ", "!! "])) for g in good]
    docs = documents(texts)
    rows = [(i, int(g)) for i, g in enumerate(good)] + [(None, 1), (5000, 0), (3, None)]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
    model = fit_quality(docs, labels, allowed=F.col("doc_id") % 4 != 2)
    scored = docs.select("doc_id", quality_score(utf8_of("text"), model).alias("p")).collect()
    assert len(scored) == docs.count() and all(0 <= r["p"] <= 1 for r in scored)
    held = [(r["p"] >= 0.7) == good[r["doc_id"]] for r in scored if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 4 == 2]
    assert np.mean(held) > 0.95
    unlabelled = fit_quality(docs, labels.limit(0))
    assert docs.select(quality_score(utf8_of("text"), unlabelled).alias("p")).distinct().collect()[0]["p"] == 0.5
    assert no_documents.select(quality_score(utf8_of("text"), model)).count() == 0
