"""Shared lines stay in one document, as a count over all lines says."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cohortlens.llm.repeated_lines import kept_lines, line_bitmaps, with_bitmaps

SPACE = " \t\n\v\f\r"
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_count(docs):
    """{(id, text): kept text} by counting the documents of every line."""
    docs = {(i, t or "") for i, t in docs}
    key = lambda line: line.strip(SPACE).translate(UPPER)
    holders = defaultdict(set)
    for doc in docs:
        for line in doc[1].split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc in docs:
        lost = lambda k: len(k) >= 20 and len(holders[k]) >= 3 and max(i for i, _ in holders[k]) != doc[0]
        out[doc] = "\n".join(line for line in doc[1].split("\n") if not lost(key(line)))
    return out


def kept(docs_df, **options):
    rows = with_bitmaps(docs_df, line_bitmaps(docs_df, **options)).collect()
    return [(r.doc_id, r.text.decode(), b"\n".join(kept_lines(bytes(r.text), r.keep)).decode()) for r in rows]


@pytest.mark.parametrize("remembered", [200_000, 2])
def test_equals_plain_count(spark, remembered):
    notice, menu, short = "All rights are reserved here", "Home | News | Contact | À propos", "Read more"
    docs = [(i, "\n".join([f"This is the text number {i}", *[notice] * (i % 3), short, f"  {menu.upper()} " if i % 5 == 0 else "x"])) for i in range(90)]
    docs += [(200, "only in two documents, so it stays"), (201, "Only in two documents, so it stays"), (202, "ééééééééééééééééééé"), (203, "ééééééééééééééééééé"), (204, "ééééééééééééééééééé"), (205, None), (206, ""), (207, "\n\n"), (208, (notice + "\n") * 20_000)]
    df = spark.createDataFrame([(*d, "n", None) for d in docs], "doc_id bigint, text string, keep string, line string").repartition(5)
    expected = plain_count(docs)
    found = kept(df, remembered=remembered)
    assert len(found) == len(docs)
    assert all(expected[i, text] == rest for i, text, rest in found)
    assert sum(text != rest for _, text, rest in found) > 50


def test_repeated_rows_and_missing_ids(spark):
    line = "a line that several rows have"
    docs = [(1, line), (1, line), (None, line + "\nb"), (None, line + "\nb"), (2, line)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3)
    assert sorted(kept(df), key=repr) == sorted(
        [(1, line, ""), (1, line, ""), (None, line + "\nb", "b"), (None, line + "\nb", "b"), (2, line, line)], key=repr
    )
    two = spark.createDataFrame(docs[:4], "doc_id bigint, text string")
    assert all(text == rest for _, text, rest in kept(two))


def test_odd_and_empty_tables(documents, no_documents):
    assert len(kept(documents(["x"]))) == documents(["x"]).count()
    assert kept(no_documents) == []
