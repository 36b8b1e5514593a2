"""Small tables for the corpus operators, with every kind of odd row."""

from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", " \n\t", "a", "Ünïcode ßtraße 漢字 🙂", "x" * 50_000, "word " * 6000, "!!! ??? ...", "0 1 2 3", "½ ²", "Ⅷ ①"]


@pytest.fixture(scope="session")
def documents(spark):
    """A maker of document tables: texts get ids from 0; rows without an id and clashing columns are added."""

    def make(texts, odd=True):
        rows = list(enumerate([*texts, *(ODD_TEXTS if odd else [])]))
        if odd:
            rows += [rows[0], rows[0], (None, rows[0][1]), (None, "no id here")]
        schema = "doc_id bigint, text string, kept string, score string, start string, `label` string"
        return spark.createDataFrame([(i, t, "k", None, "s", "l") for i, t in rows], schema).repartition(3)

    return make


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, kept string")
