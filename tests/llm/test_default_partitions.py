"""Corpus jobs that count shuffle partitions also run in a session that leaves their number to Spark."""

from __future__ import annotations

import pytest

from cohortlens.llm import queries

from ..conftest import folder, normalised

SETTING = "spark.sql.shuffle.partitions"

#: Columns that number rows in any order.
NUMBERS = ("sequence_id", "offset", "slot")


@pytest.mark.parametrize("job", [
    queries.packed_sequences,
    queries.document_shards,
    queries.documents_without_repeated_lines,
])
def test_same_rows_without_the_setting(spark, job):
    chosen, rows = spark.conf.get(SETTING), normalised(job(spark, folder("sf0.001")).drop(*NUMBERS).collect())
    spark.conf.unset(SETTING)
    try:
        assert normalised(job(spark, folder("sf0.001")).drop(*NUMBERS).collect()) == rows
    finally:
        spark.conf.set(SETTING, chosen)
