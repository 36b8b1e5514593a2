"""Kinds and integers of JSON texts, against values written out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import api
from cohortlens.functions.json_values import json_kind, lenient_int
from cohortlens.jobs.storage import read_current, table_location
from cohortlens.operators.stats import metric_bootstrap_intervals

from .conftest import folder, normalised

KINDS = {
    '{"a":1}': "object", '{"a":1} junk': "invalid", '{"a":1,"a":2}': "object", '"abc"': "string", '"abc" x': "invalid",
    "[1,2]": "array", "[1,2": "invalid", '"a","end-of-value"': "invalid", '{"a":1},"end-of-value"] junk': "invalid", "1,2": "invalid", "": "invalid",
    " null ": "null", "true": "boolean", "-1.5e3": "number", "01": "invalid", None: "absent",
}
INTEGERS = {
    "9007199254740993": 9007199254740993, '"9007199254740993"': 9007199254740993, "-9223372036854775808": -(2**63),
    "9223372036854775808": 0, "6.9": 6, '"-7.9"': -7, "1e2": 100, '"+5"': 5, "true": 1, '"x"': 0, "null": 0, None: 0,
}


@pytest.mark.parametrize("rule, expected", [(json_kind, KINDS), (lenient_int, INTEGERS)])
def test_json_texts(spark, rule, expected):
    table = spark.createDataFrame([(text,) for text in expected], "value string")
    assert {r["value"]: r["found"] for r in table.select("value", rule("value").alias("found")).collect()} == expected


def test_merged_learners_and_structure_are_written_and_rerun_alike(spark):
    first = normalised(api.learner_upsert(spark, folder("odd")).collect())
    assert normalised(api.learner_upsert(spark, folder("odd")).collect()) == first
    assert normalised(read_current(spark, table_location(spark, "merged_learners")).collect()) == first
    rows = api.structure_documents(spark, folder("odd")).count()
    assert read_current(spark, table_location(spark, "structure")).count() == rows
    rejected = read_current(spark, table_location(spark, "structure_rejected"))
    assert rejected.count() > 0 and {"doc_id", "version"} <= set(rejected.columns)


def test_bootstrap_skips_undefined_replicates(spark):
    # One made-up learner who launched five times, beside one who never did.
    cohort = spark.createDataFrame([("a", "cf"), ("b", "cf")], "_id string, recommendation_method string")
    logs = spark.createDataFrame([("a", "launch", None)] * 5, "learner_id string, activity_id string, value string")
    outcomes = spark.read.parquet(f"{folder('sf0.001')}/outcomes.parquet")
    found = metric_bootstrap_intervals(cohort, logs, outcomes).where(F.col("metric") == "retention").first()
    assert (found["lower"], found["upper"]) == (5.0, 5.0)
