"""Hard negatives equal a plain search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlens.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, slot int"


def plain_search(rows, anchor_every, positives=5, negatives=3):
    """(anchor, positive, rank, negative, scores) by sorting every row for each anchor."""
    least = {}
    for i, vector, label in rows:
        if i is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        key = (label, [float(np.float32(x)) for x in vector])
        least[i] = min(least.get(i, key), key)
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in least.items()}
    out = []
    for a, (label, vector) in whole.items():
        if a % anchor_every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, k) for i, (k, v) in whole.items() if i != a)
        for minus, p, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 50 * -minus <= 100 * -r[0] <= 95 * -minus]
            out += [(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, every, **options):
    df = spark.createDataFrame([(*r, None, 1) for r in rows], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in hard_negatives(df, lambda i: i % every == 0, **options).collect())


@pytest.mark.parametrize("strip", [10_000, 7])
def test_equals_plain_search(spark, strip):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    vectors = centres[rng.integers(0, 4, 300)] + rng.normal(scale=0.6, size=(300, 8))
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 5))) for i, v in enumerate(vectors)]
    expected = plain_search(rows, 10)
    assert len(expected) > 100
    assert mined(spark, rows, 10, strip=strip) == expected


def test_odd_rows_and_ties(spark):
    same = [1.0, 0.5]
    rows = [(i, same, i % 3) for i in range(60)] + [(100 + i, [0.7, 0.4], i % 4) for i in range(40)]
    rows += [
        (None, same, 1), (201, None, 1), (202, same, None), (203, [float("nan"), 1.0], 1), (204, [float("inf"), 1.0], 1),
        (205, [None, 1.0], 1), (206, [], 2), (207, [0.9], 2), (208, [0.8, 0.5, 3.0], 2), (210, [-1.0, -1.0], 2),
        (211, [-0.5, -0.5], 2), (20, same, 2), (20, [0.1, 0.1], 9), (220, [0.0, 0.0], 77),
    ]
    assert mined(spark, rows, 10) == plain_search(rows, 10)


def test_empty_table(spark):
    assert mined(spark, [], 10) == []


def test_default_number_of_partitions(spark):
    rows = [(i, [1.0, i / 50], i % 3) for i in range(40)]
    chosen = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    try:
        assert mined(spark, rows, 10) == plain_search(rows, 10) != []
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", chosen)
