"""A JSON array read in byte ranges of any size equals the array read at once."""

from __future__ import annotations

import json
import random

import pytest

from cohortlens.sources.json_arrays import is_json_array, read_json_array

TRICKY = [
    {"a": 1}, {"text": 'quotes " and } ] , [ { inside'}, {"back": "slash \\", "n": [1, {"b": "\\\""}]}, [], {}, [[{"x": "]"}], 2], 7, "plain, text",
    None, True, {"ü": "漢字 🙂", "long": "x,}" * 50}, {"nested": {"deep": [[[{"e": "}}}"}]]]}},
]


@pytest.fixture
def ranges(spark):
    """Sets how many bytes a task reads at once."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}

    def choose(size):
        spark.conf.set(names[0], str(size))
        spark.conf.set(names[1], "1")

    yield choose
    for name, value in before.items():
        spark.conf.set(name, value)


def elements(spark, path):
    return sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in read_json_array(spark, str(path)).collect())


def expected(values):
    return sorted(json.dumps(v, sort_keys=True) for v in values)


@pytest.mark.parametrize("size", [3, 11, 29, 64, 1000, 10**8])
def test_ranges_of_any_size(spark, ranges, tmp_path, size):
    ranges(size)
    path = tmp_path / "array.json"
    path.write_text(json.dumps(TRICKY, ensure_ascii=False))
    assert elements(spark, path) == expected(TRICKY)


def test_every_place_to_cut(spark, ranges, tmp_path):
    """Texts in front move the cuts through tricky documents."""
    ranges(60)
    everything = []
    for shift in range(60):
        values = ["s" * shift, *TRICKY[1:3], {"end": shift}]
        (tmp_path / f"{shift}.json").write_text(json.dumps(values))
        everything += values
    assert elements(spark, tmp_path) == expected(everything)


def test_many_files_white_space_and_byte_order_mark(spark, ranges, tmp_path):
    ranges(50)
    rng, values = random.Random(4), []
    for i in range(6):
        own = [rng.choice(TRICKY) for _ in range(i * 3)]
        values += own
        (tmp_path / f"{i}.json").write_text(("﻿" if i % 2 else " \n") + json.dumps(own, indent=i or None) + "\n \n", encoding="utf-8")
    assert elements(spark, tmp_path) == expected(values)
    assert is_json_array(spark, str(tmp_path / "3.json"))
    (tmp_path / "lines.jsonl").write_text('{"a": [1]}\n{"a": [2]}\n')
    assert not is_json_array(spark, str(tmp_path / "lines.jsonl"))


def test_cut_off_array_is_an_error(spark, tmp_path):
    (tmp_path / "broken.json").write_text('[{"a": 1}, {"a": "x')
    with pytest.raises(Exception, match="cut off"):
        read_json_array(spark, str(tmp_path / "broken.json")).collect()
