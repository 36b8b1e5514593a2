"""A salted join returns exactly the plain join, hot keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.joins import hot_keys, salted_join

from .conftest import normalised


def _skewed(spark):
    # Made-up rows: key "hot" holds most of them; NULL keys and a key missing
    # on the keyed side are odd rows on purpose.
    rows = [(i, "hot") for i in range(2000)] + [(2000 + i, f"k{i % 50}") for i in range(300)]
    rows += [(5000, None), (5001, "absent")]
    big = spark.createDataFrame(rows, "event_id long, learner_id string")
    keyed = spark.createDataFrame(
        [("hot", 1)] + [(f"k{i}", i) for i in range(50)], "learner_id string, v int"
    )
    return big, keyed


def test_hot_key_is_found(spark):
    big, _ = _skewed(spark)
    assert [r[0] for r in hot_keys(big, "learner_id").collect()] == ["hot"]


def test_salted_join_equals_plain_join(spark):
    big, keyed = _skewed(spark)
    for how in ("inner", "left"):
        salted = salted_join(big, keyed, "learner_id", salt_by=["event_id"], how=how, salts=8)
        plain = big.join(keyed, "learner_id", how)
        assert normalised(salted.select(*plain.columns).collect()) == normalised(plain.collect())


def test_hot_rows_spread_over_partitions(spark):
    # Force a shuffled join: with these tiny tables Spark would otherwise broadcast.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        big, keyed = _skewed(spark)
        salted = salted_join(big, keyed, "learner_id", salt_by=["event_id"], salts=8)
        hot_rows = salted.where(F.col("learner_id") == "hot")
        per_task = hot_rows.groupBy(F.spark_partition_id().alias("task")).count()
        assert per_task.count() > 1
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
