"""Joins of a large table to a table keyed by the join key, safe against hot keys.

A key can hold a large share of the large side (the load-test account sends a
tenth of all log rows).  A plain sort-merge join sends all of that key's rows
to one task.  ``salted_join`` first counts rows per key; keys holding more
than ``1 / (hot_factor * shuffle partitions)`` of all rows are hot.  There can
be at most ``hot_factor * shuffle partitions`` of them, so the hot-key list is
broadcast with a proven size bound.  Rows of hot keys are spread over
``salts`` sub-keys by a hash of ``salt_by``; the keyed side's rows of hot keys
are repeated once per sub-key.  Other keys join exactly as before.  Rows without a key match nothing and are spread too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "_salt"
HOT = "_hot"


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle: the session's setting or Spark's own; the default parallelism if that is no number."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def hot_keys(big: DataFrame, key: str, hot_factor: int = 4) -> DataFrame:
    """Keys of ``big`` holding more than 1 / (hot_factor * shuffle partitions) of its rows."""
    partitions = shuffle_partitions(big.sparkSession)
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = big.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") * F.lit(hot_factor * partitions) > total).select(
        key, F.lit(True).alias(HOT)
    )


def salted_join(
    big: DataFrame,
    keyed: DataFrame,
    key: str,
    salt_by: list[str],
    how: str = "inner",
    salts: int = 32,
    hot_factor: int = 4,
) -> DataFrame:
    """``big.join(keyed, key, how)`` with hot keys of ``big`` spread over ``salts`` tasks.

    ``keyed`` must hold at most one row per key for the result to equal the
    plain join; ``salt_by`` columns of ``big`` choose a row's sub-key
    deterministically, so retried tasks place rows the same way.
    """
    hot = F.broadcast(hot_keys(big, key, hot_factor))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts))
    big_salted = big.join(hot, key, "left").withColumn(
        SALT, F.when(F.col(HOT).isNotNull() | F.col(key).isNull(), spread).otherwise(F.lit(0))
    ).drop(HOT)
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    keyed_salted = keyed.join(hot, key, "left").withColumn(
        SALT, F.explode(F.when(F.col(HOT).isNotNull(), every_salt).otherwise(F.array(F.lit(0))))
    ).drop(HOT)
    return big_salted.join(keyed_salted, [key, SALT], how).drop(SALT)
