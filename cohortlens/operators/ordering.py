"""Next and previous row values within a key, without one task holding a whole key.

``lead`` and ``lag`` over a window partitioned by a key put all rows of that
key in one task.  Here rows are first cut into time chunks: inside each
(key, chunk) the neighbour comes from an ordinary window; rows at a chunk's
edge take the first (or last) value of the next (or previous) non-empty chunk,
found by a window over one row per (key, chunk).  The result equals the plain
window whatever the chunk size, and the per-key window only sees chunk rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import micros_between

DEFAULT_CHUNK_HOURS = 24 * 7


def time_chunk(ts: str, chunk_hours: int) -> Column:
    """Number of the chunk of ``chunk_hours`` that a time lies in."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(micros_between(epoch, F.col(ts)) / F.lit(chunk_hours * 3_600_000_000))


def neighbour_value(
    df: DataFrame,
    keys: list[str],
    ts: str,
    ties: list[str],
    value: Column,
    out: str,
    following: bool = True,
    chunk_hours: int = DEFAULT_CHUNK_HOURS,
) -> DataFrame:
    """Add ``out``: ``value`` of the next (``following``) or previous row of the same key.

    Rows are ordered by ``ts`` then ``ties``, which must order the rows of a
    key completely.  ``out`` is NULL for the last (or first) row of a key; wrap
    ``value`` in a struct to tell that apart from a NULL value.
    """
    order = [F.col(ts), *[F.col(t) for t in ties]]
    step = F.lead if following else F.lag
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    rows = (
        df.withColumn("_chunk", time_chunk(ts, chunk_hours))
        .withColumn("_value", value)
        .withColumn("_near", step(F.struct(F.col("_value").alias("v"))).over(in_chunk))
    )
    edge = (F.min_by if following else F.max_by)("_value", F.struct(*order))
    chunks = rows.groupBy(*keys, "_chunk").agg(F.struct(edge.alias("v")).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    chunks = chunks.withColumn("_beyond", step("_edge").over(across)).select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate([*keys, "_chunk"])], "_beyond"
    )
    # NULL keys and NULL times form groups of their own, as in a window.
    same = [rows[k].eqNullSafe(chunks[f"_key_{i}"]) for i, k in enumerate([*keys, "_chunk"])]
    condition = same[0]
    for more in same[1:]:
        condition = condition & more
    joined = rows.join(chunks, condition).drop(*[f"_key_{i}" for i in range(len(keys) + 1)])
    near = F.coalesce(F.col("_near"), F.col("_beyond"))
    return joined.withColumn(out, near["v"]).drop("_chunk", "_value", "_near", "_beyond")
