"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import written


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link's ``far`` end, linked to the smallest node next to (or at) its ``near`` end."""
    least = links.groupBy("near").agg(F.min("far").alias("_least"))
    return links.join(least, "near").withColumn("_least", F.least("near", "_least"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Components of an undirected graph: a row (node, component) for each linked node.

    ``links`` has columns ``a`` and ``b``; ``component`` is the smallest node
    reachable.  Each pass links every node's larger neighbours to its smallest
    one, then its smaller neighbours likewise, which halves long chains and
    keeps the number of links; passes end when they change nothing.  The links
    are written to the shared folder after each pass.
    """
    node = links.schema["a"].dataType.simpleString()
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("near"), F.least("a", "b").alias("far"))
    pairs = written(pairs.distinct(), "links")
    state = None
    while True:
        digest = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("near", "far").cast("decimal(38,0)"))).first()
        if state == digest or digest[0] == 0:
            break
        state = digest
        both = pairs.unionByName(pairs.select(F.col("far").alias("near"), F.col("near").alias("far")))
        stars = _to_smallest(both).where("far > near").select(F.col("far").alias("near"), F.col("_least").alias("far"))
        stars = _to_smallest(stars.distinct())
        down = stars.where("far != _least").select(F.col("far").alias("near"), F.col("_least").alias("far"))
        up = stars.select("near", F.col("_least").alias("far"))
        pairs = written(up.unionByName(down).distinct(), "links")
    roots = pairs.select(F.col("far").alias("node")).distinct().withColumn("component", F.col("node"))
    return (
        pairs.select(F.col("near").alias("node"), F.col("far").alias("component"))
        .unionByName(roots)
        .select(F.col("node").cast(node), F.col("component").cast(node))
    )
