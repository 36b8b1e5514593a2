"""Collaborative filtering over best scores, and item-to-item similarity of activities.

Both work on the learner-by-activity best-score table, which has one row per
(learner, activity) however active a learner is, so a very active learner
contributes at most one row per activity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.jobs.storage import staged
from cohortlens.operators.cohort import METHOD
from cohortlens.operators.scores import BEST_SCORES_CTE, best_scores

# Positive (learner, activity) rows per task, about, and activities that it counts at a time.
BLOCK_ROWS = 50_000
TILE_ACTIVITIES = 256


def dense_ids(df: DataFrame, col: str, id_col: str, buckets: int | None = None) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 without collecting them anywhere.

    Values are hashed into buckets, numbered inside each bucket by a window,
    and shifted by the sizes of the preceding buckets (a table of ``buckets``
    rows).  By default there are four buckets per core of the cluster, so each
    window sorts a small share of the values.
    """
    if buckets is None:
        buckets = max(64, 4 * df.sparkSession.sparkContext.defaultParallelism)
    values = df.select(col).distinct().withColumn("bucket", F.pmod(F.xxhash64(col), F.lit(buckets)))
    numbered = values.withColumn("local", F.row_number().over(Window.partitionBy("bucket").orderBy(col)) - 1)
    sizes = values.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.withColumn(
        "offset",
        F.sum("size").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("bucket", F.coalesce("offset", F.lit(0)).alias("offset"))
    return numbered.join(F.broadcast(offsets), "bucket").select(
        col, (F.col("offset") + F.col("local")).cast("int").alias(id_col)
    )


@dataclass
class CFModel:
    """A fitted ALS model with its learner and activity numbering."""

    model: ALSModel
    users: DataFrame
    items: DataFrame
    ratings: DataFrame


def fit_cf_model(logs: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 17) -> CFModel:
    """Train ALS on (learner, activity, best score); the ratings are staged once for the iterations."""
    best = best_scores(logs).select("learner_id", "activity_id", "best_score")
    users = dense_ids(best, "learner_id", "user")
    items = dense_ids(best, "activity_id", "item")
    ratings = staged(best.join(users, "learner_id").join(items, "activity_id"))
    model = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
        userCol="user", itemCol="item", ratingCol="best_score",
        coldStartStrategy="drop", nonnegative=True,
    ).fit(ratings)
    return CFModel(model, users, items, ratings)


def popular_activities(ratings: DataFrame, k: int) -> DataFrame:
    """The ``k`` activities that most learners have a score on, with their mean best score."""
    return (
        ratings.groupBy("activity_id")
        .agg(F.count(F.lit(1)).alias("learners"), F.avg("best_score").alias("predicted_score"))
        .orderBy(F.desc("learners"), "activity_id")
        .limit(k)
    )


def cf_recommendations(cohort: DataFrame, logs: DataFrame, k: int = 10, cf: CFModel | None = None) -> DataFrame:
    """Recommend ``k`` unattempted activities to every cohort learner, or all that they have left.

    The ALS model ranks the activities for learners with a best score.  A learner
    with n scores needs the n + ``k`` best to have ``k`` left, so learners are
    scored in groups by the power of two above their number of scores.  Learners
    without any score have no factors; they get the most popular activities,
    with the mean best score as the prediction.
    """
    cf = cf or fit_cf_model(logs)
    learners = cohort.select(F.col("_id").alias("learner_id"), METHOD)
    scored = staged(
        cf.ratings.groupBy("learner_id", "user")
        .agg(F.collect_set("item").alias("attempted"))
        .join(learners, "learner_id")
        .withColumn("ask", F.pow(F.lit(2), F.ceil(F.log2(F.size("attempted")))).cast("int"))
    )
    place = F.struct((-F.col("learners")).alias("order"), "activity_id", "predicted_score")
    popular = popular_activities(cf.ratings, k).agg(F.sort_array(F.collect_list(place))).scalar()  # k entries
    found = (
        learners.join(scored.select("learner_id"), "learner_id", "left_anti")
        .select("learner_id", METHOD, F.posexplode(popular).alias("place", "best"))
        .select("learner_id", METHOD, (F.col("place") + 1).alias("rank"), "best.activity_id", "best.predicted_score")
    )
    for (ask,) in scored.select("ask").distinct().orderBy("ask").collect():  # powers of two
        group = scored.where(F.col("ask") == ask)
        best = cf.model.recommendForUserSubset(group, k + ask).join(group, "user")
        left = F.filter("recommendations", lambda r: ~F.array_contains("attempted", r["item"]))
        ranked = best.select("learner_id", METHOD, F.posexplode(F.slice(left, 1, k)).alias("place", "best"))
        found = found.unionByName(
            ranked.join(cf.items, F.col("best.item") == cf.items["item"]).select(
                "learner_id",
                METHOD,
                (F.col("place") + 1).alias("rank"),
                "activity_id",
                F.col("best.rating").cast("double").alias("predicted_score"),
            )
        )
    return found


def activity_similarity(
    logs: DataFrame, block_rows: int = BLOCK_ROWS, tile_activities: int = TILE_ACTIVITIES
) -> DataFrame:
    """Cosine similarity of activities over learners whose best score on both is above 0.

    Learners are split into blocks of about ``block_rows`` positive rows, one task
    each, so every row is shuffled once however many activities there are.  The
    task counts common learners for ``tile_activities`` activities at a time,
    which bounds its memory, and the counts are summed per activity pair over the
    blocks.  No row is emitted per pair of one learner's activities.
    """

    def common_learners(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined here so that it is shipped to the Python workers by value.
        block = pd.concat(parts)
        names, activity = np.unique(block["activity_id"].to_numpy(), return_inverse=True)
        learner = np.unique(block["learner_id"].to_numpy(), return_inverse=True)[1]
        order = np.argsort(activity, kind="stable")
        activity, learner = activity[order], learner[order]
        for first in range(0, len(names), tile_activities):
            start, end = np.searchsorted(activity, (first, first + tile_activities))
            inside, place = np.unique(learner[start:end], return_inverse=True)
            scored = np.zeros((len(inside), tile_activities), dtype=np.uint8)
            scored[place, activity[start:end] - first] = 1
            # Rows of the tile's learners, from the tile on: earlier activities had their turn.
            rows = start + np.flatnonzero(np.isin(learner[start:], inside))
            seconds, cuts = np.unique(activity[rows], return_index=True)
            of_learner = scored[np.searchsorted(inside, learner[rows])]
            counts = np.add.reduceat(of_learner, cuts, axis=0, dtype=np.int64)
            b, a = np.nonzero(counts)
            later = seconds[b] > first + a
            a, b = a[later], b[later]
            yield pd.DataFrame({"activity_a": names[first + a], "activity_b": names[seconds[b]], "n": counts[b, a]})

    positive = staged(best_scores(logs).where(F.col("best_score") > 0).select("learner_id", "activity_id"))
    sizes = positive.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_learners"))
    blocks = max(1, -(-positive.count() // block_rows))
    pairs = (
        positive.groupBy(F.pmod(F.xxhash64("learner_id"), F.lit(blocks)).alias("block"))
        .applyInPandas(common_learners, "activity_a string, activity_b string, n long")
        .groupBy("activity_a", "activity_b")
        .agg(F.sum("n").alias("n_common"))
    )
    size_a = sizes.select(F.col("activity_id").alias("activity_a"), F.col("n_learners").alias("n_a"))
    size_b = sizes.select(F.col("activity_id").alias("activity_b"), F.col("n_learners").alias("n_b"))
    return (
        pairs.join(size_a, "activity_a")
        .join(size_b, "activity_b")
        .select(
            "activity_a",
            "activity_b",
            "n_common",
            (F.col("n_common") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("cosine"),
        )
    )


# DuckDB SQL over the stored tables, used by the tests as an independent check:
# the brute-force self-join of each learner's positive activities.
ACTIVITY_SIMILARITY_SQL = f"""
WITH {BEST_SCORES_CTE},
positive AS (SELECT learner_id, activity_id FROM best_scores WHERE best_score > 0),
sizes AS (SELECT activity_id, count(*) AS n FROM positive GROUP BY 1)
SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS n_common,
       count(*) / sqrt(sa.n * sb.n) AS cosine
FROM positive a JOIN positive b ON a.learner_id = b.learner_id AND a.activity_id < b.activity_id
JOIN sizes sa ON sa.activity_id = a.activity_id JOIN sizes sb ON sb.activity_id = b.activity_id
GROUP BY 1, 2, sa.n, sb.n
"""
