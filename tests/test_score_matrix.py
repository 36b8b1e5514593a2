"""The wide score matrix unpivots back to the best scores, with 0 in every other cell."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortlens.operators.scores import best_scores, score_matrix
from cohortlens.sources.tables import Tables

from .conftest import folder


def test_score_matrix_round_trips_to_best_scores(spark):
    logs = Tables(spark, folder("sf0.01")).logs
    best = best_scores(logs).select("learner_id", "activity_id", "best_score")
    activities = sorted(r[0] for r in best.select("activity_id").distinct().collect())
    wide = score_matrix(logs, activities)
    long = wide.unpivot("learner_id", activities, "activity_id", "cell")
    assert long.count() == wide.count() * len(activities)
    assert wide.count() == best.select("learner_id").distinct().count()
    joined = long.join(best, ["learner_id", "activity_id"], "left")
    mismatched = joined.where(F.coalesce("best_score", F.lit(0.0)) != F.col("cell"))
    assert mismatched.count() == 0
    assert joined.where(F.col("best_score").isNotNull()).count() == best.count()


def test_sparse_rows_hold_the_best_scores_of_any_number_of_activities(spark):
    # Made-up scores of one learner on more activities than a wide table could have columns.
    rows = [("a", f"quiz{i}", str(i % 7)) for i in range(12_000)] + [("b", "quiz1", "3"), ("b", "quiz1", "5")]
    logs = spark.createDataFrame(rows, "learner_id string, activity_id string, value string")
    found = {r["learner_id"]: r["scores"] for r in score_matrix(logs).collect()}
    assert len(found["a"]) == 12_000 and found["a"]["quiz13"] == 6.0
    assert found["b"] == {"quiz1": 5.0}
