"""From opening the app to a passed quiz: how many learners get how far.

A learner launches the app, clicks a recommended item, attempts that item and
passes it, each at or after the step before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score, sql_score
from cohortlens.operators.activity import MEMBER_CLICKS_CTE, clicked_item
from cohortlens.operators.cohort import METHOD, group_size
from cohortlens.operators.joins import salted_join
from cohortlens.operators.logs import LAUNCH
from cohortlens.operators.metrics import attach_method

STAGES = (1, 2, 3, 4)


def learner_stages(logs: DataFrame) -> DataFrame:
    """The furthest stage of each learner who launched the app.

    For a learner and item only the earliest click after the first launch and
    the latest attempt matter.  Clicks meet launches in a join that spreads busy
    learners over many tasks.
    """
    timed = logs.where(F.col("learner_id").isNotNull() & F.col("ts").isNotNull())
    launches = timed.where(F.col("activity_id") == LAUNCH).groupBy("learner_id").agg(F.min("ts").alias("launched"))
    clicks = timed.select("learner_id", clicked_item(timed).alias("item"), "ts").where(F.col("item").isNotNull())
    clicked = (
        salted_join(clicks, launches, "learner_id", ["item", "ts"])
        .where(F.col("ts") >= F.col("launched"))
        .groupBy("learner_id", "item")
        .agg(F.min("ts").alias("clicked"))
    )
    scores = timed.select("learner_id", F.col("activity_id").alias("item"), "ts", json_score("value").alias("score"))
    attempts = scores.where(F.col("score").isNotNull() & F.col("item").isNotNull()).groupBy("learner_id", "item").agg(
        F.max("ts").alias("attempted"), F.max(F.when(F.col("score") > 0, F.col("ts"))).alias("passed")
    )
    stage = (
        F.when(F.col("passed") >= F.col("clicked"), 4).when(F.col("attempted") >= F.col("clicked"), 3).otherwise(2)
    )
    reached = clicked.join(attempts, ["learner_id", "item"], "left").select("learner_id", stage.alias("stage"))
    every = launches.select("learner_id", F.lit(1).alias("stage")).unionByName(reached)
    return every.groupBy("learner_id").agg(F.max("stage").alias("stage"))


def recommendation_funnel(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Per method and stage (1 launch, 2 click, 3 attempt, 4 pass): learners who got there, and their share.

    All four stages have a row for every method with learners.  Rows without an
    event time are left out; a repeated or late row changes nothing.
    """
    reached = attach_method(learner_stages(logs), cohort).groupBy(METHOD).agg(
        *[F.count_if(F.col("stage") >= s).alias(f"stage_{s}") for s in STAGES]
    )
    steps = F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(f"stage_{s}", F.lit(0).cast("bigint")).alias("n")) for s in STAGES])
    return group_size(cohort).join(reached, METHOD, "left").select(METHOD, "group_size", F.inline(steps)).select(
        METHOD, "stage", F.col("n").alias("n_learners"), (F.col("n") / F.col("group_size")).alias("share")
    )


# DuckDB SQL over the stored tables, used by the tests as an independent check.
RECOMMENDATION_FUNNEL_SQL = f"""
WITH {MEMBER_CLICKS_CTE},
launched AS (SELECT learner_id, min(ts) AS at FROM member_logs WHERE activity_id = 'launch' AND ts IS NOT NULL GROUP BY 1),
clicked AS (SELECT DISTINCT c.learner_id, c.item, c.ts AS at FROM member_clicks c JOIN launched l
            ON c.learner_id = l.learner_id AND c.ts >= l.at),
attempted AS (SELECT DISTINCT r.learner_id, {sql_score('r.value')} > 0 AS passed FROM member_logs r JOIN clicked c
              ON r.learner_id = c.learner_id AND r.activity_id = c.item AND r.ts >= c.at WHERE {sql_score('r.value')} IS NOT NULL),
reached AS (SELECT learner_id, 1 AS stage FROM launched UNION SELECT learner_id, 2 FROM clicked
            UNION SELECT learner_id, 3 FROM attempted UNION SELECT learner_id, 4 FROM attempted WHERE passed),
sizes AS (SELECT recommendation_method, count(*) AS n FROM cohort WHERE recommendation_method IS NOT NULL GROUP BY 1)
SELECT s.recommendation_method, CAST(g.stage AS INTEGER) AS stage, count(r.learner_id) AS n_learners, count(r.learner_id) / any_value(s.n) AS share
FROM sizes s CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS stage) g
LEFT JOIN (SELECT r.*, c.recommendation_method AS m FROM reached r JOIN cohort c ON c._id = r.learner_id) r
  ON r.m = s.recommendation_method AND r.stage = g.stage
GROUP BY 1, 2
"""
