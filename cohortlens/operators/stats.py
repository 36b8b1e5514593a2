"""Statistics that compare recommendation methods.

Per-learner values come from the fused report plan, so every statistic reads
the logs once.  Moments are computed with Spark's one-pass aggregates; the
bootstrap uses Poisson weights so that each replicate is one more grouping
key instead of a resampled copy of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort import METHOD, with_method
from cohortlens.operators.metrics import MEMBER_ROWS_CTE
from cohortlens.plans.report import learner_activity, learner_summary

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959964


def learner_values(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every cohort learner with a method and their per-learner report values (NULL if none)."""
    summary = learner_summary(learner_activity(logs), outcomes)
    member = with_method(cohort).select(F.col("_id").alias("learner_id"), METHOD)
    return member.join(summary, "learner_id", "left")


def engagement_counts(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Log rows per cohort learner with at least one row, with the learner's method."""
    per_learner = (
        logs.where(F.col("learner_id").isNotNull())
        .groupBy("learner_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    member = with_method(cohort).select(F.col("_id").alias("learner_id"), METHOD)
    return per_learner.join(member, "learner_id")


def engagement_moments(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Per method: learners, mean and sample variance of their log-row counts."""
    return engagement_counts(cohort, logs).groupBy(METHOD).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("n_rows").alias("mean"),
        F.var_samp("n_rows").alias("var"),
    )


def engagement_confidence_intervals(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Mean engagement per method with a 95% normal-approximation interval (n >= 2)."""
    m = engagement_moments(cohort, logs).where(F.col("n") >= 2)
    se = F.sqrt(F.col("var") / F.col("n"))
    return m.select(
        METHOD,
        "n",
        F.col("mean").alias("engagement"),
        se.alias("se"),
        (F.col("mean") - Z_95 * se).alias("lower"),
        (F.col("mean") + Z_95 * se).alias("upper"),
    )


def engagement_welch_test(cohort: DataFrame, logs: DataFrame) -> DataFrame:
    """Welch's t statistic and degrees of freedom for every pair of methods a < b.

    The pairing runs on the per-method moments, one row per method.
    """
    m = engagement_moments(cohort, logs).where(F.col("n") >= 2)
    a = m.select(*[F.col(c).alias(f"{c}_a") for c in m.columns])
    b = m.select(*[F.col(c).alias(f"{c}_b") for c in m.columns])
    pairs = a.join(b, F.col(f"{METHOD}_a") < F.col(f"{METHOD}_b"))
    qa = F.col("var_a") / F.col("n_a")
    qb = F.col("var_b") / F.col("n_b")
    root = F.sqrt(qa + qb)
    diff = F.col("mean_a") - F.col("mean_b")
    df_den = F.pow(qa, 2) / (F.col("n_a") - 1) + F.pow(qb, 2) / (F.col("n_b") - 1)
    return pairs.select(
        F.col(f"{METHOD}_a").alias("method_a"),
        F.col(f"{METHOD}_b").alias("method_b"),
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        diff.alias("diff"),
        F.when(root != 0, diff / root).alias("t"),
        F.when(df_den != 0, F.pow(qa + qb, 2) / df_den).alias("df"),
    )


def approx_engagement_quantiles(cohort: DataFrame, logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of log rows per active learner, per method.

    ``percentile_approx`` keeps a mergeable summary per partition; its rank
    error is at most 1/``accuracy`` of the learners.
    """
    q = F.percentile_approx("n_rows", [0.5, 0.9, 0.99], accuracy)
    return (
        engagement_counts(cohort, logs)
        .groupBy(METHOD)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            METHOD,
            "n",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def _poisson_one(u):
    """Inverse CDF of Poisson(1) at a uniform ``u``.

    Greater weights than 12 are less likely than the spacing of ``u``, 2**-30.
    """
    import math

    expr = None
    cumulative = 0.0
    for k in range(12):
        cumulative += math.exp(-1.0) / math.factorial(k)
        expr = (F.when if expr is None else expr.when)(u < F.lit(cumulative), F.lit(k))
    return expr.otherwise(F.lit(12))


def metric_bootstrap_intervals(
    cohort: DataFrame,
    logs: DataFrame,
    outcomes: DataFrame,
    replicates: int = 200,
    seed: int = 7,
    level: float = 0.95,
) -> DataFrame:
    """Bootstrap percentile intervals for every report metric per method, resampling learners.

    Poisson bootstrap: in replicate b each learner carries a weight drawn from
    Poisson(1), derived from a hash of (seed, b, learner id) so that reruns and
    retried tasks give the same weights.  A replicate's metric is the weighted
    version of the report formula; the interval is the pair of percentiles of
    the replicate values at (1 - level) / 2 and (1 + level) / 2.  A replicate
    whose weights leave a metric undefined (no weight at all) is skipped for
    that metric; ``n_replicates`` counts the replicates used.
    """
    values = learner_values(cohort, logs, outcomes)
    reps = values.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b"))
    bits = F.xxhash64(F.lit(seed), F.col("b"), F.col("learner_id"))
    u = (F.pmod(bits, F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)
    w = _poisson_one(u).cast("double")
    reps = reps.withColumn("w", w)

    def weighted_mean(col: str):
        num = F.sum(F.col("w") * F.col(col))
        den = F.sum(F.when(F.col(col).isNotNull(), F.col("w")))
        # 0 where no learner of the method contributes; NULL where those who do have no weight.
        return F.when(F.count(col) == 0, F.lit(0.0)).otherwise(num / F.when(den > 0, den))

    per_rep = reps.groupBy(METHOD, "b").agg(
        F.sum("w").alias("group_size"),
        weighted_mean("n_launches").alias("retention"),
        weighted_mean("n_rows").alias("engagement"),
        (F.coalesce(F.sum(F.col("w") * F.col("n_clicks")), F.lit(0.0)) / F.when(F.sum("w") > 0, F.sum("w"))).alias("CTR"),
        weighted_mean("n_mastered").alias("mastery_rate"),
    )
    metrics = ["group_size", "retention", "engagement", "CTR", "mastery_rate"]
    long = per_rep.select(
        METHOD,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])
        ).alias("m"),
    ).select(METHOD, "m.metric", "m.v")
    lo, hi = (1 - level) / 2, (1 + level) / 2
    intervals = long.groupBy(METHOD, "metric").agg(
        F.percentile("v", F.lit(lo)).alias("lower"),
        F.percentile("v", F.lit(hi)).alias("upper"),
        F.count("v").alias("n_replicates"),
    )
    point = values.groupBy(METHOD).agg(
        F.count(F.lit(1)).cast("double").alias("group_size"),
        F.coalesce(F.avg("n_launches"), F.lit(0.0)).alias("retention"),
        F.coalesce(F.avg("n_rows"), F.lit(0.0)).alias("engagement"),
        (F.coalesce(F.sum("n_clicks"), F.lit(0)) / F.count(F.lit(1))).alias("CTR"),
        F.coalesce(F.avg("n_mastered"), F.lit(0.0)).alias("mastery_rate"),
    )
    point_long = point.select(
        METHOD,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("estimate")) for m in metrics])
        ).alias("m"),
    ).select(METHOD, "m.metric", "m.estimate")
    return point_long.join(intervals, [METHOD, "metric"]).select(
        METHOD, "metric", "estimate", "lower", "upper", "n_replicates"
    )


# DuckDB SQL over the stored tables, used by the tests as an independent check.
_MOMENTS_CTE = f"""
{MEMBER_ROWS_CTE},
counts AS (SELECT recommendation_method, learner_id, count(*) AS n_rows FROM member_rows GROUP BY 1, 2),
moments AS (SELECT recommendation_method, count(*) AS n, avg(n_rows) AS mean, var_samp(n_rows) AS var
            FROM counts GROUP BY 1 HAVING count(*) >= 2)
"""

ENGAGEMENT_CONFIDENCE_INTERVALS_SQL = f"""
WITH {_MOMENTS_CTE}
SELECT recommendation_method, n, mean AS engagement, sqrt(var / n) AS se,
       mean - {Z_95} * sqrt(var / n) AS lower, mean + {Z_95} * sqrt(var / n) AS upper
FROM moments
"""

ENGAGEMENT_WELCH_TEST_SQL = f"""
WITH {_MOMENTS_CTE},
pairs AS (SELECT a.recommendation_method AS method_a, b.recommendation_method AS method_b,
                 a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b,
                 a.var / a.n AS qa, b.var / b.n AS qb
          FROM moments a JOIN moments b ON a.recommendation_method < b.recommendation_method)
SELECT method_a, method_b, n_a, n_b, mean_a, mean_b, mean_a - mean_b AS diff,
       CASE WHEN sqrt(qa + qb) <> 0 THEN (mean_a - mean_b) / sqrt(qa + qb) END AS t,
       CASE WHEN qa * qa / (n_a - 1) + qb * qb / (n_b - 1) <> 0
            THEN (qa + qb) * (qa + qb) / (qa * qa / (n_a - 1) + qb * qb / (n_b - 1)) END AS df
FROM pairs
"""
