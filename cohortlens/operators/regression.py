"""Effects of the recommendation methods, adjusted for differences in learner traits.

Groups can differ in who is in them.  A least-squares fit with a number for each
method and each trait value tells the methods apart at equal traits.  The fit
needs only cross-products: how many learners share two values, and the sums of
their counts.  Spark adds those up; the equations that remain have one row per
distinct value, however many learners there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort import METHOD, with_method
from cohortlens.operators.stats import learner_values

BASELINE = "fixed"
#: The counts that the report's metrics average, and whether learners without rows count as 0.
METRIC_COUNTS = {"retention": "n_launches", "engagement": "n_rows", "CTR": "n_clicks", "mastery_rate": "n_mastered"}
TRAITS = ["platform", "locale", "profile.country", "profile.age_band"]
RESULT = f"metric string, {METHOD} string, n_learners bigint, difference double, std_error double"


def _contrast(gram: np.ndarray, moments: np.ndarray, squares: float, n: int, contrast: np.ndarray) -> tuple[float | None, float | None]:
    """Estimate and standard error of a difference of coefficients; None for what the data leave open."""
    values, vectors = np.linalg.eigh(gram)
    kept = values > values.max(initial=0) * 1e-10
    basis = vectors[:, kept]
    if np.abs(basis @ (basis.T @ contrast) - contrast).max() > 1e-6:
        return None, None
    inverse = (basis / values[kept]) @ basis.T
    solution = inverse @ moments
    freedom = n - int(kept.sum())
    if freedom <= 0:
        return float(contrast @ solution), None
    residual = max(0.0, squares - moments @ solution) / freedom
    return float(contrast @ solution), float(np.sqrt(residual * (contrast @ inverse @ contrast)))


def adjusted_method_effect(cohort: DataFrame, logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per metric and method other than ``fixed``: difference from ``fixed`` at equal traits, with its standard error.

    Each metric is fitted over the learners that the group report averages.
    Trait values are exact text, and NULL is a value like others.  The driver
    solves equations with a row for each distinct value of a method or trait.
    """
    spark = cohort.sparkSession
    traits = with_method(cohort).select(
        F.col("_id").alias("learner_id"),
        F.array(
            F.lit("constant"),
            *[F.concat(F.lit(f"{c}="), F.to_json(F.struct(F.col(c).alias("v")))) for c in [METHOD, *TRAITS]],
        ).alias("values"),
    )
    counts = learner_values(cohort, logs, outcomes).withColumn("n_clicks", F.coalesce("n_clicks", F.lit(0)))
    sums = [
        column
        for metric, c in METRIC_COUNTS.items()
        for column in (
            F.count(c).alias(f"{metric}_n"), F.sum(c).alias(f"{metric}_sum"), F.sum(F.col(c) * F.col(c)).alias(f"{metric}_squares"),
        )
    ]
    # Learners who share all values first become one row; then each pair of their values.
    alike = traits.join(counts.drop(METHOD), "learner_id").groupBy("values").agg(*sums)
    names = [c for c in alike.columns if c != "values"]
    first = alike.select(F.explode("values").alias("a"), "values", *names)
    pairs = first.select("a", F.explode("values").alias("b"), *names).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in names])
    rows = pairs.collect()  # the square of the number of distinct values
    places = {value: i for i, value in enumerate(sorted({r["a"] for r in rows}))}
    # The same text as Spark makes for the method, so that it can be read back.
    methods = {r["value"]: r[METHOD] for r in with_method(cohort).select(
        F.concat(F.lit(f"{METHOD}="), F.to_json(F.struct(F.col(METHOD).alias("v")))).alias("value"), METHOD
    ).distinct().collect()}
    out = []
    for metric in METRIC_COUNTS:
        gram, moments = np.zeros((len(places), len(places))), np.zeros(len(places))
        for r in rows:
            gram[places[r["a"]], places[r["b"]]] = r[f"{metric}_n"]
            if r["a"] == r["b"]:
                moments[places[r["a"]]] = r[f"{metric}_sum"] or 0
        total = next((r for r in rows if r["a"] == r["b"] == "constant"), None)
        base = next((places[v] for v, m in methods.items() if m == BASELINE and gram[places[v], places[v]]), None)
        for value, method in methods.items():
            n = int(gram[places[value], places[value]])
            if method == BASELINE or not n:
                continue
            effect = (None, None)
            if base is not None:
                contrast = np.zeros(len(places))
                contrast[places[value]], contrast[base] = 1, -1
                effect = _contrast(gram, moments, float(total[f"{metric}_squares"]), total[f"{metric}_n"], contrast)
            out.append((metric, method, n, *effect))
    return spark.createDataFrame(out, RESULT)
