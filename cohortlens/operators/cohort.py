"""Learner cleaning: flag coercion, duplicate keys and the experiment cohort.

The learner export is loosely typed and re-exported over time, so one ``_id``
can appear several times.  Verbatim repeats collapse to one row; an ``_id``
whose rows disagree in any column cannot be attributed to one method and is
left out of the cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import lenient_int, sql_lenient_int

METHOD = "recommendation_method"
FLAG_FIELDS = ("selected", "launch_count")


def require_method_column(learners: DataFrame) -> None:
    """Fail while the plan is built when learners carry no method column."""
    if METHOD not in learners.columns:
        raise KeyError(f"learners have no '{METHOD}' column")


def raw_field(df: DataFrame, name: str) -> Column:
    """A loosely typed field, or NULL (absent) when the export has no such column."""
    if name in df.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast("string")


def coerce_learner_fields(learners: DataFrame) -> DataFrame:
    """Every learner row with its raw flag texts and their lenient integer values."""
    return learners.select(
        F.col("_id").cast("string").alias("_id"),
        raw_field(learners, "selected").alias("selected_raw"),
        lenient_int(raw_field(learners, "selected")).alias("selected"),
        raw_field(learners, "launch_count").alias("launch_count_raw"),
        lenient_int(raw_field(learners, "launch_count")).alias("launch_count"),
    )


def consistent_learners(learners: DataFrame) -> DataFrame:
    """One row per ``_id`` whose rows all agree; ``_id``s with conflicting rows vanish.

    A single aggregation keyed by ``_id`` keeps the least and the greatest row;
    they are equal exactly when every row of the key is the same.  Partial
    aggregation runs before the shuffle, so a key repeated many times costs one
    row per input partition.
    """
    others = [c for c in learners.columns if c != "_id"]
    if not others:
        return learners.select(F.col("_id").cast("string").alias("_id")).distinct()
    row = F.struct(*others)
    grouped = learners.groupBy(F.col("_id").cast("string").alias("_id")).agg(
        F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    return grouped.where(F.col("lo").eqNullSafe(F.col("hi"))).select("_id", "lo.*")


def clean_cohort(learners: DataFrame) -> DataFrame:
    """The experiment cohort: consistent learners whose coerced ``selected`` is 0.

    ``selected`` and ``launch_count`` become integers (``launch_count`` is 0
    when the export has none); the method and every other column pass through
    unchanged, null and odd spellings included.
    """
    require_method_column(learners)
    base = consistent_learners(learners)
    coerced = {name: lenient_int(raw_field(base, name)) for name in FLAG_FIELDS}
    cols = []
    for c in base.columns:
        cols.append(coerced[c].alias(c) if c in coerced else F.col(c))
    if "selected" not in base.columns:
        cols.insert(2, coerced["selected"].alias("selected"))
    if "launch_count" not in base.columns:
        cols.insert(3, coerced["launch_count"].alias("launch_count"))
    return base.select(*cols).where(F.col("selected") == 0)


def duplicate_learner_keys(learners: DataFrame) -> DataFrame:
    """``_id``s found in two or more rows: row count, distinct rows, and whether they conflict."""
    rows = learners.groupBy(*learners.columns).agg(F.count(F.lit(1)).alias("k"))
    return (
        rows.groupBy(F.col("_id").cast("string").alias("_id"))
        .agg(F.sum("k").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_distinct") > 1)
    )


def with_method(cohort: DataFrame) -> DataFrame:
    """Cohort learners that belong to a group: a non-null method, compared as exact text."""
    return cohort.where(F.col(METHOD).isNotNull())


def group_size(cohort: DataFrame) -> DataFrame:
    """Number of cohort learners per non-null recommendation method."""
    return with_method(cohort).groupBy(METHOD).agg(F.count(F.lit(1)).alias("group_size"))


def sample_ratio_check(cohort: DataFrame) -> DataFrame:
    """Chi-square contributions of each method against an even split of the cohort."""
    sizes = with_method(cohort).groupBy(METHOD).agg(F.count(F.lit(1)).alias("n_learners"))
    totals = sizes.agg(F.sum("n_learners").alias("N"), F.count(F.lit(1)).alias("k"))
    total_n = totals.select("N").scalar()
    expected = totals.select(F.col("N") / F.col("k")).scalar()
    return sizes.select(
        METHOD,
        "n_learners",
        (F.col("n_learners") / total_n).alias("share"),
        expected.alias("expected"),
        (F.pow(F.col("n_learners") - expected, 2) / expected).alias("contribution"),
    )


# DuckDB SQL over the stored tables, used by the tests as an independent check.

COHORT_CTE = f"""
distinct_learners AS (SELECT DISTINCT * FROM learners),
consistent_learners AS (
  SELECT * FROM distinct_learners
  WHERE _id IN (SELECT _id FROM distinct_learners GROUP BY _id HAVING count(*) = 1)),
cohort AS (
  SELECT * FROM (
    SELECT _id, recommendation_method, {sql_lenient_int('selected')} AS selected,
           {sql_lenient_int('launch_count')} AS launch_count,
           created_at, locale, platform, tags, profile
    FROM consistent_learners) WHERE selected = 0)
"""

CLEAN_COHORT_SQL = f"WITH {COHORT_CTE} SELECT * FROM cohort"

COERCE_LEARNER_FIELDS_SQL = f"""
SELECT _id, selected AS selected_raw, {sql_lenient_int('selected')} AS selected,
       launch_count AS launch_count_raw, {sql_lenient_int('launch_count')} AS launch_count
FROM learners
"""

DUPLICATE_LEARNER_KEYS_SQL = """
SELECT _id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS k FROM learners GROUP BY ALL)
GROUP BY _id HAVING sum(k) > 1
"""

GROUP_SIZE_SQL = f"""
WITH {COHORT_CTE}
SELECT recommendation_method, count(*) AS group_size
FROM cohort WHERE recommendation_method IS NOT NULL GROUP BY 1
"""

SAMPLE_RATIO_CHECK_SQL = f"""
WITH {COHORT_CTE},
sizes AS (SELECT recommendation_method, count(*) AS n_learners FROM cohort
          WHERE recommendation_method IS NOT NULL GROUP BY 1),
totals AS (SELECT CAST(sum(n_learners) AS DOUBLE) AS n, count(*) AS k FROM sizes)
SELECT recommendation_method, n_learners, n_learners / n AS share, n / k AS expected,
       (n_learners - n / k) * (n_learners - n / k) / (n / k) AS contribution
FROM sizes, totals
"""
