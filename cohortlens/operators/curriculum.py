"""Curriculum parsing and checks: outcome keys, assessed activities, hierarchy.

The curriculum is a small CSV (about a hundred and fifty outcomes) that is
edited by hand: keys repeat, some rows only carry the alternative key column,
the comma-separated ``assesses`` lists hold stray white space and trailing
commas, and the ``parent`` links can dangle or form cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import first_nonempty, strip_space

KEY = "outcome_key"
NO_PARENT = "-"


def outcome_key(outcomes: DataFrame):
    """``outcome_id`` if non-empty, else ``outcome_id_alt`` if non-empty, else ''."""
    cols = [F.col(c) for c in ("outcome_id", "outcome_id_alt") if c in outcomes.columns]
    return first_nonempty(*cols)


def keyed_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome rows with their key; rows sharing a key are one outcome."""
    return outcomes.withColumn(KEY, outcome_key(outcomes))


def outcome_items(outcomes: DataFrame, listed_in: str = "assesses") -> DataFrame:
    """Every item that a row lists in a column: (outcome_key, activity_id), repeats kept."""
    items = keyed_outcomes(outcomes).select(KEY, F.explode(F.split(F.col(listed_in), ",")).alias("item"))
    return items.select(KEY, strip_space(F.col("item")).alias("activity_id")).where(
        F.col("activity_id") != ""
    )


def outcome_activities(outcomes: DataFrame) -> DataFrame:
    """Bridge from outcome key to each distinct activity that assesses it."""
    return outcome_items(outcomes).distinct()


def outcome_map(outcomes: DataFrame) -> DataFrame:
    """Per key, the sorted list of assessing activities with repeats as listed."""
    return (
        outcome_items(outcomes)
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_list("activity_id")).alias("activities"))
        .select(
            KEY,
            "activities",
            F.size("activities").cast("long").alias("n_items"),
            F.size(F.array_distinct("activities")).cast("long").alias("n_distinct"),
        )
    )


def outcome_keys(outcomes: DataFrame) -> DataFrame:
    return keyed_outcomes(outcomes).select(KEY).distinct()


def unassessed_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome keys that no activity assesses, with their number of rows."""
    per_key = keyed_outcomes(outcomes).groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    return per_key.join(outcome_activities(outcomes).select(KEY).distinct(), KEY, "left_anti")


def parent_edges(outcomes: DataFrame) -> DataFrame:
    """Distinct (outcome_key, parent) links whose parent is set (not NULL, '' or '-')."""
    parent = F.col("parent")
    return (
        keyed_outcomes(outcomes)
        .where(parent.isNotNull() & (parent != "") & (parent != NO_PARENT))
        .select(KEY, "parent")
        .distinct()
    )


def orphan_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome links whose parent is not an outcome key of the curriculum."""
    keys = outcome_keys(outcomes).withColumnRenamed(KEY, "parent")
    return parent_edges(outcomes).join(keys, "parent", "left_anti").select(KEY, "parent")


def _cut_lineage(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialise an iteration in the cluster's checkpoint folder when one is configured."""
    if spark.sparkContext.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        spark.sparkContext.setCheckpointDir(configured)
    return df.checkpoint()


def outcome_ancestors(outcomes: DataFrame) -> DataFrame:
    """Transitive closure of the parent links with the least distance to each ancestor.

    Breadth-first: each round joins the newest pairs to the edges and keeps
    pairs not seen before.  Every pair is found at its least distance, and the
    loop ends when a round finds nothing new, so cycles terminate: an outcome
    on a cycle becomes its own ancestor at the cycle's length.
    """
    spark = outcomes.sparkSession
    edges = parent_edges(outcomes).select(
        F.col(KEY).alias("via"), F.col("parent").alias("next")
    )
    found = edges.select(F.col("via").alias(KEY), F.col("next").alias("ancestor"), F.lit(1).alias("distance"))
    frontier = found
    distance = 1
    while frontier.limit(1).count() > 0:
        distance += 1
        step = (
            frontier.select(KEY, F.col("ancestor").alias("via"))
            .join(edges, "via")
            .select(KEY, F.col("next").alias("ancestor"), F.lit(distance).alias("distance"))
            .distinct()
        )
        frontier = _cut_lineage(step.join(found.select(KEY, "ancestor"), [KEY, "ancestor"], "left_anti"), spark)
        found = _cut_lineage(found.unionByName(frontier), spark)
    return found.select(KEY, "ancestor", F.col("distance").cast("int"))


def outcome_depth(outcomes: DataFrame) -> DataFrame:
    """Per outcome key: ancestor count, depth, and whether its chain is circular or broken."""
    keys = outcome_keys(outcomes)
    ancestors = outcome_ancestors(outcomes)
    known = keys.select(F.col(KEY).alias("ancestor"), F.lit(True).alias("is_key"))
    flagged = ancestors.join(known, "ancestor", "left")
    per_key = flagged.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_ancestors"),
        F.max("distance").alias("depth"),
        F.max(F.col("ancestor") == F.col(KEY)).alias("in_cycle"),
        F.max(F.col("is_key").isNull()).alias("dangling"),
    )
    return keys.join(per_key, KEY, "left").select(
        KEY,
        F.coalesce("n_ancestors", F.lit(0).cast("long")).alias("n_ancestors"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"),
        F.coalesce("dangling", F.lit(False)).alias("dangling"),
    )


# DuckDB SQL over the stored tables, used by the tests as an independent check.
# White space as Unicode defines it, in RE2 syntax.
_SQL_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

OUTCOME_CTE = f"""
keyed_outcomes AS (
  SELECT *, coalesce(nullif(outcome_id, ''), nullif(outcome_id_alt, ''), '') AS outcome_key
  FROM outcomes),
outcome_items AS (
  SELECT * FROM (
    SELECT outcome_key,
           regexp_replace(item, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') AS activity_id
    FROM (SELECT outcome_key, unnest(string_split(assesses, ',')) AS item FROM keyed_outcomes))
  WHERE activity_id <> ''),
outcome_pairs AS (SELECT DISTINCT outcome_key, activity_id FROM outcome_items),
promoted_pairs AS (
  SELECT DISTINCT outcome_key, regexp_replace(item, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') AS activity_id
  FROM (SELECT outcome_key, unnest(string_split(promotes, ',')) AS item FROM keyed_outcomes)
  WHERE regexp_replace(item, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g') <> ''),
outcome_edges AS (
  SELECT DISTINCT outcome_key, parent FROM keyed_outcomes
  WHERE parent IS NOT NULL AND parent <> '' AND parent <> '-')
"""

OUTCOME_ACTIVITIES_SQL = f"WITH {OUTCOME_CTE} SELECT * FROM outcome_pairs"

OUTCOME_MAP_SQL = f"""
WITH {OUTCOME_CTE}
SELECT outcome_key, list_sort(list(activity_id)) AS activities, count(*) AS n_items,
       count(DISTINCT activity_id) AS n_distinct
FROM outcome_items GROUP BY 1
"""

UNASSESSED_OUTCOMES_SQL = f"""
WITH {OUTCOME_CTE}
SELECT outcome_key, count(*) AS n_rows FROM keyed_outcomes
WHERE outcome_key NOT IN (SELECT outcome_key FROM outcome_pairs) GROUP BY 1
"""

ORPHAN_OUTCOMES_SQL = f"""
WITH {OUTCOME_CTE}
SELECT outcome_key, parent FROM outcome_edges
WHERE parent NOT IN (SELECT outcome_key FROM keyed_outcomes)
"""

ANCESTORS_CTE = """
walk(outcome_key, ancestor, distance) AS (
  SELECT outcome_key, parent, 1 FROM outcome_edges
  UNION
  SELECT w.outcome_key, e.parent, w.distance + 1
  FROM walk w JOIN outcome_edges e ON w.ancestor = e.outcome_key
  WHERE w.distance <= (SELECT count(*) FROM outcome_edges)),
ancestors AS (
  SELECT outcome_key, ancestor, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2)
"""

OUTCOME_ANCESTORS_SQL = f"WITH RECURSIVE {OUTCOME_CTE}, {ANCESTORS_CTE} SELECT * FROM ancestors"

OUTCOME_DEPTH_SQL = f"""
WITH RECURSIVE {OUTCOME_CTE}, {ANCESTORS_CTE},
keys AS (SELECT DISTINCT outcome_key FROM keyed_outcomes)
SELECT k.outcome_key, count(a.ancestor) AS n_ancestors,
       CAST(coalesce(max(a.distance), 0) AS INTEGER) AS depth,
       coalesce(bool_or(a.ancestor = k.outcome_key), false) AS in_cycle,
       coalesce(bool_or(a.ancestor IS NOT NULL
                        AND a.ancestor NOT IN (SELECT outcome_key FROM keys)), false) AS dangling
FROM keys k LEFT JOIN ancestors a ON a.outcome_key = k.outcome_key
GROUP BY 1
"""
