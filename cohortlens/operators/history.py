"""Learner change feed: merge it into the learners table and keep a versioned history.

A change is an ``upsert`` or ``delete`` (any case) of one ``_id`` at
``changed_at``; changes with another or no ``op`` are ignored.  Several
changes can share a timestamp, so one is chosen deterministically: a delete
wins, else the greatest by (source, recommendation_method, selected,
launch_count) in code-point order with NULL lowest.  That is exactly the
maximum of the struct below under Spark's struct ordering, so the choice is a
plain aggregate with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import micros_between
from cohortlens.operators.cohort import METHOD, consistent_learners
from cohortlens.operators.ordering import neighbour_value, time_chunk

CHANGED_FIELDS = ["recommendation_method", "selected", "launch_count"]


def counted_changes(updates: DataFrame) -> DataFrame:
    """Changes whose op is upsert or delete in any case, with a delete flag."""
    op = F.lower(F.col("op"))
    return updates.where(op.isin("upsert", "delete")).select(
        F.col("_id").cast("string").alias("_id"),
        "changed_at",
        (op == "delete").alias("is_delete"),
        "source",
        *[F.col(c).cast("string").alias(c) for c in CHANGED_FIELDS],
    )


def _ranking(prefix: list[str]) -> Column:
    return F.struct(*prefix, "is_delete", "source", *CHANGED_FIELDS)


def changes_per_time(updates: DataFrame) -> DataFrame:
    """One change per (_id, changed_at), chosen by the tie rule."""
    chosen = counted_changes(updates).groupBy("_id", "changed_at").agg(
        F.max(_ranking([])).alias("c")
    )
    return chosen.select("_id", "changed_at", "c.is_delete", "c.source", *[f"c.{c}" for c in CHANGED_FIELDS])


def latest_changes(updates: DataFrame) -> DataFrame:
    """The latest counted change per _id (ties within its changed_at by the tie rule)."""
    latest = counted_changes(updates).groupBy("_id").agg(F.max(_ranking(["changed_at"])).alias("c"))
    return latest.select(
        "_id", "c.changed_at", "c.is_delete", *[f"c.{c}" for c in CHANGED_FIELDS]
    )


def learner_upsert(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest change per _id to the learners table.

    The base is the consistent learners (verbatim repeats once, conflicting
    _ids left out).  A delete removes the learner; an upsert replaces method,
    selected and launch_count (NULL included) and keeps the other columns,
    NULL for learners not in the base; ``updated_at`` is the change time, NULL
    for learners without changes.  When the base already carries
    ``updated_at`` (a table written by an earlier merge), only changes newer
    than it apply, so merging the same feed again changes nothing.
    """
    base = consistent_learners(learners)
    if "updated_at" not in base.columns:
        base = base.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    change = latest_changes(updates).select(
        "_id", "changed_at", "is_delete", *[F.col(c).alias(f"new_{c}") for c in CHANGED_FIELDS]
    )
    merged = base.withColumn("in_base", F.lit(True)).join(change, "_id", "full_outer")
    applies = F.col("changed_at").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("changed_at") > F.col("updated_at"))
    )
    keep = F.when(applies, ~F.col("is_delete")).otherwise(F.coalesce(F.col("in_base"), F.lit(False)))
    cols = []
    for c in base.columns:
        if c in CHANGED_FIELDS:
            cols.append(F.when(applies, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(applies, F.col("changed_at")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.where(keep).select(*cols)


def _events(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """What starts or ends a version of a learner: (_id, at, order, is_delete, fields)."""
    base = consistent_learners(learners).select(
        "_id",
        F.col("created_at").alias("at"),
        F.lit(0).alias("order"),
        F.lit(False).alias("is_delete"),
        *[F.col(c).cast("string").alias(c) for c in CHANGED_FIELDS],
    )
    changes = changes_per_time(updates).select(
        "_id",
        F.col("changed_at").alias("at"),
        F.lit(1).alias("order"),
        "is_delete",
        *CHANGED_FIELDS,
    )
    return base.unionByName(changes)


def _versions(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions with their sort position among the learner's events."""
    events = _events(learners, updates)
    # The next event's time, found in two levels so that a learner with a very
    # long history is not ordered in one task (see ``ordering``).
    with_next = neighbour_value(events, ["_id"], "at", ["order"], F.col("at"), "valid_to")
    return with_next.where(~F.col("is_delete")).select(
        "_id", F.col("at").alias("valid_from"), "valid_to", "order", *CHANGED_FIELDS
    )


def learner_history(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """Versions of each learner's method and flags from the export and the change feed.

    Base rows start a version at ``created_at``; each counted change (one per
    timestamp by the tie rule) is an event: an upsert starts a version, a
    delete ends the current one.  ``valid_to`` is the time of the learner's
    next event, NULL for the last, found by the two-level neighbour lookup of
    ``cohortlens.operators.ordering`` so that a long history is not one task.
    """
    return _versions(learners, updates).drop("order")


def method_switches(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """Counts of moves between methods: consecutive versions whose methods differ.

    NULL equals NULL and differs from any text.
    """
    versions = neighbour_value(
        _versions(learners, updates), ["_id"], "valid_from", ["order"],
        F.struct(F.col(METHOD).alias("method")), "previous", following=False,
    )
    moves = versions.select(
        "_id",
        F.col("previous.method").alias("from_method"),
        F.col(METHOD).alias("to_method"),
        F.col("previous").isNotNull().alias("has_previous"),
    ).where(F.col("has_previous") & ~F.col("from_method").eqNullSafe(F.col("to_method")))
    return moves.groupBy("from_method", "to_method").agg(
        F.count(F.lit(1)).alias("n_switches"), F.count_distinct("_id").alias("n_learners")
    )


def method_at_event_time(
    logs: DataFrame, learners: DataFrame, updates: DataFrame, chunk_hours: int = 24
) -> DataFrame:
    """Every log row with the method its learner had when the event happened.

    The version in force at ``ts`` gives ``recommendation_method`` and
    ``valid_from``; both are NULL for unknown learners, rows without a learner
    or a time, and times before the first version or after a delete.

    Log rows and version starts are put in time order inside each (learner,
    chunk of ``chunk_hours``), and each chunk inherits the last version of the
    chunks before it, so a very active learner is spread over many tasks.  Rows
    without a learner or a time belong to no version and are dealt out by a hash.
    """
    starts = _events(learners, updates).select(
        F.col("_id").alias("learner_id"),
        F.col("at").alias("ts"),
        "order",
        F.struct(F.col("at").alias("valid_from"), METHOD, "is_delete").alias("state"),
    )
    rows = logs.select("event_id", "learner_id", "activity_id", "ts", F.lit(2).alias("order"))
    apart = F.col("learner_id").isNull() | F.col("ts").isNull()
    chunk = F.when(apart, -1 - F.pmod(F.xxhash64("event_id"), F.lit(4096))).otherwise(time_chunk("ts", chunk_hours))
    both = rows.unionByName(starts, allowMissingColumns=True).withColumn("chunk", chunk)

    last_start = F.max_by("state", F.when(F.col("state").isNotNull(), F.struct("ts", "order")))
    earlier = Window.partitionBy("learner_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.where(~apart).groupBy("learner_id", "chunk").agg(last_start.alias("last"))
    inherited = chunks.select("learner_id", "chunk", F.last("last", ignorenulls=True).over(earlier).alias("inherited"))

    so_far = Window.partitionBy("learner_id", "chunk").orderBy("ts", "order").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("order = 2")
    placed = placed.join(inherited, ["learner_id", "chunk"], "left")
    state = F.coalesce("state", "inherited")
    in_force = F.when(~state["is_delete"], state)
    return placed.select(
        "event_id", "learner_id", "activity_id", "ts", in_force[METHOD].alias(METHOD), in_force["valid_from"].alias("valid_from")
    )


def method_exposure_days(learners: DataFrame, updates: DataFrame) -> DataFrame:
    """Days learners spent under each method, from the versioned history.

    A version lasts from ``valid_from`` to ``valid_to``; the current version of
    a learner is closed at the latest time seen in the export or the feed, so
    every method's exposure is measured up to the same moment.  One row per
    method (NULL is its own group): learners who held it, versions, total and
    mean days per learner.  Divides engagement by time in a method.
    """
    versions = learner_history(learners, updates)
    latest = (
        learners.select(F.col("created_at").alias("t"))
        .unionByName(updates.select(F.col("changed_at").alias("t")))
        .agg(F.max("t"))
        .scalar()
    )
    until = F.coalesce(F.col("valid_to"), latest)
    days = micros_between(F.col("valid_from"), until) / F.lit(86_400_000_000.0)
    return (
        versions.groupBy(METHOD)
        .agg(
            F.count_distinct("_id").alias("n_learners"),
            F.count(F.lit(1)).alias("n_versions"),
            F.sum(days).alias("exposure_days"),
        )
        .withColumn("mean_days", F.col("exposure_days") / F.col("n_learners"))
    )

# DuckDB SQL over the stored tables, used by the tests as an independent check.
_TIE_ORDER = (
    "is_delete DESC, source DESC NULLS LAST, recommendation_method DESC NULLS LAST, "
    "selected DESC NULLS LAST, launch_count DESC NULLS LAST"
)

CHANGES_CTE = f"""
distinct_learners AS (SELECT DISTINCT * FROM learners),
consistent_learners AS (
  SELECT * FROM distinct_learners
  WHERE _id IN (SELECT _id FROM distinct_learners GROUP BY _id HAVING count(*) = 1)),
counted_changes AS (
  SELECT _id, changed_at, lower(op) = 'delete' AS is_delete, source,
         recommendation_method, selected, launch_count
  FROM learner_updates WHERE lower(op) IN ('upsert', 'delete')),
latest_changes AS (
  SELECT * FROM counted_changes
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY changed_at DESC, {_TIE_ORDER}) = 1),
changes_per_time AS (
  SELECT * FROM counted_changes
  QUALIFY row_number() OVER (PARTITION BY _id, changed_at ORDER BY {_TIE_ORDER}) = 1),
events AS (
  SELECT _id, created_at AS event_at, 0 AS ord, false AS is_delete,
         recommendation_method, selected, launch_count FROM consistent_learners
  UNION ALL
  SELECT _id, changed_at, 1, is_delete, recommendation_method, selected, launch_count
  FROM changes_per_time),
versions AS (
  SELECT * FROM (SELECT *, lead(event_at) OVER (PARTITION BY _id ORDER BY event_at, ord) AS valid_to FROM events)
  WHERE NOT is_delete)
"""

LEARNER_UPSERT_SQL = f"""
WITH {CHANGES_CTE}
SELECT coalesce(b._id, l._id) AS _id,
       CASE WHEN l._id IS NOT NULL THEN l.recommendation_method ELSE b.recommendation_method END
         AS recommendation_method,
       CASE WHEN l._id IS NOT NULL THEN l.selected ELSE b.selected END AS selected,
       CASE WHEN l._id IS NOT NULL THEN l.launch_count ELSE b.launch_count END AS launch_count,
       b.created_at, b.locale, b.platform, b.tags, b.profile, l.changed_at AS updated_at
FROM consistent_learners b FULL OUTER JOIN latest_changes l ON b._id = l._id
WHERE NOT coalesce(l.is_delete, false)
"""

LEARNER_HISTORY_SQL = f"""
WITH {CHANGES_CTE}
SELECT _id, event_at AS valid_from, valid_to, recommendation_method, selected, launch_count FROM versions
"""

METHOD_SWITCHES_SQL = f"""
WITH {CHANGES_CTE},
moves AS (SELECT _id, lag(recommendation_method) OVER w AS from_method,
                 recommendation_method AS to_method, lag(event_at) OVER w AS previous
          FROM versions WINDOW w AS (PARTITION BY _id ORDER BY event_at, ord))
SELECT from_method, to_method, count(*) AS n_switches, count(DISTINCT _id) AS n_learners
FROM moves WHERE previous IS NOT NULL AND from_method IS DISTINCT FROM to_method GROUP BY 1, 2
"""

METHOD_EXPOSURE_DAYS_SQL = f"""
WITH {CHANGES_CTE},
latest AS (SELECT max(t) AS t FROM (SELECT created_at AS t FROM learners
                                     UNION ALL SELECT changed_at FROM learner_updates))
SELECT recommendation_method, count(DISTINCT _id) AS n_learners, count(*) AS n_versions,
       sum((epoch_us(coalesce(valid_to, latest.t)) - epoch_us(event_at)) / 86400000000.0)
         AS exposure_days,
       sum((epoch_us(coalesce(valid_to, latest.t)) - epoch_us(event_at)) / 86400000000.0)
         / count(DISTINCT _id) AS mean_days
FROM versions, latest GROUP BY 1
"""

METHOD_AT_EVENT_TIME_SQL = f"""
WITH {CHANGES_CTE}
SELECT l.event_id, l.learner_id, l.activity_id, l.ts, v.recommendation_method, v.event_at AS valid_from
FROM activity_logs l LEFT JOIN versions v
  ON v._id = l.learner_id AND v.event_at <= l.ts AND (v.valid_to > l.ts OR v.valid_to IS NULL)
"""
