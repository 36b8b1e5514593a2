"""The group report kept current while log rows and learner changes both arrive.

Spark's state holds for each learner their own fields, their latest change, and
mergeable sums over their log rows.  Whatever arrives for a learner updates
these and gives signed differences: minus what the learner added to their old
group, plus what they now add to the present one.  A learner who switches method
so takes all log rows along, a deleted one takes them out, and rows that came
before their learner count as soon as the learner exists.  Each batch adds its
differences to the totals per method, so its cost follows the batch and not the
age of the stream.

A call of Python for each learner would take most of the time.  So learners are
dealt to small parts by a hash of their id, and one call updates a part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from cohortlens.functions.json_values import json_score, lenient_int, sql_lenient_int
from cohortlens.jobs.storage import current_version, replace_table
from cohortlens.operators.cohort import METHOD, consistent_learners, raw_field
from cohortlens.operators.history import CHANGED_FIELDS, LEARNER_UPSERT_SQL, counted_changes
from cohortlens.operators.logs import CLICK, LAUNCH
from cohortlens.operators.scores import outcome_keys_by_activity
from cohortlens.plans.report import TOTALS, report_sql, report_of_totals
from cohortlens.streaming.logs import _run, add_to_totals, log_stream

COUNTS = ["n_rows", "n_launches", "n_clicks", "n_scored"]
#: Fields of a learner, most important first when changes compete.
FIELDS = ["changed_at", "is_delete", "source", *CHANGED_FIELDS, "in_cohort"]
#: The state of a part: a JSON list with the id, fields (or null), counts and mastered outcomes of each learner.
STATE = "learners string"
#: Number of this layout of the state; a checkpoint with another one cannot be resumed.
LAYOUT = 3
#: Exported learners in a part, which is read and written whole; and the fewest parts, for learners who come later.
PART_LEARNERS = 64
LEAST_PARTS = 2048
DIFFERENCES = ", ".join([f"{METHOD} string", *(f"{c} bigint" for c in TOTALS)])


def _counter():
    """The function that counts rows in the tasks, sent to the workers by value."""

    aggregates = [*((c, "sum") for c in COUNTS), ("keys", "distinct")]
    found = ["learner_id", *(f"{column}_{function}" for column, function in aggregates)]
    names = ["learner_id", *COUNTS, "keys"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums and mastered outcomes per learner of each batch, so that a busy learner travels as few rows."""
        for rows in batches:
            sums = pa.Table.from_batches([rows]).group_by("learner_id").aggregate(aggregates)
            yield from sums.select(found).rename_columns(names).to_batches()

    return count


def log_counts(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What the rows of a log stream add to their learners; each event counts once."""
    events = logs.where(F.col("learner_id").isNotNull()).dropDuplicates(["event_id"])
    score = F.when(F.col("activity_id").isNotNull(), json_score("value"))
    flags = events.select(
        "learner_id",
        "activity_id",
        F.lit(1).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("activity_id") == LAUNCH, F.lit(False)).cast("bigint").alias("n_launches"),
        F.coalesce(F.col("activity_id") == CLICK, F.lit(False)).cast("bigint").alias("n_clicks"),
        score.isNotNull().cast("bigint").alias("n_scored"),
        F.coalesce(score > 0, F.lit(False)).alias("passed"),
    )
    # The curriculum is small and does not grow with the logs; the planner checks its size.
    # An activity's outcomes travel as one JSON text, which is cheaper for Python than a list.
    texts = outcome_keys_by_activity(outcomes).withColumn("keys", F.to_json("keys"))
    mapped = flags.join(texts, "activity_id", "left")
    mapped = mapped.select("learner_id", *COUNTS, F.when(F.col("passed"), F.col("keys")).alias("keys"))
    sums = ", ".join(f"{c} bigint" for c in COUNTS)
    return mapped.mapInArrow(_counter(), f"learner_id string, {sums}, keys array<string>")


def _learner_rows(learners: DataFrame) -> DataFrame:
    """Learners or changes as texts, in the order of fields that ranks changes; absent fields are NULL."""
    in_cohort = lenient_int(raw_field(learners, "selected")) == 0
    return learners.withColumn("in_cohort", in_cohort).select(
        F.col("_id").alias("learner_id"), *[raw_field(learners, c).alias(c) for c in FIELDS[:-1]], F.col("in_cohort").cast("string")
    )


def _updater():
    """The state function, sent to the workers by value."""
    method, totals, columns = FIELDS.index(METHOD), TOTALS, ["learner_id", *FIELDS, *COUNTS, "keys"]
    no_counts = [0] * len(COUNTS)

    def rank(learner: list) -> list:
        # NULL is lowest; of changes at one time a delete wins, then the greatest values.
        return [(value is not None, value or "") for value in learner[:-1]]

    def adds(learner: list | None, sums: list[int], keys: list[str]) -> tuple | None:
        """The learner's group and what they add to it; None outside all groups."""
        if learner is None or learner[1] == "true" or learner[-1] != "true" or learner[method] is None:
            return None
        rows, launches, clicks, scored = sums
        mastered = len(keys) if scored else 0
        return learner[method], 1, launches, launches > 0, rows, rows > 0, clicks, mastered, scored > 0

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        part = {entry[0]: entry for entry in json.loads(state.get[0])} if state.exists else {}
        before = {}
        for chunk in chunks:
            # Lists are much faster than rows of a frame, and most learners have one row.
            for learner_id, *found, n_rows, n_launches, n_clicks, n_scored, keys in zip(*(chunk[c].tolist() for c in columns)):
                entry = part.setdefault(learner_id, [learner_id, None, no_counts, []])
                if learner_id not in before:
                    before[learner_id] = adds(*entry[1:])
                if n_rows is None or n_rows != n_rows:  # a learner or a change, without counts
                    entry[1] = found if entry[1] is None else max(entry[1], found, key=rank)
                else:
                    entry[2] = [a + int(b) for a, b in zip(entry[2], (n_rows, n_launches, n_clicks, n_scored))]
                    if len(keys):
                        entry[3] = sorted({*entry[3], *(key for text in keys for key in json.loads(text))})
        state.update((json.dumps(list(part.values())),))
        differences: dict[str, list[int]] = {}
        for learner_id, old in before.items():
            new = adds(*part[learner_id][1:])
            for sign, added in ((-1, old), (1, new)) if old != new else ():
                if added:
                    sums = differences.get(added[0], [0] * len(totals))
                    differences[added[0]] = [a + sign * int(b) for a, b in zip(sums, added[1:])]
        if differences:
            yield pd.DataFrame([(m, *sums) for m, sums in differences.items()], columns=["recommendation_method", *totals])

    return update


def live_group_report(
    spark: SparkSession,
    logs_path: str,
    updates_path: str | None,
    learners: DataFrame,
    outcomes: DataFrame,
    report_path: str,
    state_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the group report at ``report_path`` current from streams of log rows and learner changes.

    ``learners`` is the export that the changes apply to, by the rules of
    ``learner_upsert``; it is read when the stream starts for the first time.
    Without ``updates_path`` learners stay as exported.
    Neither the order in which rows arrive nor how they are cut into batches
    matters; a repeated event or change counts once.  A restart with the same
    paths resumes.  Spark's state holds all learners and the ids of all
    events; use the RocksDB state store for more than fit in memory.
    """
    base_path = f"{state_path}/learners"
    if current_version(spark, base_path) is None:
        replace_table(_learner_rows(consistent_learners(learners)), base_path)
    arriving = log_stream(spark, current_version(spark, base_path), max_files_per_trigger)
    if updates_path is not None:
        changes = counted_changes(log_stream(spark, updates_path, max_files_per_trigger))
        arriving = arriving.unionByName(_learner_rows(changes))
    counts = log_counts(log_stream(spark, logs_path, max_files_per_trigger), outcomes)
    arriving = arriving.unionByName(counts, allowMissingColumns=True)
    # The stored export stays as it is, so a restart finds the same number of parts.
    parts = max(LEAST_PARTS, spark.read.parquet(current_version(spark, base_path)).count() // PART_LEARNERS)
    dealt = arriving.withColumn("part", F.pmod(F.xxhash64("learner_id"), F.lit(parts)))
    differences = dealt.groupBy("part").applyInPandasWithState(
        _updater(), DIFFERENCES, STATE, "append", "NoTimeout"
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        replace_table(report_of_totals(add_to_totals(batch, batch_id, f"{state_path}/totals", [METHOD])), report_path)

    return _run(differences.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path), available_now)


# DuckDB SQL over the stored tables, used by the tests as an independent check.
LIVE_GROUP_REPORT_SQL = report_sql(
    ["recommendation_method"],
    logs="(SELECT DISTINCT * FROM activity_logs)",
    cohort=f"(SELECT * FROM ({LEARNER_UPSERT_SQL}) WHERE {sql_lenient_int('selected')} = 0)",
)
