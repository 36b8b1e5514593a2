"""Structured Streaming over arriving activity logs.

The log table is read as a stream of Parquet files, in whatever order they
arrive.  Spark's state store remembers the ids of all events, so a redelivered
event counts once however late it comes.  What a batch adds is written under the
batch's id.  A batch that is replayed after a stop starts from the same state,
finds the same new events and writes them as a newer version, which replaces the
first.  No batch reads what earlier ones stored, except the totals right before
it, so its cost follows the batch and not the age of the stream.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlens.functions.text import micros_between, utc_day
from cohortlens.jobs.storage import VERSION, output_root, replace_table, write_version
from cohortlens.operators.activity import members
from cohortlens.operators.cohort import COHORT_CTE, METHOD

BATCH = "batch_id"
LATE_LIMIT_MICROS = 3 * 86_400_000_000


def stream_location(spark: SparkSession, job: str, source: str, layout: int = 2) -> str:
    """Stable folder of one streaming job over one source, so that a restart resumes.

    Checkpoints fit one layout of the state, so the ``layout``'s number is part of the name.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{layout}/{job}-{digest}"


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table, a folder of files or a single file; its schema comes from the files present."""
    table = spark.read.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    stream = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if [file.rsplit("/", 1)[1] for file in table.inputFiles()] == [name]:
        # File streams read folders, so a single file is picked from its folder by name.
        return stream.option("pathGlobFilter", name).parquet(folder)
    return stream.parquet(path)


def stored_events(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The events that the batches of a stream have stored at ``path``, each once."""
    places = StructType.fromDDL(f"{BATCH} bigint, {VERSION} string")
    rows = spark.read.schema(StructType([*schema.fields, *places.fields])).parquet(path)
    latest = rows.groupBy(BATCH).agg(F.max(VERSION).alias(VERSION))
    return rows.join(F.broadcast(latest), [BATCH, VERSION]).drop(BATCH, VERSION)  # a row per batch


def store_batch(batch: DataFrame, batch_id: int, path: str) -> str:
    """Store what a batch adds; a replayed batch replaces what it stored before.  Returns the written folder."""
    return write_version(batch, f"{path}/{BATCH}={batch_id}")


def add_to_totals(differences: DataFrame, batch_id: int, path: str, keys: list[str]) -> DataFrame:
    """Add the differences that a batch makes to the totals per ``keys`` at ``path``, and return the new totals.

    Only the totals that the batch before has stored are read.
    """
    spark, schema = differences.sparkSession, differences.schema
    if batch_id > 0:
        versioned = StructType([*schema.fields, *StructType.fromDDL(f"{VERSION} string").fields])
        before = spark.read.schema(versioned).parquet(f"{path}/{BATCH}={batch_id - 1}")
        before = before.where(F.col(VERSION) == before.agg(F.max(VERSION)).scalar())
        differences = differences.unionByName(before.drop(VERSION))
    sums = [F.sum(c).alias(c) for c in schema.names if c not in keys]
    return spark.read.schema(schema).parquet(store_batch(differences.groupBy(*keys).agg(*sums), batch_id, path))


def _run(query_writer, available_now: bool):
    """Start the query; with ``available_now`` it has read all files present when this returns."""
    query = (query_writer.trigger(availableNow=True) if available_now else query_writer).start()
    if available_now:
        query.awaitTermination()
    return query


def stream_logs_to_table(stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    """Add new events to the table that ``stored_events`` reads; restarts resume from the checkpoint."""

    def store(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, table_path)

    events = stream.dropDuplicates(["event_id"])
    return _run(events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path), available_now)


def kept_for_daily_activity(logs: DataFrame) -> DataFrame:
    """Rows with an event time that arrived at most three days after it."""
    delay = micros_between(F.col("ts"), F.col("received_at"))
    return logs.where(F.col("ts").isNotNull() & F.col("learner_id").isNotNull() & (delay <= LATE_LIMIT_MICROS))


def stream_daily_activity(
    stream: DataFrame,
    cohort: DataFrame,
    table_path: str,
    state_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Keep daily rows and active learners per method current as log rows arrive."""
    kept = kept_for_daily_activity(stream).withColumn("day", utc_day(F.col("ts")))

    def adding(rows: DataFrame, n_rows: int, n_active: int) -> DataFrame:
        counts = [F.lit(n).cast("bigint").alias(name) for name, n in (("n_rows", n_rows), ("n_active", n_active))]
        return rows.select("learner_id", "day", *counts)

    # An event adds a row, and the first of a learner's day adds an active learner.
    events = adding(kept.dropDuplicates(["event_id"]), 1, 0)
    arriving = events.unionByName(adding(kept.dropDuplicates(["learner_id", "day"]), 0, 1))

    def add(batch: DataFrame, batch_id: int) -> None:
        per_learner = batch.groupBy("learner_id", "day").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_active").alias("n_active"))
        differences = per_learner.join(members(cohort), "learner_id").select(METHOD, "day", "n_rows", "n_active")
        replace_table(add_to_totals(differences, batch_id, f"{state_path}/totals", [METHOD, "day"]), table_path)

    return _run(arriving.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path), available_now)


# DuckDB SQL over the stored tables, used by the tests as an independent check.
DAILY_ACTIVITY_SQL = f"""
WITH {COHORT_CTE},
kept AS (SELECT DISTINCT * FROM activity_logs
         WHERE ts IS NOT NULL AND learner_id IS NOT NULL
           AND epoch_us(received_at) - epoch_us(ts) <= {LATE_LIMIT_MICROS})
SELECT c.recommendation_method, CAST(k.ts AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT k.learner_id) AS n_active
FROM kept k JOIN cohort c ON k.learner_id = c._id
WHERE c.recommendation_method IS NOT NULL GROUP BY 1, 2
"""
