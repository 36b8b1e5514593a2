"""Exports without personal data that still give the same group report.

Learner ids become pseudonyms: keyed digests (HMAC-SHA-256) under a secret that
is written nowhere, so nobody can recompute a pseudonym from an id.  Free-text
answers are removed; scores and the clicked items, which the metrics read, stay.
The secret is part of the query plan, so keep event logs of this job private.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score
from cohortlens.jobs.ingest import learners_to_load
from cohortlens.jobs.storage import read_current, replace_tables
from cohortlens.operators.cohort import METHOD
from cohortlens.operators.logs import CLICK

#: Bytes that SHA-256 digests at a time, which the key of an HMAC is padded to.
BLOCK_BYTES = 64


def pseudonym(learner_id: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of the id under ``secret`` (at most 64 bytes), in hex; NULL for NULL."""
    if not secret or len(secret) > BLOCK_BYTES:
        raise ValueError(f"the secret needs 1 to {BLOCK_BYTES} bytes")
    key = secret.ljust(BLOCK_BYTES, b"\0")
    inner = F.lit(bytes(b ^ 0x36 for b in key))
    outer = F.lit(bytes(b ^ 0x5C for b in key))
    digest = F.unhex(F.sha2(F.concat(inner, learner_id.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def anonymise(learners: DataFrame, logs: DataFrame, secret: bytes) -> tuple[DataFrame, DataFrame]:
    """The learners and log rows to publish; equal ids have equal pseudonyms in both."""
    good, _ = learners_to_load(learners)
    flags = [c for c in (METHOD, "selected", "launch_count") if c in good.columns]
    people = good.select(pseudonym(F.col("_id"), secret).alias("_id"), *flags)
    needed = json_score("value").isNotNull() | F.coalesce(F.col("activity_id") == CLICK, F.lit(False))
    events = logs.select(
        "event_id",
        pseudonym(F.col("learner_id"), secret).alias("learner_id"),
        "activity_id",
        F.when(needed, F.col("value")).alias("value"),
    )
    return people, events


def write_anonymised_exports(
    learners: DataFrame, logs: DataFrame, learners_path: str, logs_path: str, secret: bytes | None = None
) -> DataFrame:
    """Replace both exports (JSON Lines) and return the log export as read back.

    Without a ``secret`` each run draws a new one, so pseudonyms of different
    runs cannot be linked.
    """
    people, events = anonymise(learners, logs, secret or secrets.token_bytes(32))
    replace_tables({learners_path: people, logs_path: events}, fmt="json")
    return read_current(logs.sparkSession, logs_path, fmt="json", schema=events.schema)
