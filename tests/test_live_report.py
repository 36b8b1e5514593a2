"""The live report equals a full recomputation, however its two streams arrive."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.jobs.storage import read_current
from cohortlens.operators.cohort import clean_cohort
from cohortlens.operators.history import learner_upsert
from cohortlens.plans.report import group_report
from cohortlens.sources.tables import Tables
from cohortlens.streaming.live_report import live_group_report

from .conftest import folder, normalised


def put(df, path, condition):
    """Add the rows that meet the condition to a folder of files, as an arriving delivery."""
    df.where(condition).coalesce(1).write.mode("append").parquet(str(path))


def test_any_mix_of_deliveries_equals_a_recomputation(spark, tmp_path):
    t, seed = Tables(spark, folder("odd")), 1
    rng = random.Random(seed)
    log_part = F.pmod(F.xxhash64(F.lit(seed), "event_id", "learner_id"), F.lit(3))
    change_part = F.pmod(F.xxhash64(F.lit(seed), "_id", "changed_at"), F.lit(2))
    deliveries = [("logs", i) for i in range(3)] + [("updates", i) for i in range(2)]
    rng.shuffle(deliveries)
    # Both folders must exist before the stream starts; an empty delivery makes them.
    put(t.logs, tmp_path / "logs", F.lit(False))
    put(t.learner_updates, tmp_path / "updates", F.lit(False))
    paths = [str(tmp_path / name) for name in ("report", "state", "checkpoint")]

    def run():
        live_group_report(spark, str(tmp_path / "logs"), str(tmp_path / "updates"), t.learners, t.outcomes, *paths, max_files_per_trigger=1)
        return normalised(read_current(spark, paths[0]).collect())

    for n, (name, part) in enumerate(deliveries):
        if name == "logs":
            put(t.logs, tmp_path / "logs", log_part == part)
        else:
            put(t.learner_updates, tmp_path / "updates", change_part == part)
        if n == 2:  # stop and resume in between
            run()
    put(t.logs, tmp_path / "logs", log_part == 1)  # delivered again
    put(t.learner_updates, tmp_path / "updates", change_part == 1)
    found = run()
    cohort = clean_cohort(learner_upsert(t.learners, t.learner_updates))
    assert found == normalised(group_report(cohort, t.logs.dropDuplicates(["event_id"]), t.outcomes).collect())
