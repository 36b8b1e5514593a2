"""Knowledge tracing: do learners know an outcome beforehand, learn it, guess or slip?

For each outcome a learner's attempts are a row of right and wrong answers.  A
hidden Markov model explains them: the learner knows the outcome at the first
attempt, or learns it from one attempt to the next and never forgets; who doesn't
know it may guess right, and who knows it may slip.  The four chances are fitted by
expectation-maximisation.

Learners with the same row of answers count together.  In each step tasks work
out what those rows say under the present chances, and the driver gets a few
sums per outcome.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.json_values import json_score
from cohortlens.jobs.storage import staged
from cohortlens.operators.curriculum import KEY, outcome_activities

CHANCES = ("known", "learn", "guess", "slip")
START = (0.3, 0.1, 0.2, 0.1)
STEPS = 50


@dataclass
class KnowledgeFit:
    """Per outcome its four chances; per learner and outcome the chance to know it after the last attempt."""

    outcomes: DataFrame
    learners: DataFrame


def answer_rows(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per learner and outcome: the attempts in order, 1 for right and 0 for wrong; each event counts once.

    One task holds a learner's attempts at one outcome.
    """
    scores = logs.select("event_id", "learner_id", "activity_id", "received_at", json_score("value").alias("score")).where(
        F.col("score").isNotNull() & F.col("learner_id").isNotNull() & F.col("activity_id").isNotNull()
    )
    attempts = scores.dropDuplicates(["event_id"]).join(outcome_activities(outcomes).select(KEY, "activity_id").distinct(), "activity_id")
    ordered = F.sort_array(F.collect_list(F.struct("received_at", "event_id", (F.col("score") > 0).cast("string").alias("right"))))
    answers = F.array_join(F.transform(ordered, lambda a: F.when(a["right"] == "true", "1").otherwise("0")), "")
    return attempts.groupBy("learner_id", KEY).agg(answers.alias("answers"))


def _kernels(chances: dict[str, tuple[float, ...]], key: str):
    """Functions for the tasks, sent to the workers by value."""

    def learnt_at(right: np.ndarray, known: float, learn: float, guess: float, slip: float) -> np.ndarray:
        """Chance that each row's learner first knows the outcome at attempt 0, 1, ...; last, after all of them."""
        n = right.shape[1]
        unknown = np.where(right, np.log(guess), np.log1p(-guess)).cumsum(axis=1)
        knowing = np.where(right, np.log1p(-slip), np.log(slip))[:, ::-1].cumsum(axis=1)[:, ::-1]
        logs = np.zeros((len(right), n + 1))
        logs[:, 1:] += unknown
        logs[:, :-1] += knowing
        logs[:, 0] += np.log(known)
        logs[:, 1:] += np.log1p(-known) + np.append(np.arange(n - 1), n - 1) * np.log1p(-learn)
        logs[:, 1:-1] += np.log(learn)
        weights = np.exp(logs - logs.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    def alike(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Outcome, places in the batch, and answers of rows that share the outcome and length."""
        outcomes, answers = batch.column(key).to_pylist(), batch.column("answers").to_pylist()
        groups: dict[tuple[str, int], list[int]] = {}
        for place, (outcome, row) in enumerate(zip(outcomes, answers, strict=True)):
            groups.setdefault((outcome, len(row)), []).append(place)
        for (outcome, length), places in groups.items():
            data = np.frombuffer("".join(answers[p] for p in places).encode(), np.uint8)
            yield outcome, np.array(places), data.reshape(-1, length) == ord("1")

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per outcome: expected hits and cases of each chance."""
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            counts = batch.column("n").to_numpy()
            for outcome, places, right in alike(batch):
                first, weight = learnt_at(right, *chances[outcome]), counts[places].astype(float)
                knows = first.cumsum(axis=1)[:, :-1]
                unknown = 1 - knows
                cases = [
                    (first[:, 0], np.ones(len(right))),
                    (first[:, 1:-1].sum(axis=1), unknown[:, :-1].sum(axis=1)),
                    ((unknown * right).sum(axis=1), unknown.sum(axis=1)),
                    ((knows * ~right).sum(axis=1), knows.sum(axis=1)),
                ]
                sums[outcome] = sums.get(outcome, 0) + np.array([weight @ x for pair in cases for x in pair])
        if sums:
            values = pa.array([list(v) for v in sums.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), values], names=[key, "sums"])

    def know_now(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row: the chance that the learner knows the outcome after the last attempt."""
        for batch in batches:
            knows = np.zeros(len(batch))
            for outcome, places, right in alike(batch):
                knows[places] = 1 - learnt_at(right, *chances[outcome])[:, -1]
            yield pa.RecordBatch.from_arrays([batch.column("learner_id"), batch.column(key), pa.array(knows)], names=["learner_id", key, "knows"])

    return expect, know_now


def knowledge_tracing(logs: DataFrame, outcomes: DataFrame, steps: int = STEPS) -> KnowledgeFit:
    """Fit the four chances of every outcome with valid scores on an assessing activity.

    An attempt is right when its score is above 0.  Each of the ``steps`` replaces
    all four chances by (expected hits + 1) / (expected cases + 2).
    """
    spark = logs.sparkSession
    answers = staged(answer_rows(logs, outcomes))
    alike = staged(answers.groupBy(KEY, "answers").agg(F.count(F.lit(1)).alias("n")))
    totals = alike.groupBy(KEY).agg(F.sum("n").alias("n_learners"), F.sum(F.col("n") * F.length("answers")).alias("n_attempts"))
    sizes = {r[KEY]: (r["n_learners"], r["n_attempts"]) for r in totals.collect()}  # a row per outcome
    chances = dict.fromkeys(sizes, START)
    for _ in range(steps if sizes else 0):
        expected = alike.mapInArrow(_kernels(chances, KEY)[0], f"{KEY} string, sums array<double>")
        each = [F.sum(F.col("sums")[i]).alias(str(i)) for i in range(8)]
        rows = expected.groupBy(KEY).agg(*each).collect()
        chances = {r[KEY]: tuple((r[1 + 2 * i] + 1) / (r[2 + 2 * i] + 2) for i in range(4)) for r in rows}
    fitted = [(outcome, *sizes[outcome], *map(float, values)) for outcome, values in sorted(chances.items())]
    schema = f"{KEY} string, n_learners bigint, n_attempts bigint, " + ", ".join(f"{c} double" for c in CHANCES)
    learners = answers.mapInArrow(_kernels(chances, KEY)[1], f"learner_id string, {KEY} string, knows double")
    return KnowledgeFit(spark.createDataFrame(fitted, schema), learners)
