"""Quiz difficulty and learner ability, told apart.

A quiz can look hard because weak learners take it.  Here each learner has an
ability and each quiz a difficulty, and the chance to pass depends on their
difference.  The values are those that fit all best scores, with a mild pull of
both towards 0 that keeps learners who passed everything, or nothing, finite.

Given the difficulties, each learner's ability follows from their own results
alone, so tasks solve for abilities and return what the results say about the
difficulties: a gradient and a curvature.  The driver adds a Newton step on the
difficulties, of which there are as many as quizzes.  A few passes suffice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.jobs.storage import staged
from cohortlens.operators.logs import CLICK, LAUNCH
from cohortlens.operators.scores import best_scores

#: Newton steps end when no difficulty moves by more than this.
TOLERANCE = 1e-10
MOST_STEPS = 50
#: Tasks that add up the curvatures of all others before the driver does.
SUMMING_TASKS = 8


@dataclass
class QuizFit:
    """activity_id, n_learners, n_passed, difficulty, fail_chance; and learner_id, ability."""

    quizzes: DataFrame
    abilities: DataFrame


def _kernels(difficulty: np.ndarray):
    """Functions for the tasks, sent to the workers by value."""

    def solve(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Each row's ability, and by result: its row, quiz, outcome and chance to pass."""
        results = batch.column("results")
        quiz = results.flatten().field("quiz").to_numpy()
        passed = results.flatten().field("passed").to_numpy(zero_copy_only=False).astype(float)
        row = np.repeat(np.arange(len(batch)), results.value_lengths().to_numpy())
        add = lambda values: np.bincount(row, values, len(batch))
        ability = np.zeros(len(batch))
        for _ in range(100):
            chance = 1 / (1 + np.exp(difficulty[quiz] - ability[row]))
            step = (add(passed - chance) - ability) / (add(chance * (1 - chance)) + 1)
            ability += np.clip(step, -1, 1)
            if np.abs(step).max(initial=0) < 1e-12:
                break
        return ability, row, quiz, passed, 1 / (1 + np.exp(difficulty[quiz] - ability[row]))

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Gradient and curvature of the loss in the difficulties, with every ability at its best."""
        n = len(difficulty)
        gradient, curvature = np.zeros(n), np.zeros((n, n))
        for whole in batches:
            for first in range(0, len(whole), 1024):
                batch = whole.slice(first, 1024)
                _, row, quiz, passed, chance = solve(batch)
                weight = batch.column("n").to_numpy().astype(float)
                spread = chance * (1 - chance)
                gradient += np.bincount(quiz, weight[row] * (passed - chance), n)
                curvature[np.diag_indices(n)] += np.bincount(quiz, weight[row] * spread, n)
                by_row = np.zeros((len(batch), n))
                by_row[row, quiz] = spread
                curvature -= by_row.T @ (by_row * (weight / (1 + by_row.sum(axis=1)))[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([np.vstack([gradient, curvature]).tobytes()], pa.binary())], names=["sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(difficulty) + 1) * len(difficulty))
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("learner_id"), pa.array(solve(batch)[0])], names=["learner_id", "ability"])

    return slopes, add_up, abilities


def quiz_difficulty(logs: DataFrame) -> QuizFit:
    """Fit the difficulty of every quiz and the ability of every learner to the best scores.

    Quizzes are all activities with a valid score but launches and clicks; a
    learner passed one if their best score is above 0.  ``fail_chance`` is the
    chance that a learner of ability 0 does not pass.  The driver and each task
    hold a matrix with a row and a column per quiz.
    """
    spark = logs.sparkSession
    taken = best_scores(logs).where(~F.col("activity_id").isin(LAUNCH, CLICK))
    taken = staged(taken.select("learner_id", "activity_id", (F.col("best_score") > 0).alias("passed")))
    counts = taken.groupBy("activity_id").agg(F.count(F.lit(1)).alias("n_learners"), F.count_if("passed").alias("n_passed"))
    quizzes = counts.orderBy("activity_id").collect()  # the app's quizzes; they do not grow with the logs
    numbers = spark.createDataFrame([(r["activity_id"], i) for i, r in enumerate(quizzes)], "activity_id string, quiz int")
    results = F.sort_array(F.collect_list(F.struct("quiz", "passed")))
    learners = staged(taken.join(F.broadcast(numbers), "activity_id").groupBy("learner_id").agg(results.alias("results")))
    # Learners with the same results have the same ability.
    alike = staged(learners.groupBy("results").agg(F.count(F.lit(1)).alias("n")))

    difficulty = np.zeros(len(quizzes))
    for _ in range(MOST_STEPS if quizzes else 0):
        slopes, add_up, _ = _kernels(difficulty)
        parts = alike.mapInArrow(slopes, "sums binary").repartition(SUMMING_TASKS).mapInArrow(add_up, "sums binary")
        sums = sum(np.frombuffer(r["sums"]) for r in parts.collect()).reshape(-1, len(quizzes))
        step = np.linalg.solve(sums[1:] + np.eye(len(quizzes)), sums[0] + difficulty)
        difficulty = difficulty - step
        if np.abs(step).max() < TOLERANCE:
            break

    fail = 1 / (1 + np.exp(-difficulty))
    rows = [(*r, float(d), float(f)) for r, d, f in zip(quizzes, difficulty, fail, strict=True)]
    fitted = spark.createDataFrame(rows, "activity_id string, n_learners bigint, n_passed bigint, difficulty double, fail_chance double")
    return QuizFit(fitted, learners.mapInArrow(_kernels(difficulty)[2], "learner_id string, ability double"))
