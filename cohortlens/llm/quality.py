"""A text quality classifier: random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse random index vector; a word's own vector is the
sum of the index vectors of its neighbours over the training texts.  A document
is the mean and the spread of its words' vectors.  A two-layer network maps that
to a score, whose temperature is set on documents it was not trained on, so that
scores are probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, utf8_of, written

#: Labelled documents that the classifier is fitted on at most.
SAMPLE_DOCUMENTS = 12_000
#: Word vectors: words are hashed to this many rows; index vectors have this many non-zero signs.
ROWS, SIZE, SIGNS = 8192, 64, 6
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 128, 3e-3, 1e-4
#: Tasks that the word vectors of the sample are summed in.
FIT_TASKS = 8
CHUNK_WORDS = 1 << 15

#: A word, a number, or a run of other signs.
TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^\sA-Za-z0-9\x80-\xff]+")


def index_vectors() -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = np.zeros((ROWS, SIZE), np.float32)
    places = rng.permuted(np.tile(np.arange(SIZE), (ROWS, 1)), axis=1)[:, :SIGNS]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), (ROWS, SIGNS)), axis=1)
    return vectors


def token_rows(text: bytes) -> np.ndarray:
    tokens = TOKEN.findall(text)
    return np.fromiter(map(zlib.crc32, tokens), np.int64, len(tokens)) % ROWS


def add_contexts(sums: np.ndarray, rows: np.ndarray, index: np.ndarray) -> None:
    """Add to each word's row the index vectors of the words before and after it."""
    for first in range(0, len(rows) - 1, CHUNK_WORDS):
        part = rows[first : first + CHUNK_WORDS + 1]
        words = np.concatenate([part[:-1], part[1:]])
        order = np.argsort(words, kind="stable")
        which, starts = np.unique(words[order], return_index=True)
        neighbours = np.concatenate([part[1:], part[:-1]])[order]
        sums[which] += np.add.reduceat(index[neighbours], starts, axis=0)


@dataclass
class QualityModel:
    """Word vectors, feature scaling, the two layers and the temperature."""

    words: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((features - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        logits = self.logits(np.stack([pooled(t, self.words) for t in texts]))
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def pooled(text: bytes, words: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the text's word vectors, each dimension; zeros without words."""
    rows = token_rows(text)
    if not len(rows):
        return np.zeros(2 * SIZE, np.float32)
    which, counts = np.unique(rows, return_counts=True)
    share = (counts / len(rows)).astype(np.float32)
    mean = share @ words[which]
    return np.concatenate([mean, np.sqrt(np.maximum(share @ words[which] ** 2 - mean**2, 0))])


def fit_network(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], float]:
    """Train on four fifths of the rows with Adam; set the temperature on the others."""
    rng = np.random.default_rng(1)
    order = rng.permutation(len(labels))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    centre, scale = features[train].mean(axis=0), features[train].std(axis=0) + 1e-3
    x, y = (features - centre) / scale, labels.astype(np.float32)
    prior = np.clip(y[train].mean(), 0.01, 0.99)
    layers = [
        rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)).astype(np.float32),
        np.zeros(HIDDEN, np.float32),
        np.zeros(HIDDEN, np.float32),
        np.float32([np.log(prior / (1 - prior))]),
    ]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(train)
        for first in range(0, len(train), BATCH):
            rows, step = train[first : first + BATCH], step + 1
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            gradients = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for w, g, (m, v) in zip(layers, gradients, moments, strict=True):
                g = g + DECAY * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    logits = np.maximum(x[held] @ layers[0] + layers[1], 0) @ layers[2] + layers[3]

    def loss(temperature: float) -> float:
        z = logits / temperature
        return float(np.mean(np.logaddexp(0, z) - y[held] * z))

    temperature = min(np.geomspace(0.5, 10, 60), key=loss) if len(held) else 1.0
    return centre, scale, layers, float(temperature)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    allowed: Column | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> QualityModel:
    """Fit on at most ``sample_documents`` labelled documents whose label row is ``allowed``.

    The sample is chosen by a hash of the id.  Labels are 0 or 1; rows with a
    NULL id or label are not used.  Without labelled documents all scores are 0.5.
    """
    usable = labels.where(labels[label_col].isNotNull() & labels[id_col].isNotNull())
    usable = usable.where(allowed) if allowed is not None else usable
    chosen = (
        usable.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id", "label")
        .limit(sample_documents)
    )
    sample = written(
        docs.select(docs[id_col].alias("_id"), utf8_of(text_col).alias("text"))
        .join(F.broadcast(chosen), "_id")  # at most sample_documents rows
        .select("_id", "text", "label")
        .repartition(FIT_TASKS, "_id"),
        "quality-sample",
    )
    # One more row, of zeros, stands between texts, so that words of two texts are no neighbours.
    index = np.vstack([index_vectors(), np.zeros((1, SIZE), np.float32)])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((ROWS + 1, SIZE), np.float32)
        for batch in batches:
            texts = [np.append(token_rows(text.as_py()), ROWS) for text in batch.column("text")]
            add_contexts(sums, np.concatenate([*texts, [ROWS]]), index)
        yield pa.RecordBatch.from_arrays([pa.array([sums[:ROWS].tobytes()], pa.binary())], names=["sums"])

    words = np.zeros((ROWS, SIZE), np.float32)
    for row in map_batches(sample.coalesce(FIT_TASKS), contexts, "sums binary").collect():  # at most FIT_TASKS rows
        words += np.frombuffer(row["sums"], np.float32).reshape(ROWS, SIZE)
    words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pooled(text.as_py(), words).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("label"), pa.array(rows, pa.binary())],
                names=["_id", "label", "features"],
            )

    id_type = sample.schema["_id"].dataType.simpleString()
    rows = map_batches(sample, features, f"_id {id_type}, label int, features binary").collect()
    rows.sort(key=lambda r: (r["_id"], r["label"], bytes(r["features"])))
    if not rows:
        zeros = [np.zeros((2 * SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(words, np.zeros(2 * SIZE), np.ones(2 * SIZE), zeros)
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    centre, scale, layers, temperature = fit_network(x, np.array([r["label"] for r in rows]))
    return QualityModel(words, centre, scale, layers, temperature)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text, as UTF-8 bytes, has label 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts)), dtype="float64")

    return score(text)
