"""Language identification with a byte convolutional network.

A text's UTF-8 bytes are cut into windows of fixed length.  Filters of several
widths slide over a window, each keeps its greatest response, and a softmax
layer turns those into languages.  A text's score is the mean over all of its
windows.  The network is trained here, with numpy, on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, text_of

WINDOW = 160
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Documents of each language, and windows of each document, that the network is fitted on, about.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 1500, 3
EPOCHS, BATCH, RATE = 6, 64, 4e-3
#: Windows that are classified at once.
WINDOW_BATCH = 512
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as ½ and Ⅷ are none."""
    return any(map(str.isalpha, text))


def windows_of(text: str) -> np.ndarray:
    """The lower-cased text's bytes as rows of WINDOW bytes, the last one filled with zeros."""
    data = text.lower().encode()
    rows = -(-len(data) // WINDOW)
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


class ByteNetwork:
    """Filters as tables by width, place and byte, and the softmax layer over their greatest responses."""

    def __init__(self, languages: list[str]):
        rng = np.random.default_rng(2)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest response of each filter over each window, and where it is."""
        tops, places = [], []
        for table in self.filters:
            span = WINDOW - len(table) + 1
            response = table[0][windows[:, :span]]
            for place in range(1, len(table)):
                response += table[place][windows[:, place : place + span]]
            tops.append(response.max(axis=1))
            places.append(response.argmax(axis=1))
        return np.hstack(tops), np.hstack(places)

    def probabilities(self, responses: np.ndarray) -> np.ndarray:
        logits = np.maximum(responses, 0) @ self.dense + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Cross-entropy descent with Adam; only the bytes under a greatest response get a gradient."""
        rng = np.random.default_rng(3)
        weights = [*self.filters, self.dense, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(labels))
            for first in range(0, len(order), BATCH):
                rows, step = order[first : first + BATCH], step + 1
                responses, places = self.respond(windows[rows])
                error = self.probabilities(responses)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = error @ self.dense.T * (responses > 0)
                gradients = []
                for i, table in enumerate(self.filters):
                    mine = slice(i * FILTERS, (i + 1) * FILTERS)
                    gradient = np.zeros_like(table)
                    for place in range(len(table)):
                        under = np.take_along_axis(windows[rows], places[:, mine] + place, axis=1)
                        np.add.at(gradient[place], (under, np.arange(FILTERS)), back[:, mine])
                    gradients.append(gradient)
                gradients += [np.maximum(responses, 0).T @ error, error.sum(axis=0)]
                for w, g, (m, v) in zip(weights, gradients, moments, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text; texts without letters are undetermined, with score 0."""
        sums = np.zeros((len(texts), max(1, len(self.languages))))
        counts = np.zeros(len(texts), np.int64)
        held, owners, waiting = [], [], 0

        def flush() -> None:
            nonlocal held, owners, waiting
            if waiting:
                windows, owner = np.concatenate(held), np.concatenate(owners)
                for first in range(0, len(windows), WINDOW_BATCH):
                    part = slice(first, first + WINDOW_BATCH)
                    np.add.at(sums, owner[part], self.probabilities(self.respond(windows[part])[0]))
            held, owners, waiting = [], [], 0

        for number, text in enumerate(texts):
            if self.languages and has_letter(text):
                windows = windows_of(text)
                counts[number] = len(windows)
                held.append(windows)
                owners.append(np.full(len(windows), number))
                waiting += len(windows)
                if waiting >= WINDOW_BATCH:
                    flush()
        flush()
        best = sums.argmax(axis=1)
        return (
            [self.languages[b] if n else UNDETERMINED for b, n in zip(best, counts, strict=True)],
            [float(s / n) if n else 0.0 for s, n in zip(sums.max(axis=1), counts, strict=True)],
        )


def fit_language(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    allowed: Column | None = None,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> ByteNetwork:
    """Fit on about ``sample_documents`` labelled documents of each language that are ``allowed``.

    The sample is chosen by a hash of the id and text; a few windows, spread evenly over
    the text, are taken from each document.  Rows without text, language or
    letters are not used.  Without labelled texts every prediction is undetermined.
    """
    labelled = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull())
    labelled = labelled.where(allowed) if allowed is not None else labelled
    labelled = labelled.select(docs[id_col].alias("_id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(float(1 << 30)) * sample_documents / F.col("n")
    sample = labelled.join(F.broadcast(sizes), "lang").where(  # a row per language
        F.pmod(F.xxhash64("_id", "text"), F.lit(1 << 30)) < share
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, langs = [], []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                if has_letter(text):
                    cut = windows_of(text)
                    picked = np.unique(np.linspace(0, len(cut) - 1, SAMPLE_WINDOWS).astype(int))
                    rows += [cut[i].tobytes() for i in picked]
                    langs += [lang] * len(picked)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(langs)], names=["bytes", "lang"])

    rows = map_batches(sample.select("text", "lang"), windows, "bytes binary, lang string").collect()
    rows = sorted((r["lang"], bytes(r["bytes"])) for r in rows)
    languages = sorted({lang for lang, _ in rows})
    network = ByteNetwork(languages)
    if rows:
        data = np.frombuffer(b"".join(data for _, data in rows), np.uint8).reshape(len(rows), WINDOW)
        network.fit(data, np.searchsorted(languages, [lang for lang, _ in rows]))
    return network


def identify_languages(
    docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, the mean probability over the whole text.

    NULL texts and texts without letters are ``und`` with score 0.  Repeated
    rows and rows without an id each give a row; other columns are not read.
    """
    source = docs.select(docs[id_col].alias("doc_id"), text_of(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = network.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return map_batches(source, scan, f"doc_id {id_type}, lang_pred string, score double")
