"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Each anchor is scored against all rows.  Its positives are its best rows of the
same label, and each positive opens a window of scores for its negatives.  The
windows overlap, so a plain search would look at the same rows once per
positive.  Here the upper limits of an anchor's windows cut the scores into
disjoint slots instead: tasks keep the best few negatives of each slot, and the
answer for a window is its own slot followed by the slots below it.

Anchors and rows meet in a grid of cells, one task each.  A cell holds a bounded
strip of anchors and reads its share of the rows batch by batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, written
from cohortlens.operators.joins import shuffle_partitions

#: Anchors that one task holds in memory, with the best rows found for them.
STRIP = 16_384
#: Anchors and rows that are scored at once.
TILE = (1024, 2048)


def _matrix(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """The vectors as rows of whole numbers, cut or filled with zeros to ``width``."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, part in zip(out, np.split(values, np.cumsum(lengths)[:-1]), strict=True):
        row[: len(part)] = part[:width]
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, in single precision where that is exact."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64
    return a.astype(kind) @ b.astype(kind).T


class _Best:
    """The best ``keep`` rows of each slot of some anchors: higher scores first, then smaller ids."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.slot = np.empty(0, np.int64)
        self.score = np.empty(0)
        self.row = np.empty(0, np.int64)
        self.least = np.full(slots, -np.inf)

    def add(self, slot: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        good = score >= self.least[slot]
        if not good.any():
            return
        slot, score, row = (np.concatenate(x) for x in ((self.slot, slot[good]), (self.score, score[good]), (self.row, row[good])))
        order = np.lexsort((row, -score, slot))
        slot, score, row = slot[order], score[order], row[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = place == self.keep - 1
        self.least[slot[full]] = score[full]
        kept = place < self.keep
        self.slot, self.score, self.row = slot[kept], score[kept], row[kept]


def _best_rows(cells: DataFrame, same_label: bool, keep: int, scale: float) -> DataFrame:
    """For each cell, anchor and slot: the best ``keep`` rows of the anchor's label, or of other labels."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        tiles: list[tuple] | None = None
        for batch in batches:
            is_anchor = batch.column("uppers").is_valid()
            anchors, rows = batch.filter(is_anchor), batch.filter(pc.invert(is_anchor))
            if len(anchors):
                held.append(anchors)
            if not len(rows) or not held:
                continue
            if tiles is None:
                table = pa.Table.from_batches(held).combine_chunks()
                width = max(pc.max(pc.list_value_length(table["vector"])).as_py(), 1)
                tiles = []
                for part in table.to_batches(max_chunksize=TILE[0]):
                    uppers = _matrix(part.column("uppers"), len(part.column("uppers")[0]), 1.0)
                    tiles.append((
                        part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width, scale),
                        uppers, part.column("lowest").to_numpy(), _Best(uppers.size, keep),
                    ))
            for first in range(0, len(rows), TILE[1]):
                part = rows.slice(first, TILE[1])
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = _matrix(part.column("vector"), width, scale)
                for anchor_ids, anchor_labels, anchor_vectors, uppers, lowest, best in tiles:
                    scores = _products(anchor_vectors, vectors)
                    fits = (anchor_labels[:, None] == labels) == same_label
                    fits &= (scores <= uppers[:, :1]) & (scores >= lowest[:, None]) & (anchor_ids[:, None] != ids)
                    anchor, row = np.nonzero(fits)
                    found = scores[anchor, row].astype(np.float64)
                    slot = (found[:, None] <= uppers[anchor]).sum(axis=1) - 1
                    best.add(anchor * uppers.shape[1] + slot, found, ids[row])
        for anchor_ids, _, _, uppers, _, best in tiles or ():
            anchor, slot = np.divmod(best.slot, uppers.shape[1])
            limit = float(2**63 - 1024)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor_ids[anchor]), pa.array(slot.astype(np.int32)),
                 pa.array(np.clip(best.score, -limit, limit).astype(np.int64)), pa.array(best.row)],
                names=["anchor_id", "slot", "score", "row_id"],
            )

    found = map_batches(cells, scan, "anchor_id bigint, slot int, score bigint, row_id bigint")
    # Ascending order of (-score, id) puts the best first; each cell gave at most ``keep`` rows.
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "row_id")))
    return found.groupBy("anchor_id", "slot").agg(F.slice(ranked, 1, keep).alias("best"))


def _cells(anchors: DataFrame, rows: DataFrame, strips: int) -> DataFrame:
    """Anchors and rows dealt to a grid of cells, one partition each, anchors first."""
    parts = max(1, -(-shuffle_partitions(rows.sparkSession) // strips))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = anchors.withColumn("strip", of(strips)).withColumn("part", every(parts))
    right = rows.withColumn("part", of(parts)).withColumn("strip", every(strips))
    both = left.unionByName(right, allowMissingColumns=True)
    cell = F.col("strip") * parts + F.col("part")
    dealt = both.withColumn("cell", cell).repartitionById(strips * parts, F.col("cell"))
    return dealt.sortWithinPartitions(F.col("uppers").isNull()).drop("cell", "strip", "part")


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Rows with an id, a label and finite components; of rows that share an id, the least one."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = rows.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector")
    )
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    least = rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r"))
    return rows.join(repeated, "id", "left_anti").unionByName(least.select("id", "r.label", "r.vector"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256.0,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    strip: int = STRIP,
) -> DataFrame:
    """Negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    Components count as ``floor(scale * x)``; a score is the inner product with
    the anchor, exact up to 2^53.  Higher scores come first, ties by smaller id.
    An anchor (a row whose id satisfies ``is_anchor``) has as positives its first
    ``positives`` other rows of its label, fewer if there are no more.  A positive
    gets the first ``negatives`` rows of other labels that score between
    ``window`` percent of its own score; rank counts them from 1.  A positive
    without such rows (always so below zero) gives no row, nor does an anchor
    without positives.

    Rows take no part when the id, label or vector is NULL or a component is NULL
    or not finite.  Shorter vectors are filled with zeros.  Of rows that share an
    id only the least (label, vector) counts.  Ids and labels are whole numbers.
    Other columns are not read.
    """
    low, high = window
    rows = written(_usable(vectors, id_col, vector_col, label_col), "vectors")
    anchors = rows.where(is_anchor(F.col("id")))
    strips = max(1, -(-anchors.count() // strip))

    everything = F.array(F.lit(float("inf")))
    open_anchors = anchors.withColumns({"uppers": everything, "lowest": F.lit(float("-inf"))})
    found = _best_rows(_cells(open_anchors, rows, strips), True, positives, scale)
    score = lambda x: -x["minus"]
    found = written(found.select("anchor_id", "best"), "positives")

    # Floor and ceiling of the window's ends, in whole numbers.
    upper = lambda x: F.floor(score(x).cast("decimal(20,0)") * high / 100)
    lower = lambda x: F.ceil(score(x).cast("decimal(20,0)") * low / 100)
    # A window below zero is empty; its positives are last, and their slots catch nothing that is asked for.
    limits = found.where(F.exists("best", lambda x: score(x) >= 0)).select(
        F.col("anchor_id").alias("id"),
        # As many slots for every anchor: the last limit repeats where positives are few.
        F.transform(
            F.sequence(F.lit(1), F.lit(positives)),
            lambda i: upper(F.get("best", F.least(i, F.size("best")) - 1)).cast("double"),
        ).alias("uppers"),
        F.array_min(F.transform(F.filter("best", lambda x: score(x) >= 0), lower)).cast("double").alias("lowest"),
    )
    slots = _best_rows(_cells(anchors.join(limits, "id"), rows, strips), False, negatives, scale)
    by_anchor = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "best"))).alias("slots"))

    asked = found.select("anchor_id", F.posexplode("best").alias("place", "positive"))
    # Slots are numbered downwards, so those from the positive's own slot on are in descending order.
    below = F.flatten(F.transform(F.filter("slots", lambda s: s["slot"] >= F.col("place")), lambda s: s["best"]))
    chosen = F.filter(F.slice(below, 1, negatives), lambda x: score(x) >= lower(F.col("positive")))
    return (
        asked.where(score(F.col("positive")) >= 0).join(by_anchor, "anchor_id")
        .select("anchor_id", "positive", F.posexplode(chosen).alias("rank", "negative"))
        .select(
            "anchor_id",
            F.col("positive.row_id").alias("positive_id"),
            (F.col("rank") + 1).alias("rank"),
            F.col("negative.row_id").alias("negative_id"),
            score(F.col("positive")).alias("positive_score"),
            score(F.col("negative")).alias("negative_score"),
        )
    )
