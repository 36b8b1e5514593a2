"""Exact copies of texts, found by inserting whole texts into compressed radix tries.

Texts are compared without white space.  Each task first inserts its own rows
into a trie, so a text copied a million times leaves a task once.  The distinct
texts are then dealt out by length and content hash, and each owner task
inserts the full byte strings into a trie whose terminal nodes hold the copy
that stays and the number of copies.  Owners read their texts in byte order:
everything left of the current path is complete, and when a trie grows past its
memory limit those subtrees are emitted and released.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, text_of, utf8_of, written

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text that a trie may hold before it releases subtrees.
TRIE_BYTES = 48 << 20
#: What a node takes besides its label, about.
NODE_BYTES = 300


class Node:
    """A trie node: the bytes on the edge to it, its children by first byte, and its value."""

    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, Node] = {}
        self.value = None


def _shared(a: bytes, b: bytes, at: int) -> int:
    """Length of the common start of ``a`` and ``b[at:]``, by halving."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """A compressed trie of byte strings that can give up its finished subtrees."""

    def __init__(self):
        self.root = Node(b"")
        self.held = 0

    def node(self, text: bytes) -> Node:
        """The terminal node of ``text``, added if it is new."""
        here, at = self.root, 0
        while at < len(text):
            below = here.children.get(text[at])
            if below is None:
                below = here.children[text[at]] = Node(text[at:])
                self.held += len(below.label) + NODE_BYTES
                return below
            if not text.startswith(below.label, at):
                shared = _shared(below.label, text, at)
                upper = here.children[text[at]] = Node(below.label[:shared])
                below.label = below.label[shared:]
                upper.children[below.label[0]] = below
                below = upper
            at += len(below.label)
            here = below
        return here

    def release(self, path: bytes | None = None) -> list:
        """Values below all edges that leave ``path``, a text in the trie; all values without one.

        What is returned is removed from the trie.
        """
        finished = []
        if path is None:
            finished, self.root, self.held = [self.root], Node(b""), 0
        here, at = self.root, 0
        while path is not None and at < len(path):
            onward = here.children.pop(path[at])
            finished += here.children.values()
            here.children = {path[at]: onward}
            here, at = onward, at + len(onward.label)
        values = []
        while finished:
            node = finished.pop()
            finished += node.children.values()
            if path is not None:
                self.held -= len(node.label) + NODE_BYTES
            if node.value is not None:
                values.append(node.value)
        return values


def _better(a: tuple, b: tuple) -> tuple:
    """The owner of two (chars, id, task, row): longest text, then smallest id, NULL ids last."""
    rank = lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0, x[2], x[3])
    return min(a, b, key=rank)


def _local_schema(id_type: str) -> str:
    return (
        f"doc_id {id_type}, task int, row bigint, node bigint, text binary, "
        f"copies bigint, owner_chars bigint, owner_id {id_type}, owner_row bigint"
    )


def _collapse_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its node, then a row per distinct text with its best owner."""
    task, trie, row, nodes = TaskContext.get().partitionId(), RadixTrie(), 0, 0
    id_type = None

    def table(members: list[tuple], texts: list[list]) -> pa.RecordBatch:
        a, b = len(members), len(texts)
        column = lambda i, kind: pa.array([None] * a + [t[i] for t in texts], kind)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([m[0] for m in members] + [None] * b, id_type),
                pa.array([task] * (a + b), pa.int32()),
                pa.array([m[1] for m in members] + [None] * b, pa.int64()),
                pa.array([m[2] for m in members] + [t[0] for t in texts], pa.int64()),
                column(1, pa.binary()),
                column(2, pa.int64()),
                pa.array([None] * a + [t[3][0] for t in texts], pa.int64()),
                pa.array([None] * a + [t[3][1] for t in texts], id_type),
                pa.array([None] * a + [t[3][3] for t in texts], pa.int64()),
            ],
            names=["doc_id", "task", "row", "node", "text", "copies", "owner_chars", "owner_id", "owner_row"],
        )

    for batch in batches:
        id_type = batch.column("doc_id").type
        members = []
        ids, chars = batch.column("doc_id").to_pylist(), batch.column("chars").to_pylist()
        for doc_id, length, text in zip(ids, chars, batch.column("text"), strict=True):
            text = text.as_py().translate(None, WHITE_SPACE)
            node, owner = trie.node(text), (length, doc_id, task, row)
            if node.value is None:
                node.value = [nodes, text, 0, owner]
                nodes += 1
                trie.held += len(text)
            node.value[2] += 1
            node.value[3] = _better(node.value[3], owner)
            members.append((doc_id, row, node.value[0]))
            row += 1
            if trie.held > TRIE_BYTES:
                yield table(members, trie.release())
                members = []
        yield table(members, [])
    if id_type is not None:
        yield table([], trie.release())


def _own_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each task's node its group's owner, size and digest; texts arrive in byte order."""
    trie, id_type = RadixTrie(), None

    def table(values: list) -> pa.RecordBatch:
        rows = [(*place, owner, size, digest) for size, owner, places, digest in values for place in places]
        owners = [r[2] for r in rows]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in rows], pa.int32()),
                pa.array([r[1] for r in rows], pa.int64()),
                pa.array([o[1] for o in owners], id_type),
                pa.array([o[2] for o in owners], pa.int32()),
                pa.array([o[3] for o in owners], pa.int64()),
                pa.array([r[3] for r in rows], pa.int64()),
                pa.array([r[4] for r in rows], pa.string()),
            ],
            names=["task", "node", "keep_id", "keep_task", "keep_row", "group_size", "text_sha256"],
        )

    for batch in batches:
        id_type = batch.column("owner_id").type
        columns = [batch.column(c).to_pylist() for c in ("task", "node", "copies", "owner_chars", "owner_id", "owner_row")]
        for text, task, number, copies, chars, owner_id, owner_row in zip(batch.column("text"), *columns, strict=True):
            text, owner = text.as_py(), (chars, owner_id, task, owner_row)
            node = trie.node(text)
            if node.value is None:
                node.value = [0, owner, [], hashlib.sha256(text).hexdigest()]
            node.value[0] += copies
            node.value[1] = _better(node.value[1], owner)
            node.value[2].append((task, number))
            if trie.held > TRIE_BYTES:
                yield table(trie.release(text))
    if id_type is not None:
        yield table(trie.release())


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are identical without white space; NULL counts as
    the empty text.  Of equal texts the longest original stays, then the
    smallest id (rows without an id last); of rows that repeat an id and a text,
    one is kept.  ``text_sha256`` is the digest of the text without white space.
    Other columns of ``docs`` are not read; an empty table gives no rows.
    """
    source = docs.select(
        docs[id_col].alias("doc_id"),
        F.char_length(text_of(text_col)).cast("bigint").alias("chars"),
        utf8_of(text_col).alias("text"),
    )
    id_type = source.schema["doc_id"].dataType.simpleString()
    local = written(map_batches(source, _collapse_task, _local_schema(id_type)), "exact-copies")
    texts = local.where(F.col("text").isNotNull())
    dealt = (
        texts.select("text", "task", "node", "copies", "owner_chars", "owner_id", "owner_row")
        .repartition(F.length("text"), F.xxhash64("text"))
        .sortWithinPartitions("text")
    )
    owners = map_batches(
        dealt,
        _own_texts,
        f"task int, node bigint, keep_id {id_type}, keep_task int, keep_row bigint, "
        "group_size bigint, text_sha256 string",
    )
    members = local.where(F.col("row").isNotNull()).select("doc_id", "task", "row", "node")
    kept = (F.col("task") == F.col("keep_task")) & (F.col("row") == F.col("keep_row"))
    return members.join(owners, ["task", "node"]).select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )
