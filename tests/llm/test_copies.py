"""Exact and near copies, components and shards against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cohortlens.llm import exact_copies as exact
from cohortlens.llm import near_copies as near
from cohortlens.llm.common import kept_documents
from cohortlens.llm.components import smallest_reachable
from cohortlens.llm.sharding import least_loaded, shard_documents


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("limit", [48 << 20, 2000])
def test_exact_copies_equal_grouping(documents, no_documents, monkeypatch, limit):
    monkeypatch.setattr(exact, "TRIE_BYTES", limit)
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab \n", k=rng.randint(0, 8))) for _ in range(500)]
    docs = documents(texts + ["prefix " * 40 + "é" * n for n in range(30)] * 2)
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        text = r["text"] or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), r["doc_id"] is None, r["doc_id"]))
    found = exact.exact_copies(docs).collect()
    assert len(found) == len(rows)
    assert sum(r["kept"] for r in found) == len(groups)
    text_of = {r["doc_id"]: re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in rows}
    for r in found:
        if r["doc_id"] is not None:
            group = groups[text_of[r["doc_id"]]]
            assert r["keep_id"] == min(group)[2] and r["group_size"] == len(group)
            assert r["text_sha256"] == hashlib.sha256(text_of[r["doc_id"]].encode()).hexdigest()
            assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert exact.exact_copies(no_documents).count() == 0


def test_trie_releases_only_what_left_the_path():
    trie, texts = exact.RadixTrie(), sorted({b"", b"a", b"ab", b"abc", b"abd", b"b", b"ba"})
    released = []
    for text in texts:
        trie.node(text).value = text
        released += trie.release(text)
        assert all(r < text for r in released)
    released += trie.release()
    assert sorted(released) == texts and trie.held == 0


def test_kept_documents_keeps_all_columns(spark, documents):
    docs = documents(["a", "a", "b"], odd=True)
    stay = kept_documents(docs, exact.exact_copies(docs))
    assert stay.columns == docs.columns
    texts = [re.sub(r"\s", "", r["text"] or "") for r in stay.collect() if r["doc_id"] is not None]
    assert len(texts) == len(set(texts)) and "b" in texts


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [4096, 3])
def test_near_copies_equal_brute_force(documents, no_documents, monkeypatch, tile):
    monkeypatch.setattr(near, "TILE", tile)
    rng = random.Random(4)
    texts = []
    for _ in range(25):
        words = [rng.choice("ABCdefgh") + str(rng.randint(0, 99)) for _ in range(150)]
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(150)] = "changed"
    docs = documents(texts)
    rows = {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}
    prints = {i: _fingerprint(t) for i, t in rows.items()}
    links = [(a, b) for a, b in combinations(rows, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = _components(rows, links)
    assert len(set(expected.values())) < len(set(prints.values()))
    found = near.near_copies(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        if r["doc_id"] is not None:
            assert r["fingerprint"] == f"{prints[r['doc_id']]:016x}"
            assert r["component_id"] == expected[r["doc_id"]]
    assert near.near_copies(no_documents).count() == 0


def test_hash_tables_are_not_broadcast(spark):
    prints = spark.createDataFrame([(1, 1), (3, 2)], "print bigint, first_id bigint")
    plan = near._links(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_masks_cover_every_set_of_positions():
    masks = near.covering_masks(4)
    assert len(masks) == 31
    rng = random.Random(6)
    for _ in range(20_000):
        changed = sum(1 << p for p in rng.sample(range(64), 4))
        assert any(mask & changed == 0 for mask in masks)


def test_spanning_links_join_what_is_in_reach():
    rng = np.random.default_rng(8)
    prints = rng.integers(0, 1 << 12, 60).astype(np.uint64) | np.uint64(1 << 63)
    links = [(a, b) for a, b in combinations(range(60), 2) if int(prints[a] ^ prints[b]).bit_count() <= 2]
    assert _components(range(60), near.spanning_links(prints, 2)) == _components(range(60), links)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, n) for n in range(201, 240)] + [(300, 300), (7, 5), (5, 7)]
    links += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)]
    expected = _components({n for link in links for n in link}, links)
    found = smallest_reachable(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in expected.items() if n != 300}
    assert len(found) == len(expected) - 1


def test_shards_are_even_and_keep_copies_together(documents, no_documents):
    rng = random.Random(1)
    texts = ["w" * rng.randint(1, 4000) for _ in range(900)] + ["copy " * 20] * 100
    docs = documents(texts)
    rows = shard_documents(docs, 5).collect()
    assert len(rows) == docs.count()
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    loads = [sum(r["size"] for r in members) for members in shards.values()]
    assert len(shards) == 5 and max(loads) - min(loads) < 0.05 * max(loads)
    assert all(sorted(r["slot"] for r in m) == list(range(len(m))) for m in shards.values())
    assert len({r["shard"] for r in rows if r["doc_id"] is not None and 900 <= r["doc_id"] < 1000}) == 1
    assert shard_documents(no_documents, 5).count() == 0
    assert least_loaded([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
