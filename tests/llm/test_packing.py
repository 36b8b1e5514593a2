"""Packing as an exact round trip."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm.packing import ByteBpe, PackingPlan, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_plans_fill_sequences_without_gaps():
    rng = random.Random(0)
    for _ in range(200):
        capacity = rng.choice([8, 16, 50, 64])
        lengths = {rng.randint(1, capacity): rng.randint(1, 40) for _ in range(rng.randint(0, 20))}
        plan = PackingPlan(lengths, capacity, rng.choice([1, 3, 8, 50]))
        runs, sequences = sorted(plan.rows), defaultdict(list)
        for i, (length, first, sequence, offset) in enumerate(runs):
            after = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else lengths[length]
            for k in range(after - first):
                sequences[sequence + k].append((offset, length))
        assert plan.taken == lengths and len(sequences) == plan.sequences
        for places in sequences.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity


def test_plan_wastes_little():
    rng = random.Random(1)
    lengths = defaultdict(int)
    for _ in range(50_000):
        lengths[min(2048, int(rng.lognormvariate(6, 1)) + 1)] += 1
    plan = PackingPlan(lengths, 2048)
    assert plan.sequences <= 1.01 * sum(n * c for n, c in lengths.items()) / 2048


def test_packed_documents_give_the_token_ids_back(documents, no_documents):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abc de\n.é", k=rng.randint(1, 900))) for _ in range(150)] + ["<|endoftext|> x"]
    docs = documents(texts)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = pack_documents(docs, VOCABULARY, capacity=128).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 128
        pieces[r["doc_id"]][r["piece"]] = (r["start"], ids)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for r in docs.collect():
        if r["doc_id"] is not None:
            whole = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
            cut = [pieces[r["doc_id"]][i] for i in range(len(pieces[r["doc_id"]]))]
            assert [i for _, ids in cut for i in ids] == whole
            assert all(len(ids) == 128 for _, ids in cut[1:])
            assert [start for start, _ in cut] == [len(whole) - sum(len(x) for _, x in cut[i:]) for i in range(len(cut))]
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert pack_documents(no_documents, VOCABULARY).count() == 0


def test_both_tokenisers_agree_on_common_characters():
    bpe = ByteBpe(Path(VOCABULARY).read_text(encoding="utf-8"))
    for code in [*range(0x250), *range(0x2010, 0x2028)]:
        for frame in ("{}", "a{}b", " {} ", "1{}2", "\n{}{}x", "{}'s {}"):
            text = frame.replace("{}", chr(code))
            assert bpe.fast.encode_ordinary(text) == bpe.full.encode(text, add_special_tokens=False).ids


def test_long_white_space_is_tokenised():
    bpe = ByteBpe(Path(VOCABULARY).read_text(encoding="utf-8"))
    for space in (" ", "\n", " \t"):
        text = "a" + space * 1_200_000 + "b"
        assert bpe.ids(text) == bpe.full.encode(text, add_special_tokens=False).ids
