"""Repaired conversations equal an exhaustive search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

from cohortlens.llm import conversations
from cohortlens.llm.conversations import repair_conversations

SPACE = " \t\n\v\f\r"


def exhaustive_repair(rows):
    """(cost, audit, repaired turns) by trying edits in order of (cost, audit) until one fits."""
    seen, forced, cut = set(), [], []
    for role, text in rows:
        body = text.strip(SPACE)
        forced.append(not body or (role, text) in seen)
        cut.append(bool(body) and body[-1] not in ".!?")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, i, out = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in out)  # a turn without a role fits nowhere
        if (i, initials[-1:]) in done:
            continue
        body = initials[1:] if initials[:1] == "s" else initials
        if body != ("ua" * len(body))[: len(body)]:
            continue
        done.add((i, initials[-1:]))
        if i == len(rows) and (not out or (body and len(body) % 2 == 0)):
            return cost, audit, out
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", i, (*out, (role, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, out))
            if not forced[i]:
                heapq.heappush(queue, (cost + 5 * cut[i], audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 1 + 5 * cut[i], audit + "R", i + 1, (*out, (new, text))))


def expected_row(conv_id, rows):
    rows = sorted(((turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    said, counts = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in rows:
        body = text.strip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in said else "truncated" if body[-1] not in ".!?" else None
        said.add((role, text))
        if fault:
            counts[fault] += 1
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit, out = exhaustive_repair([r[1:] for r in rows])
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
    return (conv_id, gaps, *counts.values(), illegal, cost, audit, digest)


def made_up_conversations(n, longest, seed):
    """Random chat turns, made up for this test, with every kind of fault."""
    rng = random.Random(seed)
    texts = ["Hi there.", "Why?", "cut off", "", " \n", "Fine! ", None, "Yes."]
    for conv_id in range(n):
        for turn in range(rng.randint(1, longest)):
            row = (conv_id, rng.choice([turn, turn, turn, turn + 5, None]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None]), rng.choice([*texts, f"Sentence {turn}.", f"Sentence {turn}."]))
            yield from [row] * rng.choice([1, 1, 1, 1, 3])


def check(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, fault string, copies int")
    by_id = defaultdict(list)
    for conv_id, *row in rows:
        by_id[conv_id].append(row)
    found = {r[0]: tuple(r) for r in repair_conversations(df.repartition(3)).collect()}
    assert found == {conv_id: expected_row(conv_id, own) for conv_id, own in by_id.items()}


def test_equals_exhaustive_search(spark):
    check(spark, [*made_up_conversations(150, 9, 1), (None, 1, "user", "No id?"), (None, 2, "assistant", "None.")])


def test_blocks_do_not_change_the_repair(monkeypatch):
    turns = random.Random(3)
    for size in (1, 2, 5):
        monkeypatch.setattr(conversations, "BLOCK", size)
        for _ in range(300):
            rows = [(turns.choice("suaat"), turns.random() < 0.2, turns.choice([0, 0, 0, 2])) for _ in range(turns.randint(1, 14))]
            whole = conversations.cheapest_repair(rows, {conversations.NOTHING: (0, "")}, conversations.COMPLETE)
            repair = conversations._Repair()
            for row in rows:
                repair.add(row)
            assert repair.finish() == whole


def test_long_conversation_and_empty_table(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Turn {i}" + "." * (i % 11 > 0)) for i in range(1500)]
    df = spark.createDataFrame(rows + [(8, 1, "user", "a" * 500_000)], "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert len(found[7].audit) >= 1500 and found[7].truncated == 137 and found[8].audit == "D"
    assert repair_conversations(df.limit(0)).collect() == []
