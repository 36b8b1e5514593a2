"""Conversation structure: find faults in chat turns and repair each conversation at least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Turns can be kept, given another role, deleted or inserted,
each at a price.  The cheapest repair is found by depth-first branch and bound:
an explicit stack of partial repairs, a lower bound for the rest of the
conversation, and the best complete repair so far.  A table for each turn and
role reached drops partial repairs that are no better than one already seen.

Conversations are streamed through tasks in order.  A long one is searched in
blocks: the best repair for each role that a block can end with is carried into
the next, so memory holds one block of turns and one letter for each turn before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import map_batches, written

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: What stands last in the repaired part: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns of a conversation that are searched at once.
BLOCK = 512
NEVER = float("inf")
SOUND_PAIRS = {"su", "ua", "au"}

#: A turn as the search sees it: the role's initial, whether the text is cut off, and how often it must be deleted instead.
Turn = tuple[str, bool, int]


def reply_to(last: int) -> int:
    """The role, user or assistant, that may follow."""
    return ASSISTANT if last == USER else USER


def after_keeping(last: int, initial: str) -> int | None:
    """What stands last once a turn with this initial is kept; None where it may not follow."""
    if initial == "s":
        return SYSTEM if last == NOTHING else None
    reply = reply_to(last)
    return reply if initial == ROLE_NAMES[reply][0] else None


def edits(turn: Turn, last: int) -> Iterator[tuple[str, int, int]]:
    """(letters, cost, what stands last) for each way to deal with a turn."""
    initial, truncated, forced = turn
    if forced:
        yield DELETE * forced, DELETE_COST * forced, last
        return
    yield DELETE, DELETE_COST, last
    extra = TRUNCATED_COST if truncated else 0
    kept = after_keeping(last, initial)
    if kept is not None:
        yield KEEP, extra, kept
    yield REROLE, REROLE_COST + extra, reply_to(last)


def lower_bounds(turns: list[Turn], goals: tuple[int, ...]) -> list[list[float]]:
    """Least cost to repair the turns from each place on, by what stands last there."""
    bounds: list[list[float]] = [[0 if last in goals else NEVER for last in range(4)]]
    for turn in [None, *reversed(turns)]:
        rest = bounds[-1]
        now = rest.copy() if turn is None else [min(cost + rest[then] for _, cost, then in edits(turn, last)) for last in range(4)]
        for _ in range(2):  # two insertions lead to every role that insertions can reach
            now = [min(cost, INSERT_COST + now[reply_to(last)]) for last, cost in enumerate(now)]
        bounds.append(now)
    return bounds[:0:-1]


def cheapest_repair(turns: list[Turn], starts: dict[int, tuple[int, str]], goals: tuple[int, ...]) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest repair that ends with one of ``goals``; of equals, the least audit.

    ``starts`` has the cost and audit so far by what stands last before the turns.
    """
    bounds = lower_bounds(turns, goals)
    best: tuple[float, str] = (NEVER, "")
    seen: dict[tuple[int, int], tuple[int, str]] = {}
    stack = sorted(((cost + bounds[0][last], audit, 0, last, cost) for last, (cost, audit) in starts.items()), reverse=True)
    while stack:
        bound, audit, place, last, cost = stack.pop()
        if (bound, audit) >= best or seen.get((place, last), (NEVER, "")) <= (cost, audit):
            continue
        seen[place, last] = (cost, audit)
        if place == len(turns) and last in goals:
            best = min(best, (cost, audit))
        options = [(INSERT, INSERT_COST, reply_to(last), place)]
        if place < len(turns):
            options += [(letters, price, then, place + 1) for letters, price, then in edits(turns[place], last)]
        branches = [(cost + price + bounds[to][then], audit + letters, to, then, cost + price) for letters, price, then, to in options]
        stack += sorted(branches, reverse=True)  # the most promising one is tried first
    return None if best[0] == NEVER else best


class _Repair:
    """The repair of one conversation, block by block.

    Between blocks an audit is a digit, which ranks the audits so far, and the
    insertions at their end.  Two audits over the same turns of which one starts
    with the other differ in such insertions only, so these keys sort like the
    whole audits.
    """

    def __init__(self):
        self.turns: list[Turn] = []
        self.open = {NOTHING: (0, "0")}
        self.audits: list[tuple] = [()]

    def add(self, turn: Turn) -> None:
        if len(self.turns) >= BLOCK:
            found = {last: cheapest_repair(self.turns, self.open, (last,)) for last in range(4)}
            found = {last: repair for last, repair in found.items() if repair}
            stems = sorted({audit.rstrip(INSERT) for _, audit in found.values()})
            self.open = {
                last: (cost, str(stems.index(stem := audit.rstrip(INSERT))) + audit[len(stem):]) for last, (cost, audit) in found.items()
            }
            self.audits = [(self.audits[int(stem[0])], stem[1:]) for stem in stems]
            self.turns = []
        self.turns.append(turn)

    def finish(self) -> tuple[int, str]:
        cost, audit = cheapest_repair(self.turns, self.open, COMPLETE)
        pieces, earlier = [audit[1:]], self.audits[int(audit[0])]
        while earlier:
            earlier, piece = earlier
            pieces.append(piece)
        return cost, "".join(reversed(pieces))


class _Conversation:
    """Counts and repair of one conversation, turn by turn."""

    def __init__(self):
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.latest = self.initial = None
        self.repair = _Repair()

    def add(self, turn: int | None, initial: str, fault: str | None, copies: int) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.turns = turn, self.turns + 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in SOUND_PAIRS
        self.illegal += copies - 1
        self.initial = initial
        surplus = copies if fault in ("blank", "duplicate") else copies - 1
        if fault == "blank":
            self.blank += copies
        else:
            self.duplicate += surplus
            self.truncated += fault == "truncated"
        if surplus < copies:
            self.repair.add((initial, fault == "truncated", 0))
        if surplus:
            self.repair.add((initial, False, surplus))

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.latest - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.finish()


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(" "))


def distinct_turns(rows: DataFrame) -> DataFrame:
    """Equal turns counted once: conv_id, turn, role, text, copies and the first fault of each.

    A turn is a duplicate when its conversation has the same role and text at an earlier turn.
    """
    turns = rows.groupBy(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), _text("role").alias("role"), _text("text").alias("text")
    ).agg(F.count(F.lit(1)).alias("copies"))
    turns = turns.withColumn("said", F.sha2(F.concat_ws("\n", F.sha2("role", 256), F.sha2("text", 256)), 256))
    turns = written(turns, "turns")
    again = turns.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said")).agg(
        F.min(F.struct("turn")).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1")
    body = F.rtrim("text", F.lit(SPACE))
    later = F.col("_first").isNotNull() & ~F.col("_first.turn").eqNullSafe(F.col("turn"))
    fault = (
        F.when(body == "", "blank").when(later, "duplicate").when(~F.substring(body, -1, 1).isin(*".!?"), "truncated")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said"))
    return turns.join(again, same, "left").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """For each conversation of ``distinct_turns``: counts of its faults, and cost and audit of its repair."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, now, conversation, done = None, None, None, []

        def finished() -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * len(counts), pa.string()]
            columns = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", *counts, "audit"]
            )

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conversation is None or conv_id != now:
                    if conversation:
                        done.append((now, *conversation.row()))
                    now, conversation = conv_id, _Conversation()
                conversation.add(*turn)
            if done:
                yield finished()
                done = []
        if conversation:
            done.append((now, *conversation.row()))
            yield finished()

    seen = ordered.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "copies")
    schema = ", ".join([f"conv_id {id_type}", *(f"{c} bigint" for c in counts), "audit string"])
    return map_batches(seen, plan, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place from 0, role, text.

    Each conversation lies in one partition, in order.
    """
    both = plans.select("conv_id", "audit").unionByName(turns.drop("fault"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, audit, at, last, place, out = None, "", 0, NOTHING, 0, []

        def put(role: str, text: str) -> None:
            nonlocal place
            out.append((now, place, role, text))
            place += 1

        def put_inserted() -> None:
            nonlocal at, last
            while audit[at : at + 1] == INSERT:
                at, last = at + 1, reply_to(last)
                put(ROLE_NAMES[last], "")

        for batch in batches:
            for conv_id, plan, role, text, copies in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text", "copies")), strict=True
            ):
                if plan is not None:
                    put_inserted()
                    now, audit, at, last, place = conv_id, plan, 0, NOTHING, 0
                    continue
                put_inserted()
                letter, at = audit[at], at + copies
                if letter == KEEP:
                    last = after_keeping(last, role[:1])
                    put(role, text)
                elif letter == REROLE:
                    last = reply_to(last)
                    put(ROLE_NAMES[last], text)
            yield _turn_batch(out, batch.schema.field("conv_id").type)
            out = []
        put_inserted()
        if out:
            yield _turn_batch(out, batch.schema.field("conv_id").type)

    return map_batches(ordered, apply, f"conv_id {id_type}, place bigint, role string, text string")


def _turn_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    types = [id_type, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "place", "role", "text"]
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``, as lines ``role:text``."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        batch = None
        for batch in batches:
            ids, digests = [], []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if state:
                        ids.append(now)
                        digests.append(state.hexdigest())
                    now, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], names=["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema.field(0).type), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    return map_batches(repaired, digest, f"conv_id {id_type}, sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and a digest of the repaired turns.

    ``rows`` has conv_id, turn, role and text; turns are taken in order of
    (turn, role, text), NULL turns first.  ``gaps`` counts missing turn numbers;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit in order: Keep (free), Rerole to user or
    assistant (1), Delete (2; blank and duplicate turns must go), Insert an empty
    turn (5).  Truncated turns that stay cost 5 more.  Of the cheapest repairs the
    one with the least audit counts.

    NULL roles and texts read as one space; a turn whose role does not start with
    s, u or a cannot stay as it is.  Rows without a conv_id are one
    conversation.  Equal rows are duplicates of the first.  Other columns are not
    read, and an empty table gives no rows.
    """
    turns = written(distinct_turns(rows), "turns-with-faults")
    plans = written(repair_plans(turns), "repair-plans")
    digests = conversation_digests(repaired_turns(turns, plans)).select(F.col("conv_id").alias("_conv"), "sha256")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        plans["*"], F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
