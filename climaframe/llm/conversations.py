"""Repair of chat conversations into alternating turns at the least cost of edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5  # what each edit costs
TRUNCATED = 5  # what an unfinished turn costs unless it is deleted
ROWS_AT_ONCE = 64

# What a repaired conversation has so far: nothing, a system turn, a turn of the user that
# lacks its answer, or whole pairs. It may end with nothing or with whole pairs.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
FOLLOWED = {("s", EMPTY): SYSTEM, ("u", EMPTY): ASKED, ("u", SYSTEM): ASKED, ("u", ANSWERED): ASKED, ("a", ASKED): ANSWERED}
NEXT = (ASKED, ASKED, ANSWERED, ASKED)  # after an inserted turn or one with a new role
NEVER = 1 << 60
GOAL = (0, NEVER, NEVER, 0)

Turn = tuple[str, bool, bool]  # the role's initial, whether it must go, whether it is truncated


def row_edits(turn: Turn, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn as (initial, cost, state after it), initials in order."""
    initial, must_go, truncated = turn
    yield "D", DELETE, state
    if not must_go:
        extra = TRUNCATED if truncated else 0
        if (initial, state) in FOLLOWED:
            yield "K", KEEP + extra, FOLLOWED[initial, state]
        yield "R", REROLE + extra, NEXT[state]


def least_edits(turns: list[Turn], after: tuple[int, ...], starts: tuple[int, ...] = (EMPTY,)
                ) -> tuple[list[list[str]], tuple[int, ...]]:
    """The cheapest edits of successive turns from each state in ``starts``.

    ``after`` has the cost of the best way on from each state behind the last turn. Returns for
    each turn and state the initials of the edits up to and with that turn's own, and the
    cost from each state before the first turn (a lower bound for states not in ``starts``).

    This is the auction algorithm for shortest paths. Each node, a place between turns and a
    state, has a price, at first a lower bound of its cost to the end. A path grows from
    the start along arcs that their prices cover; where none is covered, the last node's
    price rises to the cheapest arc and the path falls back by one node. When it gets to the
    end, prices are exact along every shortest path, so their arcs are tight: the least
    initials are then read off among the tight arcs that lead to the end.
    """
    size, end = len(turns), 4 * len(turns) + 4
    arcs: list[list[tuple[str, int, int]]] = []
    for place in range(size + 1):
        for state in range(4):
            out = [("I", INSERT, 4 * place + NEXT[state])]
            if place < size:
                out += [(edit, cost, 4 * place + 4 + to) for edit, cost, to in row_edits(turns[place], state)]
            elif after[state] < NEVER:
                out.append(("", after[state], end))
            arcs.append(sorted(out))
    price = [min(after)] * (end + 1)
    price[end] = 0
    for place in range(size - 1, -1, -1):
        price[4 * place:4 * place + 4] = [price[4 * place + 4] + DELETE * turns[place][1]] * 4

    for start in starts:
        path = [start]
        while path[-1] != end:
            node = path[-1]
            cost, to = min([(cost + price[to], to) for _, cost, to in arcs[node]])
            if price[node] < cost:
                price[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)

    # The first edits on the way from each node, up to the next place; None where no tight way leads to the end.
    ways: list[tuple[str, int] | None] = [None] * end + [("", end)]
    for place in range(size, -1, -1):
        nodes = range(4 * place, 4 * place + 4)
        for _ in range(3):  # at most two inserted turns follow each other at one place
            for node in nodes:
                for edit, cost, to in arcs[node]:
                    if ways[to] and price[node] == cost + price[to]:
                        ways[node] = (edit + ways[to][0], ways[to][1]) if to in nodes else (edit, to)
                        break
    plans = [[way[0] if (way := ways[4 * place + state]) else "" for state in range(4)] for place in range(size)]
    if size:  # turns inserted at the end belong to the last turn's edits
        plans[-1] = [plan + ways[way[1]][0] if (way := ways[4 * size - 4 + state]) else ""
                     for state, plan in enumerate(plans[-1])]
    return plans, tuple(price[:4])


def _runs(values: list) -> Iterator[tuple[int, int]]:
    """The bounds of each run of equal values."""
    first = 0
    for at in range(1, len(values) + 1):
        if at == len(values) or values[at] != values[first]:
            yield first, at
            first = at


def _with_plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the best edits of each turn. Conversations come whole, from their last turn to the first."""
    open_conversation, after = None, GOAL
    for batch in batches:
        keys = batch.column("conversation").to_pylist()
        turns = list(zip(*(batch.column(c).to_pylist() for c in ("initial", "must_go", "truncated"))))
        plans = []
        for first, last in _runs(keys):
            if open_conversation != (keys[first],):
                open_conversation, after = (keys[first],), GOAL
            for at in range(first, last, ROWS_AT_ONCE):
                part = turns[at:min(at + ROWS_AT_ONCE, last)]
                whole = at + len(part) == last < len(keys)  # the conversation's first turn is in this part
                found, after = least_edits(part[::-1], after, (EMPTY,) if whole else (EMPTY, SYSTEM, ASKED, ANSWERED))
                plans += found[::-1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.list_(pa.string()))],
                                         [*batch.schema.names, "plans"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the planned edits. Conversations come whole, from their first turn to the last."""
    conversation, state, before = None, EMPTY, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            key = row["conversation"]
            if conversation != (key,):
                conversation, state, before = (key,), EMPTY, None
            illegal = before is not None and before + row["initial"] not in ("su", "ua", "au")
            before = row["initial"]
            for edit in row["plans"][state]:
                if edit == "I":
                    state = NEXT[state]
                    out.append((key, None, edit, INSERT, "user" if state == ASKED else "assistant", "", None, False))
                    continue
                cost, after = next((cost, to) for name, cost, to in
                                   row_edits((row["initial"], row["must_go"], row["truncated"]), state) if name == edit)
                role = row["role"] if edit != "R" else "user" if after == ASKED else "assistant"
                out.append((key, row["turn"], edit, cost, role, row["text"], row["fault"], illegal))
                state = after
        if out:
            kinds = (batch.schema.field("conversation").type, batch.schema.field("turn").type, pa.string(), pa.int64(),
                     pa.string(), pa.string(), pa.string(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(side, kind) for side, kind in zip(zip(*out), kinds)],
                                             ["conversation", "turn", "edit", "cost", "role", "text", "fault", "illegal"])


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """Edit each conversation at the least cost until it is empty or has an optional system turn
    and then pairs of a user's and an assistant's turn. Roles are told by their initials.

    A turn is kept (K, cost 0), gets the role of user or assistant (R, 1) or is deleted (D, 2);
    empty turns may be inserted (I, 5). A turn has at most one fault, the first that holds:
    ``blank`` (white space only), ``duplicate`` (role and text occurred earlier) or ``truncated``
    (not ended by ``.``, ``!`` or ``?``). The first two must be deleted; the last costs 5 more
    unless deleted. Of equally cheap ways, the one with the least initials in order is taken.

    Returns one row for each edit, in order within a partition: conversation, turn, edit, cost, role,
    text (of deleted turns, the old ones), fault, and illegal: whether a turn could not follow the one
    before it as they were given. A null role or text is read as one space. Turns go by number, null first,
    and those with one number by role and text. Other columns are not read.

    A conversation is read by one task, but never held: one pass from its end prices the
    edits, a second from its start applies them, and Spark's sorting in between can spill.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(key).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text")).repartition("conversation")
    nth = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn")))
    ended = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(ended == "", "blank").when(F.col("nth") > 1, "duplicate")
             .when(~F.substring(ended, -1, 1).isin(".", "!", "?"), "truncated"))
    found = (rows.withColumn("nth", nth).withColumn("fault", fault)
             .withColumn("initial", F.substring("role", 1, 1))
             .withColumn("must_go", F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)))
             .withColumn("truncated", F.coalesce(F.col("fault") == "truncated", F.lit(False))))
    order = ["turn", "role", "text", "nth"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields)
    planned = (found.sortWithinPartitions("conversation", *[F.desc_nulls_last(c) for c in order])
               .mapInArrow(_with_plans, f"{kinds}, plans array<string>"))
    return (planned.sortWithinPartitions("conversation", *[F.asc_nulls_first(c) for c in order])
            .mapInArrow(_edited, f"conversation {found.schema['conversation'].dataType.simpleString()}, "
                                 f"turn {found.schema['turn'].dataType.simpleString()}, edit string, cost bigint, role string, "
                                 "text string, fault string, illegal boolean"))


class _Summary:
    """Sums up one conversation edit by edit."""

    NAMES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

    def __init__(self, key: object):
        self.key, self.first, self.last, self.turns = key, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        self.illegal, self.cost, self.audit, self.digest, self.began = 0, 0, bytearray(), hashlib.sha256(), False

    def add(self, turn: int | None, edit: str, cost: int, role: str, text: str, fault: str | None, illegal: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.faults[fault] += 1
        self.illegal += illegal
        self.cost += cost
        self.audit += edit.encode()
        if edit != "D":
            self.digest.update(("\n" if self.began else "").encode() + f"{role}:{text}".encode())
            self.began = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"], self.illegal,
                self.cost, self.audit.decode(), self.digest.hexdigest())


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``, whose order it relies on.

    gaps counts the turn numbers that are missing between the first and the last; audit has the
    initials of all edits, and repaired_sha256 is the digest of the repaired turns, written
    as role:text and joined by line breaks.
    """
    kind = repaired.schema["conversation"].dataType.simpleString()

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, names = None, ["conversation", *_Summary.NAMES]
        key_type = pa.null()
        kinds = [pa.int64()] * 6 + [pa.string()] * 2

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(side, t) for side, t in zip(zip(*rows), [key_type, *kinds])], names)

        for batch in batches:
            key_type, done = batch.schema.field("conversation").type, []
            for key, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or summary.key != key:
                    if summary:
                        done.append(summary.row())
                    summary = _Summary(key)
                summary.add(*edit)
            if done:
                yield batch_of(done)
        if summary:
            yield batch_of([summary.row()])

    return repaired.mapInArrow(summarize, f"conversation {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                          "illegal bigint, cost bigint, audit string, repaired_sha256 string")
