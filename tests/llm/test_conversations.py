"""Conversation repair against an exhaustive search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from climaframe.llm.conversations import ROWS_AT_ONCE, repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
SPACES = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) by trying all edits, cheapest first."""
    turns = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    agenda, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(agenda)
        if at == len(turns) and roles in ("", "a"):
            digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
        if (at, roles) in done:
            continue
        done.add((at, roles))
        due = "assistant" if roles == "u" else "user"
        heapq.heappush(agenda, (cost + 5, audit + "I", at, due[0], (*out, f"{due}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(agenda, (cost + 2, audit + "D", at + 1, roles, out))
            if faults[at] not in ("blank", "duplicate"):
                cost += 5 if faults[at] else 0
                heapq.heappush(agenda, (cost + 1, audit + "R", at + 1, due[0], (*out, f"{due}:{text}")))
                if role[0] == due[0] or (role[0], roles) == ("s", ""):
                    heapq.heappush(agenda, (cost, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))


# Made-up turns: random roles and short texts with every kind of fault.
def made_up(seed: int, conversations: int, longest: int) -> list[tuple]:
    pick = random.Random(seed)
    return [(c, pick.choice([None, *range(longest)]) if pick.random() < 0.1 else n,
             pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             pick.choice([f"Text {n}.", f"Text {n}!", "Same?", "cut off", "", " \n", None, "Ends with space. ", "é"]))
            for c in range(conversations) for n in range(pick.randint(1, longest))]


@pytest.mark.parametrize("seed, conversations, longest", [(1, 300, 7), (2, 6, 5 * ROWS_AT_ONCE)])
def test_equals_exhaustive_search(spark, seed, conversations, longest):
    rows = made_up(seed, conversations, longest)
    found = summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA)))
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert got == {c: cheapest([r[1:] for r in rows if r[0] == c]) for c in range(conversations)}


def test_arrow_batches_may_cut_a_conversation(spark):
    rows = [(c, n, "user" if n % 3 else "assistant", f"{n}.") for c in range(3) for n in range(50)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = {r[0]: tuple(r)[1:] for r in
               summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {c: cheapest([r[1:] for r in rows if r[0] == c]) for c in range(3)}


def test_repaired_turns_and_extra_columns(spark):
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi.", "x"), (1, 2, "user", "Hi.", "x"), (1, 3, "user", "Well?", "x")]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA + ", fault string")).collect()
    assert [(r.edit, r.role, r.text, r.fault) for r in repaired] == [
        ("K", "system", "Be kind.", None), ("K", "user", "Hi.", None), ("D", "user", "Hi.", "duplicate"),
        ("R", "assistant", "Well?", None)]


def test_no_conversations(spark):
    assert summarize_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
