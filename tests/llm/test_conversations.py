"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

from pyspark.sql import functions as F

from portmon.llm import conversations, queries

ROLES, FAULTS = ("system", "user", "assistant", "tool"), ("", "blank", "duplicate", "truncated")
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def searched(codes: bytes) -> tuple[int, str]:
    """Cheapest edits, then the first by letters, by trying them in this order."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, state = heapq.heappop(heap)
        if at > len(codes):
            return cost, letters
        if (at, state) in done:
            continue
        done.add((at, state))
        fitted = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", at, fitted))
        if at == len(codes):
            if state in ("", "a"):
                heapq.heappush(heap, (cost, letters, at + 1, state))
            continue
        role, fault = ROLES[codes[at] & 3][0], FAULTS[codes[at] >> 2]
        heapq.heappush(heap, (cost + 3, letters + "D", at + 1, state))
        if fault in ("", "truncated"):
            if (state, role) in AFTER:
                heapq.heappush(heap, (cost + bool(fault), letters + "K", at + 1, AFTER[state, role]))
            heapq.heappush(heap, (cost + 2 + bool(fault), letters + "R", at + 1, fitted))


def test_cheapest_edits_against_search():
    draw = random.Random(5)
    for size in [*range(12)] * 25 + [60] * 5:
        codes = bytes(draw.choice((0, 1, 1, 1, 2, 2, 2, 3, 5, 6, 9, 10, 12, 13, 14, 15)) for _ in range(size))
        assert conversations.cheapest_edits(codes) == searched(codes)


def test_repairs(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
            (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "Two"), (2, None, "system", "Be kind."),
            (3, None, None, None), (None, 1, "assistant", "Alone."), (4, 0, "user", "Yes."), (4, 1, "tool", "No."), (4, 1, "tool", "No.")]
    turns = spark.createDataFrame([(*x, "clash") for x in rows], "conv_id long, turn long, role string, text string, audit string")
    reports, repaired = conversations.repair_conversations(turns)
    found = {x["conv_id"]: tuple(x)[1:] for x in reports.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 4, "KKDK"), 3: (0, 1, 0, 0, 0, 3, "D"),
                     None: (0, 0, 0, 0, 0, 2, "IK"), 4: (0, 0, 1, 0, 2, 5, "KRD")}
    lines = {}
    for x in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(x["conv_id"], []).append((x["edit"], x["turn"], x["role"], x["text"]))
    assert lines[2] == [("K", None, "system", "Be kind."), ("K", 0, "user", "One?"), ("K", 4, "assistant", "Two")]
    assert lines[None] == [("I", None, "user", ""), ("K", 1, "assistant", "Alone.")]
    assert lines[4] == [("K", 0, "user", "Yes."), ("R", 1, "assistant", "No.")] and 3 not in lines
    digest = {x["conv_id"]: x["repaired_sha256"] for x in queries.conversation_repairs(turns).collect()}
    expected = spark.range(1).select(*(F.sha2(F.lit(x), 256) for x in ("user:Hello.\nassistant:Hi!", "", "user:\nassistant:Alone."))).first()
    assert (digest[1], digest[3], digest[None]) == tuple(expected)
    assert queries.conversation_repairs(turns.limit(0)).count() == 0
