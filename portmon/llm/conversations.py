"""Repair of conversations whose turns got lost, emptied, cut off, repeated or mislabelled.

A sound conversation is empty, or alternates user and assistant turns, ends with the
assistant and may open with a system turn. The cheapest edits that make it so are a
shortest path through a lattice with a level for each turn and four states, what
the last turn was. An auction finds it: every node has a price, a path grows from the
start along the cheapest arcs, and when the best continuation costs more than the
node's price, the price rises and the path steps back. Prices at the end are lower
bounds everywhere and exact on shortest paths, so these paths are the chains of
arcs whose cost equals the fall in price; of several, the first by letter counts.

Turns stream through tasks in order of their conversations. A task holds a few bytes
for each turn of one conversation, never its texts: these follow in a second pass,
led by the list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.session import materialise

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
#: Turns whose prices are settled in one auction; they start from the prices of the turns behind.
BLOCK_TURNS = 4

_FAULTS = ("", "blank", "duplicate", "truncated")
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after a turn that is kept, by state and role.
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: State after a turn that may be given any role but system.
_FITTED = (_USER, _USER, _ASSISTANT, _USER)


def _role(code: int) -> str:
    return "sua?"[code & 3]


def _arcs(level: int, state: int, code: int | None) -> list[tuple[int, int, int]]:
    """Edits possible in a state: letter, cost and the node behind, in order of their letters."""
    insert = (ord("I"), INSERT_COST, 4 * level + _FITTED[state])
    if code is None:
        return [insert]
    arcs, fault = [(ord("D"), DELETE_COST, 4 * level + 4 + state), insert], _FAULTS[code >> 2]
    if fault in ("", "truncated"):
        extra = TRUNCATED_COST if fault else 0
        if (state, _role(code)) in _KEPT:
            arcs.append((ord("K"), extra, 4 * level + 4 + _KEPT[state, _role(code)]))
        arcs.append((ord("R"), REROLE_COST + extra, 4 * level + 4 + _FITTED[state]))
    return arcs


@lru_cache(maxsize=1 << 16)
def _auction(codes: bytes, beyond: tuple[int, ...] | None) -> tuple[tuple[int, ...], bytes]:
    """Costs to the end from the four states before these turns, and the best edit in each state before each turn.

    ``beyond`` has the costs from the states after them; without it, they are the last.
    """
    arcs = [_arcs(level, state, code) for level, code in enumerate(codes) for state in range(4)]
    if beyond is None:
        end = 4 * len(codes) + 4
        arcs += [([(0, 0, end)] if state in (_START, _ASSISTANT) else []) + _arcs(len(codes), state, None) for state in range(4)]
        beyond = (0,)
    inner = len(arcs)
    prices = [min(beyond)] * inner + list(beyond)
    for start in range(4):
        path = [start]
        while path[-1] < inner:
            cost, node = min((cost + prices[to], to) for _, cost, to in arcs[path[-1]])
            if cost > prices[path[-1]]:
                prices[path[-1]] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(node)
    edits, leads = bytearray(inner), [False] * inner + [True] * len(beyond)
    for level in range(inner - 4, -1, -4):  # an insertion leads to a state of the same level with a lower price
        for node in sorted(range(level, level + 4), key=prices.__getitem__):
            for letter, cost, to in arcs[node]:
                if leads[to] and prices[node] == cost + prices[to]:
                    edits[node], leads[node] = letter, True
                    break
    return tuple(prices[:4]), bytes(edits)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation: Delete, Insert, Keep, Rerole; the first by letter among equals.

    A code is the role (system, user, assistant, other) plus four times the fault
    (none, blank, duplicate, truncated).
    """
    blocks, beyond, base = [], None, 0
    for start in range((len(codes) - 1) // BLOCK_TURNS * BLOCK_TURNS if codes else 0, -1, -BLOCK_TURNS):
        beyond, edits = _auction(codes[start:start + BLOCK_TURNS], beyond)
        blocks.append(edits)
        base += min(beyond)
        beyond = tuple(x - min(beyond) for x in beyond)
    edits, letters, level, state = b"".join(reversed(blocks)), bytearray(), 0, _START
    while letter := edits[4 * level + state]:
        letters.append(letter)
        if letter == ord("K"):
            state = _KEPT[state, _role(codes[level])]
        elif letter != ord("D"):
            state = _FITTED[state]
        level += letter != ord("I")
    return base + beyond[_START], letters.decode()


def _runs(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of equal values; nulls are equal."""
    codes = column.dictionary_encode("encode").indices.to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
    return zip(cuts[:-1], cuts[1:]) if len(codes) else iter(())


class _Report:
    """What is known of the conversation that streams through."""

    def __init__(self, conv_id: object):
        self.conv_id, self.codes, self.turns, self.first, self.last = conv_id, bytearray(), 0, None, None

    def add(self, turns: np.ndarray, codes: np.ndarray) -> None:
        self.codes += codes.tobytes()
        if len(turns):
            self.turns += int(np.count_nonzero(np.diff(turns))) + (turns[0] != self.last)
            self.first, self.last = turns[0] if self.first is None else self.first, turns[-1]

    def row(self) -> dict:
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        faults, roles = np.bincount(codes >> 2, minlength=4), codes & 3
        legal = np.isin(roles[:-1] * 4 + roles[1:], [1, 6, 9])  # system-user, user-assistant, assistant-user
        cost, audit = cheapest_edits(bytes(self.codes))
        return {"conv_id": self.conv_id, "gaps": int(self.last - self.first + 1 - self.turns) if self.turns else 0,
                **{name: int(n) for name, n in zip(_FAULTS[1:], faults[1:])}, "illegal": int((~legal).sum()), "cost": cost, "audit": audit}


def _reports(schema: pa.Schema):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = None, []
        for batch in batches:
            present = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            turns, codes = batch.column(1).fill_null(0).to_numpy(), batch.column(2).to_numpy().astype(np.uint8)
            for start, end in _runs(batch.column(0)):
                conv_id = batch.column(0)[start].as_py()
                if open_ is None or open_.conv_id != conv_id:
                    done += [open_.row()] if open_ else []
                    open_ = _Report(conv_id)
                open_.add(turns[start:end][present[start:end]], codes[start:end])
            if len(done) > 5000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done + ([open_.row()] if open_ else []), schema)

    return work


def _edited(schema: pa.Schema):
    """Rows of a conversation, its edits first, to its repaired turns."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, _START
        for batch in batches:
            out: list[tuple] = []

            def turn(edit: str, conv_id: object, number: int | None, role: str, text: str) -> None:
                nonlocal place, state
                state = _KEPT[state, role[:1]] if edit == "K" else _FITTED[state]
                out.append((conv_id, place, edit, number, role if edit == "K" else ("user", "assistant")[state == _ASSISTANT], text))
                place += 1

            for conv_id, edits, number, role, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if edits is not None:
                    audit, at, place, state = edits, 0, 0, _START
                else:
                    if audit[at] != "D":
                        turn(audit[at], conv_id, number, role, text)
                    at += 1
                while audit[at:at + 1] == "I":
                    turn("I", conv_id, None, "", "")
                    at += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*out) if out else [[]] * 6, schema)], schema=schema)

    return work


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of all repaired conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; order is by ``turn``,
    nulls first, then by role and text. A null role or text counts as one space, and
    rows without ``conv_id`` as one conversation. An empty table has no reports.

    Reports: ``conv_id``; ``gaps``, turn numbers missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated`` turns, by their first fault;
    ``illegal``, neighbours whose roles cannot follow each other; ``cost`` and
    ``audit``, the letters of the edits. Turns: ``conv_id``, ``place``, ``edit``,
    ``turn`` (null if inserted), ``role`` and ``text``; those of a conversation lie in one
    partition, in order.
    """
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("digest", F.xxhash64("text")))
    kind = dict(rows.dtypes)["conv_id"]
    order = ["conv_id", "turn", "role", "digest"]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    codes = (rows.select(*order, last.alias("last"))
             .withColumn("fault", F.when(F.col("last") == "", 1).when(earlier, 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
             .select(*order, (F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3) + 4 * F.col("fault")).alias("code")))
    counts = ", ".join(f"{x} long" for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    id_type = turns.sparkSession.createDataFrame([], f"conv_id {kind}").toArrow().schema.field(0).type
    report_schema = pa.schema([("conv_id", id_type), *((x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
    reports = materialise(codes.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "code")
                          .mapInArrow(_reports(report_schema), f"conv_id {kind}, {counts}, audit string"), "conversation-reports")
    led = (reports.select("conv_id", "audit").unionByName(rows, allowMissingColumns=True)
           .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest"))
    turn_schema = pa.schema([("conv_id", id_type), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return reports, led.select("conv_id", "audit", "turn", "role", "text").mapInArrow(
        _edited(turn_schema), f"conv_id {kind}, place long, edit string, turn long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_, conv_id = None, None
    for batch in batches:
        done = []
        for own, place, role, text in zip(*(x.to_pylist() for x in batch.columns)):
            if place == 0:
                done += [(conv_id, open_.hexdigest())] if open_ else []
                open_, conv_id = hashlib.sha256(), own
            open_.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], batch.schema.field(0).type), pa.array([x[1] for x in done])], ["conv_id", "sha256"])
    if open_:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], batch.schema.field(0).type), pa.array([open_.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of repaired conversations, as ``repair_conversations`` returns them."""
    kind = dict(turns.dtypes)["conv_id"]
    return turns.select("conv_id", "place", "role", "text").mapInArrow(_digests, f"conv_id {kind}, sha256 string")
