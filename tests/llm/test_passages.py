"""Passages of earlier documents against a plain comparison of all windows. All texts are made up for the tests."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from portmon.llm import passages

SCHEMA = "doc_id long, text string, kept string, chunk int"
RNG = np.random.default_rng(11)


def sentence(words: int) -> str:
    return " ".join(map(str, RNG.integers(0, 5000, words)))


def plain(rows):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first: dict = {}
    windows = lambda found: ((k, tuple(found[k:k + 50])) for k in range(len(found) - 49))
    for i, found in texts:
        for _, window in windows(found) if i is not None else ():
            first[window] = min(first.get(window, i), i)
    out = []
    for i, found in texts:
        gone = set()
        for k, window in windows(found) if i is not None else ():
            if first[window] < i:
                gone |= set(range(k, k + 50))
        out.append((i, len(found), len(gone), " ".join(x for k, x in enumerate(found) if k not in gone)))
    return out


@pytest.mark.parametrize("chunk_bytes", [1 << 24, 5000])
def test_against_all_windows(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(passages, "PART_BYTES", 20_000)
    shared, loop = sentence(70), sentence(10)
    texts = [None, "", " \n ", shared, shared.replace(" ", "\n\t"), sentence(33) + " " + shared + " " + sentence(7), shared[:-9], "é " * 130, "é " * 60,
             " ".join(shared.split()[:50]), " ".join(shared.split()[1:50]), (loop + " ") * 20, sentence(30_000) + " " + shared, sentence(200)]
    rows = [*enumerate(texts), *((i + 50, " ".join(RNG.choice([shared, *shared.split()], 6))) for i in range(30)), (3, shared), (None, shared), (None, None), (99, sentence(5) + " " + (loop + " ") * 9)]
    docs = spark.createDataFrame([(i, text, "clash", 0) for i, text in rows], SCHEMA).repartition(3)
    found = [(x["doc_id"], x["n_words"], sum(s["end"] - s["start"] for s in x["removed"]), x["kept"]) for x in passages.remove_earlier_passages(docs, chunk_bytes).collect()]
    assert sorted(found, key=str) == sorted(plain(rows), key=str)


def test_text_ids_and_no_rows(spark):
    same = sentence(60)
    docs = spark.createDataFrame([("b", same), ("a", same), ("c", "short")], "doc_id string, text string")
    assert {x["doc_id"]: x["kept"] for x in passages.remove_earlier_passages(docs).collect()} == {"a": same, "b": "", "c": "short"}
    assert passages.remove_earlier_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind, work", [(np.uint32, "_hits"), (np.uint64, "_earlier")])
def test_hashes_are_compared_in_bounded_memory(monkeypatch, kind, work):
    pool = RNG.integers(0, np.iinfo(kind).max, 3_000_000, dtype=kind)
    table = pa.table({"chunk": pa.array(range(16), pa.int32()), "part": pa.array([0] * 16, pa.int32()),
                      "data": pa.array([np.unique(RNG.choice(pool, 300_000)).tobytes() for _ in range(16)], pa.binary())})
    tracemalloc.start()
    answers = getattr(passages, work)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 << 20  # all at once take over 200 MB
    monkeypatch.setattr(passages, "STEP_CODES", 1 << 40)
    assert answers.equals(getattr(passages, work)(table))
