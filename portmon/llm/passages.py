"""Removal of passages that an earlier document already has, word by word.

A word goes if any ``WINDOW`` consecutive words around it also start in a document
with a smaller id. Any such window of the earlier document holds a whole block of
its grid of ``BLOCK`` words, wherever the later one has it:

1. Every document's words are cut into a grid of blocks, the reference. All
   rolling windows of block size probe it. A block that another place has, too, is
   a hit.
2. Hits are extended: the full windows around them are compared, and windows with
   an earlier document's words join to maximal repeated passages.

Documents are dealt into chunks by ranges of their ids, so that the order of chunks
is the order of documents. A chunk sends each different hash once and gets one bit
back, in both steps; neither pairs nor a passage's places are ever listed, however
often it occurs. The texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.llm.text import TextSlice, span_hashes, text_slices, words

WINDOW = 50
BLOCK = WINDOW // 2  # a window holds a whole block at any offset
CHUNK_BYTES = 8 << 20
#: Hashes of so many bytes of text meet in one task.
PART_BYTES = 32 << 20
#: There, about so many are compared at a time.
STEP_CODES = 1 << 20
_SENT = "chunk int, part int, data binary"


class _Chunk:
    """Word hashes of a chunk's documents, in order of their ids."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by("id") if docs.num_rows else docs
        hashes, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for part in text_slices(self.docs["text"]) if docs.num_rows else ():
            found = words(part)
            hashes.append(span_hashes(part.data, found.starts, found.ends))
            sizes.append(np.diff(found.bounds))
        self.hashes, self.sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.bounds = np.concatenate(([0], np.cumsum(self.sizes)))
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all windows of ``size`` words, in documents that have a full window."""
        room = self.bounds[1:][self.doc] - np.arange(len(self.hashes))
        at = np.flatnonzero((room >= size) & (self.sizes[self.doc] >= WINDOW))
        return at, span_hashes(self.hashes, at, at + size)

    def probes(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rolling windows: first words, their different codes (part, then 30 bits of the hash), and each window's code.

        The last two bits of a code tell whether it is a block of a grid and whether the chunk has it twice.
        """
        at, hashes = self.windows(BLOCK)
        codes, which, n = np.unique((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFC), return_inverse=True, return_counts=True)
        on_grid = np.zeros(len(codes), dtype=bool)
        on_grid[which[(at - self.bounds[self.doc[at]]) % BLOCK == 0]] = True
        return at, codes | on_grid.astype(np.uint64) << np.uint64(1) | (n > 1).astype(np.uint64), which

    def candidates(self, parts: int, answers: list[np.ndarray]) -> np.ndarray:
        """First words of the full windows that hold a hit."""
        at, codes, which = self.probes(parts)
        hits = np.zeros(len(self.hashes) + 1, dtype=np.int64)
        hits[at + 1] = _bits(codes >> np.uint64(32), answers)[which]
        hits = np.cumsum(hits)
        full = np.flatnonzero(self.bounds[1:][self.doc] - np.arange(len(self.hashes)) >= WINDOW)
        return full[hits[full + WINDOW - BLOCK + 1] > hits[full]]

    def compared(self, at: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Full windows: different hashes by part, each window's hash, and whether an earlier document of the chunk has it."""
        hashes = span_hashes(self.hashes, at, at + WINDOW)
        order = np.lexsort((hashes, hashes % np.uint64(parts)))
        new = np.concatenate(([True], np.diff(hashes[order]) != 0))[:len(order)]
        which = np.empty(len(order), dtype=np.int64)
        which[order] = np.cumsum(new) - 1
        ids = self.docs["id"].combine_chunks()
        rank = np.cumsum(np.concatenate(([0], ids[1:].to_numpy(zero_copy_only=False) != ids[:-1].to_numpy(zero_copy_only=False))))[self.doc[at]] if len(at) else at
        first = np.full(int(new.sum()), len(self.sizes), dtype=np.int64)
        np.minimum.at(first, which, rank)
        return hashes[order][new], which, first[which] < rank


def _bits(parts: np.ndarray, answers: list[np.ndarray]) -> np.ndarray:
    """One bit for each code; the answers of all parts, in order, are padded to whole bytes."""
    if not len(parts):
        return np.zeros(0, dtype=bool)
    sizes = np.diff(np.append(np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1]))), len(parts)))
    return np.concatenate([np.unpackbits(answer, count=n) for answer, n in zip(answers, sizes, strict=True)]).astype(bool)


def _sent(chunk: int, parts: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row for each part; ``parts`` is in order."""
    first = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))[:len(parts)]
    return pa.table({"chunk": pa.array([chunk] * len(first), pa.int32()), "part": pa.array(parts[first].astype(np.int32)),
                     "data": pa.array([x.tobytes() for x in np.split(values, first[1:])] if len(first) else [], pa.binary())})


def _answers(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint8) for x in table.sort_by("part")["data"]]


def _answered(table: pa.Table, kind: type, compare: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """One bit for each code sent to a part. ``compare`` gets codes and their chunks, one range of codes after the other."""
    sent, chunks = [np.frombuffer(x.as_buffer(), kind) for x in table["data"]], table["chunk"].to_numpy()
    steps = -(-sum(map(len, sent)) // STEP_CODES)
    edges = np.array([(k << 8 * kind().itemsize) // steps & ~3 for k in range(1, steps)], dtype=kind)  # each sender's codes are in order
    cuts = np.array([[0, *np.searchsorted(codes, edges), len(codes)] for codes in sent])
    yes = [np.zeros(len(codes), dtype=bool) for codes in sent]
    for first, end in zip(cuts.T[:-1], cuts.T[1:]):
        found = compare(np.concatenate([codes[a:b] for codes, a, b in zip(sent, first, end)]), np.repeat(chunks, end - first))
        for answer, a, b, done in zip(yes, first, end, np.cumsum(end - first)):
            answer[a:b] = found[done - (b - a):done]
    return table.set_column(2, "data", pa.array([np.packbits(answer).tobytes() for answer in yes], pa.binary()))


def _repeated_blocks(codes: np.ndarray, _: np.ndarray) -> np.ndarray:
    """A code hits if it is a block of some grid and occurs more than once."""
    _, which, n = np.unique(codes >> 2, return_inverse=True, return_counts=True)
    twice, on_grid = n > 1, np.zeros(len(n), dtype=bool)
    twice[which[codes & 1 > 0]] = True
    on_grid[which[codes & 2 > 0]] = True
    return (twice & on_grid)[which]


def _in_earlier_chunk(codes: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    different, which = np.unique(codes, return_inverse=True)
    first = np.full(len(different), np.iinfo(np.int32).max)
    np.minimum.at(first, which, chunk)
    return first[which] < chunk


def _hits(table: pa.Table) -> pa.Table:
    return _answered(table, np.uint32, _repeated_blocks)


def _earlier(table: pa.Table) -> pa.Table:
    """Whether a chunk before the sender's has the window. Part -1 and below: a chunk's own candidates, handed on."""
    return table if table["part"][0].as_py() < 0 else _answered(table, np.uint64, _in_earlier_chunk)


def _without(part: TextSlice, removed: np.ndarray) -> pa.Table:
    """Texts of a slice without the removed words: number of words, removed ranges, and the rest joined by single spaces."""
    found = words(part)
    row, keep = found.rows, ~removed
    left = np.flatnonzero(keep)
    spaced = np.zeros(len(keep), dtype=np.int64)
    spaced[left[:-1][row[left[1:]] == row[left[:-1]]]] = 1
    data = part.data.copy()
    data[found.ends[spaced > 0]] = 32
    edges = np.zeros(len(data) + 2, dtype=np.int64)
    np.add.at(edges, found.starts[left], 1)
    np.add.at(edges, (found.ends + spaced)[left], -1)
    inside = np.cumsum(edges)[:len(data)] > 0
    offsets = np.concatenate(([0], np.cumsum(inside)))[part.bounds].astype(np.int64)
    kept = pa.LargeStringArray.from_buffers(part.rows, pa.py_buffer(offsets), pa.py_buffer(data[inside])).cast(pa.string())

    new = removed & np.concatenate(([True], ~removed[:-1] | (row[1:] != row[:-1])))[:len(removed)]
    last = removed & np.concatenate((~removed[1:] | (row[1:] != row[:-1]), [True]))[:len(removed)]
    first, end = np.flatnonzero(new), np.flatnonzero(last) + 1
    base = found.bounds[row[first]]
    spans = pa.StructArray.from_arrays([pa.array(first - base), pa.array(end - base)], ["start", "end"])
    per_text = np.concatenate(([0], np.cumsum(np.bincount(row[first], minlength=part.rows)))).astype(np.int32)
    return pa.table({"n_words": np.diff(found.bounds), "removed": pa.ListArray.from_arrays(pa.array(per_text), spans), "kept": kept})


def _untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            table = _without(part, np.zeros(len(words(part).starts), dtype=bool))
            yield from table.add_column(0, "id", batch.column(0).slice(part.first, part.rows)).combine_chunks().to_batches()


def remove_earlier_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``removed`` (ranges of word positions) and ``kept`` for every row of ``docs``.

    Words end at ASCII white space and stay as they are; ``kept`` joins the rest by
    single spaces. A null text has no words. Rows with the same id are one place in
    the order and leave each other alone; rows without an id have no place: they
    stay whole and remove nothing. Works for any type of id that can be sorted.
    """
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind, placed = dict(rows.dtypes)["id"], rows.filter("id is not null")
    total = placed.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1
    parts = -(-total // PART_BYTES)
    firsts = (placed.select("id").repartitionByRange(-(-total // chunk_bytes), "id").groupBy(F.spark_partition_id())
              .agg(F.min("id").alias("id")).select("id").orderBy("id").toArrow()["id"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(firsts)

    @F.arrow_udf("int")
    def chunk_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, ids.to_numpy(zero_copy_only=False), side="right").astype(np.int32))

    def probe(table: pa.Table) -> pa.Table:
        _, codes, _ = _Chunk(table).probes(parts)
        return _sent(table["chunk"][0].as_py(), codes >> np.uint64(32), codes.astype(np.uint32))

    def extend(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return _sent(0, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))
        chunk, number = _Chunk(texts), answers["chunk"][0].as_py()
        at = chunk.candidates(parts, _answers(answers))
        hashes, _, _ = chunk.compared(at, parts)
        own = np.zeros(len(chunk.hashes), dtype=bool)
        own[at] = True
        return pa.concat_tables([_sent(number, hashes % np.uint64(parts), hashes),
                                 pa.table({"chunk": pa.array([number], pa.int32()), "part": pa.array([-1 - number], pa.int32()), "data": [np.packbits(own).tobytes()]})])

    def strip(texts: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, found = _Chunk(texts), _answers(answers)
        edges = np.zeros(len(chunk.hashes) + WINDOW + 1, dtype=np.int64)
        if found:
            at = np.flatnonzero(np.unpackbits(found[0], count=len(chunk.hashes)))
            hashes, which, here = chunk.compared(at, parts)
            at = at[here | _bits(hashes % np.uint64(parts), found[1:])[which]]
            edges[at] += 1
            edges[at + WINDOW] -= 1
        removed, out, done = np.cumsum(edges)[:len(chunk.hashes)] > 0, [], 0
        for part in text_slices(chunk.docs["text"]):
            n = int(chunk.sizes[part.first:part.first + part.rows].sum())
            out.append(_without(part, removed[done:done + n]))
            done += n
        return pa.concat_tables(out).add_column(0, "id", chunk.docs["id"])

    chunks = placed.withColumn("chunk", chunk_of("id")).groupBy("chunk")
    answer = lambda sent, work: sent.groupBy("part").applyInArrow(work, _SENT).groupBy("chunk")
    hits = answer(chunks.applyInArrow(probe, _SENT), _hits)
    repeated = answer(chunks.cogroup(hits).applyInArrow(extend, _SENT), _earlier)
    result = f"id {kind}, n_words long, removed array<struct<start: long, end: long>>, kept string"
    return (chunks.cogroup(repeated).applyInArrow(strip, result)
            .union(rows.filter("id is null").mapInArrow(_untouched, result)).withColumnRenamed("id", "doc_id"))
