"""Removal of byte strings that occur more than once in a corpus.

A byte goes if any string of ``LENGTH`` bytes around it also starts somewhere
else, in the same text or in another. Sorting every suffix of a corpus would
shuffle many times its size, so only chosen suffixes are compared:

1. Every string of ``LENGTH`` bytes is filed under its anchor, the ``GRAM`` bytes
   inside it with the smallest hash. Neighbouring strings mostly share an anchor,
   so they form runs, about one per 80 bytes. Equal strings have the same anchor
   at the same place.
2. Runs meet by anchor. A run whose whole surroundings occur twice is repeated
   from end to end. If an anchor occurs in different surroundings, one run of
   each kind is compared string by string.
3. Repeated ranges return to their texts, which drop these bytes.

Texts are known by a hash, so copies are handled once wherever they need not be
counted. Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.llm.bit_filter import possible_matches
from portmon.llm.text import SLICE_BYTES, mix, span_hashes, text_slices
from portmon.session import materialise

LENGTH = 200
GRAM = 24
#: An anchor in more different surroundings than this is compared by Spark instead of in one task.
GROUP_ROWS = 100_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbours: running minima from both ends of fixed blocks."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1:width - 1 + size])


def anchor_runs(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: text number, first and last start, anchor hash, hash of the surroundings."""
    if len(data) < length:
        return tuple(np.zeros(0, dtype=x) for x in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(data) - gram + 1)
    hashes = span_hashes(data, at, at + gram)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least = _sliding_least((hashes & ~np.uint64((1 << 24) - 1)) | at.astype(np.uint64), length - gram + 1)
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + length <= bounds[text + 1]
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & inside)
    ends = np.flatnonzero(inside & np.concatenate((new[1:] | ~inside[1:], [True])))
    around = span_hashes(data, first, ends + length)
    place = (anchor[first] - first).astype(np.uint64) << np.uint64(32) | (ends - first).astype(np.uint64)
    return text[first], first, ends, hashes[anchor[first]], mix(around ^ mix(place))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1)):
            # A text longer than a slice is cut into stretches that overlap, so that no string is lost.
            step = SLICE_BYTES * 8
            for low in range(0, max(len(part.data), 1), step):
                whole = part.rows > 1 or len(part.data) <= step
                data = part.data if whole else part.data[low:low + step + LENGTH - 1]
                text, first, last, anchor, around = anchor_runs(data, part.bounds if whole else np.array([0, len(data)]))
                shift = (part.bounds[text] if whole else -low) if len(text) else 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[part.first + text]), pa.array(first - shift), pa.array(last - shift), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                    ["key", "first", "last", "anchor", "around"])
                if whole:
                    break


def _shared_ranges(table: pa.Table) -> pa.RecordBatch:
    """Of runs complete by anchor: the ranges of starts whose strings occur in another run, too."""
    part = next(text_slices(table["bytes"].combine_chunks().cast(pa.large_binary()), 1 << 62))
    size = np.diff(part.bounds) - LENGTH + 1
    row = np.repeat(np.arange(len(size)), size)
    start = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    at = part.bounds[:-1][row] + start
    anchor = table["anchor"].to_numpy().view(np.uint64)
    names = span_hashes(part.data, at, at + LENGTH) ^ mix(anchor)[row]
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    shared = np.zeros(len(names) + 1, dtype=bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    begins = np.flatnonzero(shared[:-1] & np.concatenate(([True], ~shared[:-2] | (row[1:] != row[:-1]))))
    ends = np.flatnonzero(shared[:-1] & np.concatenate((~shared[1:-1] | (row[1:] != row[:-1]), [True])))
    first = table["first"].to_numpy()[row[begins]]
    return pa.RecordBatch.from_arrays([table["key"].combine_chunks().take(pa.array(row[begins])), pa.array(first + start[begins]), pa.array(first + start[ends])], ["key", "first", "last"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs arrive sorted by anchor; an anchor at the end of a batch waits for the next."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column(3).to_numpy()
        cut = int(np.count_nonzero(anchors != anchors[-1]))
        if waiting and (cut or waiting[-1].column(3)[-1].as_py() != anchors[0]):
            yield _shared_ranges(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        elif cut:
            yield _shared_ranges(pa.Table.from_batches([batch.slice(0, cut)]))
        waiting.append(batch.slice(cut))
    if waiting:
        yield _shared_ranges(pa.Table.from_batches(waiting))


def repeated_ranges(texts: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``key``, ``first``, ``last``: strings starting at ``first`` .. ``last`` occur elsewhere, too.

    ``texts`` has ``id``, ``key`` (a hash of the text) and ``text``.
    """
    runs = texts.select("key", "text").mapInArrow(_runs, "key long, first long, last long, anchor long, around long")
    by_anchor, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "around")
    met = (runs.withColumn("n", F.count("*").over(by_anchor)).withColumn("mixed", F.min("around").over(by_anchor) != F.max("around").over(by_anchor))
           .filter("n > 1").withColumn("copies", F.count("*").over(alike))
           .withColumn("chosen", F.col("mixed") & (F.struct("key", "first") == F.min(F.struct("key", "first")).over(alike)))
           .filter("copies > 1 or chosen"))
    met = materialise(met.select("key", "first", "last", "anchor", "copies", "chosen"), "repeat-runs")
    compared = met.filter("chosen").select("key", "first", "last", "anchor").distinct()

    # The bytes around the chosen runs, from one text of each key.
    wanted = compared.groupBy("key").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    wanted_key = possible_matches(compared.select("key"))
    some = texts.filter(wanted_key(F.col("key")))
    one = some.groupBy("key").agg(F.min("id").alias("one"))
    sources = wanted.join(one, "key").withColumnRenamed("key", "of")
    found = (some.join(sources, (F.col("key") == F.col("of")) & F.col("id").eqNullSafe(F.col("one")))
             .select("key", F.col("text").cast("binary").alias("text"), F.explode("runs").alias("run"))
             .select("key", "run.first", "run.last", "run.anchor",
                     F.substring("text", (F.col("run.first") + 1).cast("int"), (F.col("run.last") - F.col("run.first") + LENGTH).cast("int")).alias("bytes")))
    sizes = compared.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > group_rows).select("anchor")
    few = found.join(sizes, "anchor", "left_anti").select("key", "first", "last", "anchor", "bytes")
    shared = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "key long, first long, last long")
    each = (found.join(sizes, "anchor", "left_semi")
            .select("key", "first", "anchor", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - F.col("first"))).alias("k"))
            .select("key", (F.col("first") + F.col("k")).alias("first"), "anchor", F.xxhash64(F.substring("bytes", (F.col("k") + 1).cast("int"), F.lit(LENGTH))).alias("name")))
    twice = each.groupBy("anchor", "name").agg(F.count("*").alias("n")).filter("n > 1")
    many = each.join(twice, ["anchor", "name"], "left_semi").select("key", "first", F.col("first").alias("last"))
    return met.filter("copies > 1").select("key", "first", "last").union(shared).union(many).distinct()


def _removal(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """Per text: the maximal repeated spans, in bytes, and what is left."""
    spans, kept = [], []
    for value, first, last in zip(texts, firsts, lasts):
        data, own, parts, done = value.as_buffer().to_pybytes() if value.is_valid else b"", [], [], 0
        if first.is_valid:
            begins, ends = first.values.to_numpy(), last.values.to_numpy() + LENGTH
            order = np.argsort(begins, kind="stable")
            begins, ends = begins[order], np.maximum.accumulate(ends[order])
            new = np.flatnonzero(np.concatenate(([True], begins[1:] > ends[:-1])))
            own = [{"start": int(a), "end": int(b)} for a, b in zip(begins[new], ends[np.append(new[1:] - 1, len(ends) - 1)])]
        for span in own:
            parts.append(data[done:span["start"]])
            done = span["end"]
        spans.append(own)
        kept.append(b"".join([*parts, data[done:]]))
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())], ["removed", "kept"])


def remove_repeats(docs: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (array of byte spans) and ``kept`` (the remaining bytes) for every row of ``docs``.

    A null text counts as empty. Repeated rows are texts of their own, so from
    ``LENGTH`` bytes on they remove each other entirely. What is left may end
    within a character, hence bytes.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    ranges = (repeated_ranges(texts, group_rows).groupBy(F.col("key").alias("of"))
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    remove = F.arrow_udf(_removal, "struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    return (texts.join(ranges, F.col("key") == F.col("of"), "left")
            .select(F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "ranges.first", "ranges.last").alias("r"))
            .select("doc_id", "n_bytes", "r.removed", "r.kept"))
