"""Benchmark decontamination by template canonicalisation.

A benchmark question leaks even when its numbers, names or units were changed.
Both sides are therefore turned into templates: numbers, names (capitalised
words inside a sentence) and units after a number become typed placeholders,
other words are lower-cased, punctuation goes. Nothing tells whether a sentence's
first word is a name, so both readings are compared, each with its like. Windows of five template words
are hash-joined, and the values behind the placeholders are then compared: along
one alignment of document and item, equal item values must stand for equal
document values and different for different ones.

Windows of little else than placeholders (sums, number series, lists of names)
would match anything of their kind, so they are compared as written. They count
where the item is taken as a whole: it also matches a text that has enough of all
its windows.

Documents are read once. A bit table of fixed size, filled from the benchmark's
window hashes, is broadcast, so that only windows that the benchmark may have
leave a task; false hits of the table drop out in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.llm.bit_filter import bit_table, may_have
from portmon.llm.text import ASCII_LOWER, TextSlice, Words, shingles, span_hashes, text_slices

WINDOW_WORDS = 5
CONTAINMENT = 0.8
#: A template window with fewer says nothing; it is compared as written.
LEAST_LITERALS = 2

#: Units of measure that become placeholders when they follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "g", "kg", "gram", "grams",
         "ounce", "ounces", "pound", "pounds", "ton", "tons", "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
         "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees")

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_WORD = _DIGIT | _UPPER
_WORD[97:123] = True
_WORD[128:] = True
_POINT = np.zeros(256, dtype=bool)
_POINT[[44, 46]] = True  # comma and full stop inside a number
_STOP = np.zeros(256, dtype=bool)
_STOP[[10, 33, 46, 58, 63]] = True  # what ends a sentence
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3))


def _hash_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return span_hashes(data, np.array([0]), np.array([len(data)]))[0]


def template_words(part: TextSlice) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the hash of each as written in lower case, and its template code (equal to the hash unless it is a slot) in two readings.

    The second takes every capitalised first word of a sentence for a name.
    """
    data, size = part.data, len(part.data)
    digit = _DIGIT[data]
    inside = _WORD[data]
    inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = part.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    begins[edges], ends[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    found = Words(starts, ends, np.searchsorted(starts, part.bounds))
    hashes = span_hashes(ASCII_LOWER[data], starts, ends)
    if not len(starts):
        return found, hashes, hashes, hashes
    letters = np.concatenate(([0], np.cumsum(inside & ~digit & ~_POINT[data])))
    number = letters[ends] == letters[starts]
    stops = np.concatenate(([0], np.cumsum(_STOP[data])))
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    first = found.bounds[:-1]
    opens[first[first < len(starts)]] = True
    capital = _UPPER[data[starts]] & ~_UPPER[data[np.minimum(starts + 1, size - 1)]] & (ends - starts > 1)
    unit = np.isin(hashes, np.array([_hash_of(x) for x in UNITS]))
    unit[1:] &= number[:-1]
    unit[0] = False
    return found, hashes, *(np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(x, _NAME, hashes))) for x in (capital & ~opens, capital))


def _windows(texts: pa.Array, bits: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, list[list[int]]]]:
    """Per reading and run of texts: row, place in the text, hash and slot values of its windows; with ``bits``, of those in the table.

    The last bit of a hash is 1 for a window as written, which has no slots, and 0 for a template.
    """
    for part in text_slices(texts):
        found, hashes, *readings = template_words(part)
        as_is, bounds = shingles(hashes, found.bounds, WINDOW_WORDS)
        rows = np.repeat(np.arange(part.rows), np.diff(bounds))
        place = np.arange(len(as_is)) - bounds[:-1][rows]
        first = found.bounds[:-1][rows] + place
        last = np.minimum(first + WINDOW_WORDS, found.bounds[1:][rows])
        for reading, codes in enumerate(readings):
            slot = np.concatenate(([0], np.cumsum(codes != hashes)))
            written = last - first - (slot[last] - slot[first]) < LEAST_LITERALS
            grams = np.where(written, as_is | np.uint64(1), shingles(codes, found.bounds, WINDOW_WORDS)[0] & ~np.uint64(1))
            use = np.arange(len(grams)) if bits is None else np.flatnonzero(may_have(bits, grams))
            values = [[int(hashes[k]) - (1 << 63) for k in range(a, b) if codes[k] != hashes[k]] if slot[b] > slot[a] and not plain else []
                      for a, b, plain in zip(first[use], last[use], written[use])]
            yield reading, part.first + rows[use], place[use], grams[use], values


def _window_rows(bits_of=lambda: None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for reading, rows, place, grams, values in _windows(batch.column(1), bits_of()):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(np.full(len(rows), reading, np.int32)), pa.array(place), pa.array(grams.view(np.int64)),
                                                  pa.array(values, pa.list_(pa.int64()))], ["id", "reading", "place", "window", "slots"])
            pa.default_memory_pool().release_unused()  # workers stay alive between stages
    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``item_id``, ``share`` for every document that holds a benchmark item.

    ``share`` is the part of the item's windows that the document has, in one reading, with
    consistent slots, ``containment`` at least: of its template windows or of all
    its windows, whichever is more. Null and empty texts match
    nothing; an item of fewer than five words only matches a text of just these
    words. Rows that share an id count as one document or item; rows without an
    id are left out, as the result could not name them.
    """
    spark = docs.sparkSession
    items = (benchmark.select(F.col("item_id").alias("id"), "text").dropna(subset=["id"]))
    own = (items.mapInArrow(_window_rows(), f"id {dict(items.dtypes)['id']}, reading int, place long, window long, slots array<long>")
           .select(F.col("id").alias("item_id"), "reading", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots")))
    template = lambda window: window.bitwiseAND(F.lit(1)) == 0
    total = (own.select("item_id", "reading", "window").distinct().groupBy("item_id", "reading")
             .agg(F.count("*").alias("n_windows"), F.count_if(template(F.col("window"))).alias("n_templates")))

    shared = spark.sparkContext.broadcast(bit_table(own.select("window")))

    rows = docs.select(F.col("doc_id").alias("id"), "text").dropna(subset=["id"])
    seen = rows.mapInArrow(_window_rows(lambda: shared.value), f"id {dict(rows.dtypes)['id']}, reading int, place long, window long, slots array<long>")
    pairs = F.transform(F.arrays_zip("item_slots", "slots"), lambda x: F.struct(x["item_slots"].alias("item"), x["slots"].alias("doc")))
    aligned = (seen.join(own, ["window", "reading"]).groupBy("id", "item_id", "reading", (F.col("place") - F.col("item_place")).alias("shift"))
               .agg(F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs")))
    distinct = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda x: x[side])))
    consistent = (distinct("item") == F.size("pairs")) & (distinct("doc") == F.size("pairs"))
    return (aligned.filter(consistent).groupBy("id", "item_id", "reading")
            .agg(F.array_distinct(F.flatten(F.collect_list("windows"))).alias("held"))
            .join(total, ["item_id", "reading"])
            .withColumn("share", F.greatest(F.size("held") / F.col("n_windows"), F.try_divide(F.size(F.filter("held", template)), F.col("n_templates"))))
            .groupBy(F.col("id").alias("doc_id"), "item_id").agg(F.max("share").alias("share"))
            .filter(F.col("share") >= containment))
