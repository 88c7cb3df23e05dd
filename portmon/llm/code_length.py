"""Language-model scores: prediction by partial matching over byte contexts.

The model predicts each byte from the five before it. If it never followed this
context in training, the model escapes to the next shorter one; every
different follower gives half of one sighting to the chance of an escape
(method D), and bytes that the longer
context had already ruled out are excluded below it. At the bottom all bytes
left are equally likely. Texts are read as lower-case words, each followed by
one space, and an end mark, so that scores compare with word models.

The context trie is a table of counts of all six-byte strings in the corpus.
It is pretrained, so the code length of a byte depends on its string only:

1. Texts are dealt into chunks of bounded size; each lists its different strings.
2. The counts of each string are added up over the chunks.
3. Different strings that end alike meet in one task, which has all counts it needs for
   contexts of three to five bytes: 2**24 strings at most, however large the
   corpus. Shorter contexts have no more strings in all, and are broadcast.
4. The log-probabilities return to the chunks, where each text adds up its own.

Word counts for the unigram baseline travel the same way. Text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portmon.llm.text import TextSlice, span_hashes, text_slices

ORDER = 5
CHUNK_BYTES = 48 << 20
SLICE_BYTES = 1 << 20  # small enough for a processor's cache
TABLE_BITS = 22
#: Strings are worked on when this many rows of complete groups have come in.
FLUSH_ROWS = 500_000
#: A chunk's strings are handed on in batches of this many.
SENT_ROWS = 100_000
#: Strings are parted by three of their bytes, words above them.
WORD_PARTS = 1 << 24
COUNT_BITS = 40
END = np.uint64(0)
_SPACE = 32
_BEFORE = b"\n" * ORDER


def _stream(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """All texts as the model reads them, and where each begins: ``ORDER`` end marks, the context of its first byte."""
    data = part.data.tobytes()
    texts = []
    for start, end in zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()):
        found = data[start:end].lower().split()  # bytes: only A-Z change, and only ASCII white space splits
        texts.append(_BEFORE + b" ".join(found) + (b" \n" if found else b"\n"))
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])


def _strings(stream: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The six-byte strings that end in each byte to be predicted, and each text's first."""
    two = (stream[:-1].astype(np.uint64) << np.uint64(8)) | stream[1:]
    four = (two[:-2] << np.uint64(16)) | two[2:]
    six = (four[:-2] << np.uint64(16)) | two[4:]
    keep = np.ones(len(six), dtype=bool)
    for k in range(1, ORDER + 1):  # the next text's leading end marks are not predicted
        keep[begins[1:-1] - k] = False
    return six[keep], begins - np.arange(len(begins)) * ORDER


def _tokens(stream: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, ``END`` after each text's last, and each text's first."""
    ends = np.flatnonzero(stream == _SPACE)
    bounds = np.searchsorted(ends, begins)
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(ends)]
    first = np.flatnonzero(np.diff(bounds))
    starts[bounds[first]] = begins[first] + ORDER
    hashes = span_hashes(stream, starts, ends) | np.uint64(1)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order, and the sum of their counts."""
    codes, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    counts = counts[order]
    del order
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))) if len(codes) else np.zeros(0, dtype=np.int64)
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def _chunk_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A chunk's different strings and words. ``seen`` is the chunk's number above ``COUNT_BITS`` bits for the count in training texts (0 if only others have them)."""
    seen: tuple[list, list] = ([], [])
    for batch in batches:
        learn, chunk = batch["learn"].to_numpy(zero_copy_only=False), batch["chunk"][0].as_py()
        for part in text_slices(batch["text"], SLICE_BYTES):
            stream = _stream(part)
            for into, (codes, bounds) in zip(seen, (_strings(*stream), _tokens(*stream))):
                own = np.repeat(learn[part.first:part.first + part.rows], np.diff(bounds))
                into += [(x, n * counts) for counts, x, n in ((k, *np.unique(codes[own == bool(k)], return_counts=True)) for k in (0, 1))]
                if sum(len(x) for x, _ in into[1:]) > FLUSH_ROWS:
                    into[:] = [_counted(into)]
    for into, word in zip(seen, (False, True)):
        codes, counts = _counted(into)
        into.clear()
        for first in range(0, len(codes), SENT_ROWS):
            sent = codes[first:first + SENT_ROWS]
            part = (sent >> np.uint64(40)) | np.uint64(WORD_PARTS) if word else (sent >> np.uint64(8)) & np.uint64(0xFFFFFF)
            seen_here = counts[first:first + SENT_ROWS].astype(np.int64) | chunk << COUNT_BITS
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(sent.view(np.int64)), pa.array(seen_here)], ["part", "code", "seen"])


def _look_up(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
    keys, values = table
    if not len(keys):
        return np.zeros(len(codes))
    at = np.minimum(np.searchsorted(keys, codes), len(keys) - 1)
    return np.where(keys[at] == codes, values[at], 0)


def log_probabilities(codes: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of the chance of each string's last byte after the others.

    ``codes`` has all strings with the same three bytes before the last, or
    several such groups, in order; ``short`` the counts of all three-byte strings.
    """
    seen = counts > 0
    level, out = (codes[seen], counts[seen]), np.zeros(len(codes))
    open_, above, above_followers = np.ones(len(codes), dtype=bool), None, np.zeros(len(codes))
    for order in range(ORDER, -1, -1):
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        if order < ORDER:
            base = short if order == 2 else level
            level = _counted([(base[0] & mask, base[1])])
        contexts = (codes & mask) >> np.uint64(8)
        total = _counted([(level[0] >> np.uint64(8), level[1])])
        followers = _counted([(level[0] >> np.uint64(8), np.ones(len(level[0]), dtype=np.int64))])
        left, kinds = _look_up(total, contexts), _look_up(followers, contexts)
        if above is not None:  # what followed the longer context can't be meant any more
            excluded = _counted([(above[0] >> np.uint64(8), _look_up(level, above[0] & mask).astype(np.int64))])
            longer = (codes & np.uint64((1 << 8 * (order + 2)) - 1)) >> np.uint64(8)
            left, kinds = left - _look_up(excluded, longer), kinds - above_followers
        own = _look_up(level, codes & mask)
        room = np.maximum(2 * left, 1)
        hit = open_ & (own > 0)
        out[hit] += np.log10((2 * own[hit] - 1) / room[hit])
        open_ &= ~hit
        escape = open_ & (kinds > 0)
        out[escape] += np.log10(kinds[escape] / room[escape])
        above, above_followers = level, _look_up(followers, contexts)
    out[open_] -= np.log10(256 - len(level[0]))
    return out


def _values(short: Callable[[], tuple[np.ndarray, np.ndarray]]):
    """For different codes sorted by part: the string's log-probability or the word's count."""
    def work(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        codes, counts = table["code"].to_numpy().view(np.uint64), table["n"].to_numpy()
        value = counts.astype(float)
        strings = np.flatnonzero(table["part"].to_numpy() < WORD_PARTS)
        if len(strings):
            strings = strings[np.argsort(codes[strings])]
            value[strings] = log_probabilities(codes[strings], counts[strings], short())
        return pa.RecordBatch.from_arrays([table["part"].combine_chunks(), table["code"].combine_chunks(), pa.array(value)], ["part", "code", "value"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column(0).to_numpy()
            cut = int(np.count_nonzero(parts != parts[-1]))
            if rows >= FLUSH_ROWS and (cut or waiting[-1].column(0)[-1].as_py() != parts[0]):
                yield work([*waiting, batch.slice(0, cut)])
                waiting, rows, batch = [], 0, batch.slice(cut)
            waiting.append(batch)
            rows += batch.num_rows
        if waiting:
            yield work(waiting)

    return stream


class _Table:
    """Values of codes that are all known: one read from a hashed table, and a search where two codes share a cell."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self.bits = min(TABLE_BITS, (2 * len(codes)).bit_length())
        cells = self._cells(codes)
        shared = np.bincount(cells, minlength=1 << self.bits)[cells] > 1
        self.table = np.zeros(1 << self.bits)
        self.table[cells] = values
        self.table[cells[shared]] = np.nan
        order = np.argsort(codes[shared])
        self.codes, self.values = codes[shared][order], values[shared][order]

    def _cells(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        found = self.table[self._cells(codes)]
        rest = np.flatnonzero(np.isnan(found))
        found[rest] = self.values[np.searchsorted(self.codes, codes[rest])]
        return found


def _score_chunk(docs: pa.Table, values: pa.Table) -> pa.Table:
    is_word = values["is_word"].to_numpy()
    codes, known = values["code"].to_numpy().view(np.uint64), values["value"].to_numpy()
    string_table, token_table = (_Table(codes[side], known[side]) for side in (~is_word, is_word))
    columns: list[list[np.ndarray]] = [[], [], [], []]
    for part in (part for texts in docs["text"].chunks for part in text_slices(texts, SLICE_BYTES)):  # joined, they would be in memory twice
        stream = _stream(part)
        (strings, string_bounds), (tokens, token_bounds) = _strings(*stream), _tokens(*stream)
        chances, counts = string_table[strings], token_table[tokens]
        add = lambda x, bounds: np.add.reduceat(x, bounds[:-1])  # no text is without strings or words: its end counts
        for into, x in zip(columns, (np.diff(token_bounds), add((counts > 0).astype(np.int64), token_bounds), add(np.log10(counts + 1), token_bounds), add(chances, string_bounds))):
            into.append(x)
    n_tokens, n_known, logs, score = (np.concatenate(x) if x else np.zeros(0) for x in columns)
    return pa.table({"id": docs["id"], "learn": docs["learn"], "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "logs": logs.astype(float), "score": score.astype(float)})


def _short_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64))]
    for batch in batches:
        for part in text_slices(batch.column(0), SLICE_BYTES):
            seen.append(np.unique(_strings(*_stream(part))[0].astype(np.uint32) & np.uint32(0xFFFFFF), return_counts=True))
            if len(seen) > 50:
                seen = [_counted(seen)]
    seen = [_counted([(codes.astype(np.uint64), counts) for codes, counts in seen])]
    yield pa.RecordBatch.from_arrays([pa.array(seen[0][0].astype(np.int32)), pa.array(seen[0][1])], ["code", "n"])


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows where ``learn`` is true.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and the end), ``n_known``
    (those seen in training), ``train_tokens``, ``base_score`` (add-one unigram
    model of words) and ``score``, both log10 probabilities. A null text counts
    as empty: it has only its end. Without training rows every byte is equally
    likely. Null ids are kept.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(text, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(-(-total // chunk_bytes) or 1)).cast("int"))

    short = rows.filter("learn").select("text").mapInArrow(_short_strings, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((short["code"].to_numpy().astype(np.uint64), short["n"].to_numpy()))

    # All that follows reads the same columns of the same shuffle, so Spark lists the chunks' codes once.
    codes = chunked.groupBy("chunk").applyInArrow(_chunk_codes, "part int, code long, seen long").repartition("part", "code")
    totals = codes.groupBy("part", "code").agg(F.sum(F.col("seen").bitwiseAND(F.lit((1 << COUNT_BITS) - 1))).alias("n"))
    values = totals.repartition("part").sortWithinPartitions("part").mapInArrow(_values(lambda: shared.value), "part int, code long, value double")
    known = codes.join(values, ["part", "code"], "left").select(
        F.shiftright("seen", COUNT_BITS).cast("int").alias("chunk"), (F.col("part") >= WORD_PARTS).alias("is_word"), "code", "value")
    kind = dict(rows.dtypes)["id"]
    scored = chunked.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _score_chunk, f"id {kind}, learn boolean, n_tokens long, n_known long, logs double, score double")
    learnt = F.when(F.col("part") >= WORD_PARTS, F.col("n"))
    words = totals.agg(F.struct(F.count_if(learnt > 0).alias("types"), F.coalesce(F.sum(learnt), F.lit(0)).alias("tokens")).alias("words")).scalar()
    return (scored.withColumn("words", words).withColumn("train_tokens", F.col("words.tokens")).withColumn("types", F.col("words.types"))
            .select(F.col("id").alias("doc_id"), "learn", "n_tokens", "n_known", "train_tokens",
                    (F.col("logs") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("types") + 1)).alias("base_score"), "score"))
