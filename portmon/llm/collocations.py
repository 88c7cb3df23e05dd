"""Collocations: phrases whose words occur together far more often than by chance.

All phrases of up to ``MAX_WORDS`` words are counted with weighted acyclic
automata, whose arcs are words and carry how often the phrase up to there occurs:

1. Words are counted, then pairs of neighbours. A phrase can only be frequent if all
   its words and pairs are, so the others end a phrase like a punctuation mark does.
2. Every task sorts the word windows of its texts and builds automata from them,
   one for each range of first two words; states that continue alike are shared.
3. The automata of a range are united and their weights summed, which gives the
   counts of all phrases in the range. Only frequent phrases leave it.
4. Counts of a phrase's parts are looked up by joining frequent phrases.

Words are 64-bit hashes until the final phrases are spelled out. A frequent phrase
is one path in each automaton however often it occurs, so no range gets crowded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.llm.bit_filter import bit_table, may_have
from portmon.llm.text import ASCII_LOWER, TextSlice, mix, span_hashes, text_slices, words
from portmon.session import materialise

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
#: Text bytes whose phrases meet in one range, on average.
RANGE_BYTES = 32 << 20
#: A task hands on its automata when its different windows have this many words.
HELD_WORDS = 2_000_000
PAIR_BITS = 26

_PIECE_ENDS = np.zeros(256, dtype=bool)
_PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
_AS_READ = np.where(_PIECE_ENDS, 32, ASCII_LOWER).astype(np.uint8)


def build_automaton(windows: np.ndarray, counts: np.ndarray) -> bytes:
    """Automaton of different word windows (one per row, filled up with 0 at the end) and their counts.

    Level by level it holds the arcs of each state: word, weight and next state.
    State 0 has no arcs. Prefixes of sorted windows are neighbours, so each level
    of the tree is one comparison of neighbours; from the leaves up, states with
    the same arcs become one.
    """
    order = np.lexsort(windows.T[::-1])
    windows, sums = windows[order], np.concatenate(([0], np.cumsum(counts[order])))
    new, levels = np.arange(len(windows)) == 0, []
    for column in windows.T:
        new = new | np.concatenate(([True], column[1:] != column[:-1]))[:len(new)]
        begins = np.flatnonzero(new)
        weights = sums[np.append(begins[1:], len(windows))] - sums[begins]
        real = column[begins] != 0
        levels.append((begins[real], column[begins[real]], weights[real]))
    out, targets = [], np.zeros(len(levels[-1][0]), dtype=np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        begins, labels, weights = levels[depth]
        parents = np.searchsorted(levels[depth - 1][0], begins, side="right") - 1 if depth else np.zeros(len(begins), dtype=np.int64)
        first = np.flatnonzero(np.concatenate(([True], parents[1:] != parents[:-1])))[:len(begins)]
        sizes = np.diff(np.append(first, len(begins)))
        arcs = mix(labels ^ mix(weights.astype(np.uint64) << np.uint64(32) ^ targets.astype(np.uint64)))
        kinds, one, state = np.unique(np.add.reduceat(arcs, first) if len(first) else arcs, return_index=True, return_inverse=True)
        kept = np.repeat(first[one] - np.cumsum(sizes[one]) + sizes[one], sizes[one]) + np.arange(sizes[one].sum())
        out.append((np.concatenate(([0], sizes[one])), labels[kept], weights[kept], targets[kept]))
        targets = np.zeros(len(levels[depth - 1][0]) if depth else 1, dtype=np.int64)
        targets[parents[first]] = state + 1
    parts = [np.array([len(out), *(n for level in out[::-1] for n in (len(level[0]), len(level[1])))], dtype=np.int64).tobytes()]
    for sizes, labels, weights, next_states in out[::-1]:
        parts += [labels.tobytes(), *(x.astype(np.uint32).tobytes() for x in (sizes, weights, next_states))]
    return b"".join(parts)


def automaton_paths(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All paths of one word, of two, and so on, as word matrices with the weights of their last arcs."""
    depth = int(np.frombuffer(data, np.int64, 1)[0])
    shape = np.frombuffer(data, np.int64, 2 * depth, 8).reshape(depth, 2).tolist()
    at, states, paths = 8 + 16 * depth, np.ones(1, dtype=np.int64), np.zeros((1, 0), dtype=np.uint64)
    for n_states, n_arcs in shape:
        labels = np.frombuffer(data, np.uint64, n_arcs, at)
        sizes, weights, targets = np.split(np.frombuffer(data, np.uint32, n_states + 2 * n_arcs, at + 8 * n_arcs).astype(np.int64), [n_states, n_states + n_arcs])
        at += 16 * n_arcs + 4 * n_states
        if not n_arcs:
            return
        n = sizes[states]
        came = np.repeat(np.arange(len(states)), n)
        arcs = np.arange(len(came)) + np.repeat((np.cumsum(sizes) - sizes)[states] - np.cumsum(n) + n, n)
        paths, states = np.column_stack((paths[came], labels[arcs])), targets[arcs]
        yield paths, weights[arcs]


def _names(windows: np.ndarray) -> np.ndarray:
    """One hash for each row of words."""
    names = np.zeros(len(windows), dtype=np.uint64)
    for column in windows.T:
        names = mix(names * np.uint64(3) + column)
    return names


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different rows of words with the sums of their counts."""
    windows, counts = (np.concatenate(x) for x in zip(*parts))
    _, first, which = np.unique(_names(windows), return_index=True, return_inverse=True)
    return windows[first], np.bincount(which, counts, len(first)).astype(np.int64)


def _windows(part: TextSlice, width: int, frequent: np.ndarray | None = None, pairs: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Windows that begin at each word and end with its piece, the text of each, and hashes, texts and byte spans of the words in longer ones."""
    found = words(TextSlice(part.first, data := _AS_READ[part.data], part.bounds))
    hashes = span_hashes(data, found.starts, found.ends) | np.uint64(1)
    used = np.ones(len(hashes), dtype=bool) if frequent is None else may_have(frequent, hashes)
    piece = np.cumsum(_PIECE_ENDS[part.data])[found.starts] if len(hashes) else np.zeros(0, dtype=np.int64)
    ends = ~used
    ends[:-1] |= (piece[1:] != piece[:-1]) | (np.diff(found.rows) > 0)
    if pairs is not None:
        met = np.flatnonzero(~ends[:-1])
        ends[met] = ~may_have(pairs, _names(np.column_stack((hashes[met], hashes[met + 1]))))
    last = np.append(np.flatnonzero(ends), len(hashes) - 1)
    at = np.flatnonzero(used)
    stop = last[np.searchsorted(last, at)]
    room = stop - at + used[stop]
    keep = room >= min(width, 2)
    at, room = at[keep], room[keep]
    padded = np.append(hashes, np.zeros(width, dtype=np.uint64))
    matrix = np.column_stack([np.where(room > k, padded[at + k], np.uint64(0)) for k in range(width)])
    spelled = np.union1d(at, at + 1) if width > 1 else at[:0]
    return matrix, found.rows[at], hashes[spelled], found.rows[spelled], found.starts[spelled], found.ends[spelled]


def _pair_codes(ranges: int, frequent: Callable[[], np.ndarray]):
    """How often neighbours meet: for each range of pairs, the upper halves of their hashes and counts up to 255 in one byte."""
    def sent(seen: np.ndarray) -> Iterator[pa.RecordBatch]:
        codes, counts = np.unique((seen % np.uint64(ranges)) << np.uint64(32) | seen >> np.uint64(32), return_counts=True)
        target = (codes >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(target)) + 1
        data = [a.tobytes() + b.tobytes() for a, b in zip(np.split(codes.astype(np.uint32), cuts), np.split(np.minimum(counts, 255).astype(np.uint8), cuts))]
        if len(codes):
            yield pa.RecordBatch.from_arrays([pa.array(target[np.append(0, cuts)]), pa.array(data, pa.binary())], ["range", "pairs"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = frequent(), []
        for batch in batches:
            for part in text_slices(batch.column(0)):
                seen.append(_names(_windows(part, 2, table)[0]))
                if sum(map(len, seen)) > HELD_WORDS:
                    yield from sent(np.concatenate(seen))
                    seen = []
        yield from sent(np.concatenate([np.zeros(0, dtype=np.uint64), *seen]))

    return work


def _frequent_pairs(min_count: int):
    """Pairs of one range that may be frequent, as hashes whose lower half is 0."""
    def work(table: pa.Table) -> pa.Table:
        sent = [x.as_py() for x in table["pairs"]]
        codes = np.concatenate([np.frombuffer(x, np.uint32, len(x) // 5) for x in sent])
        counts = np.concatenate([np.frombuffer(x, np.uint8, len(x) // 5, len(x) // 5 * 4) for x in sent])
        order = np.argsort(codes, kind="stable")
        codes, sums = codes[order], np.concatenate(([0], np.cumsum(counts[order], dtype=np.int64)))
        first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        often = np.diff(sums[np.append(first, len(codes))]) >= min(min_count, 255)
        return pa.table({"hash": (codes[first[often]].astype(np.uint64) << np.uint64(32)).view(np.int64)})

    return work


def _shard_automata(width: int, ranges: int, frequent: Callable[[], tuple[np.ndarray, np.ndarray]] | None = None):
    """Texts to automata by language and range; rows of range -1 list the frequent words' spelling."""
    def rows(held: dict, spelled: dict) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            windows, counts = _summed(parts)
            target = (_names(windows[:, :2]) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            cuts = np.flatnonzero(np.diff(target[order])) + 1
            groups = [x for x in np.split(order, cuts) if len(x)]
            for some in (groups[i:i + 64] for i in range(0, len(groups), 64)):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(some), "range": pa.array([int(target[x[0]]) for x in some], pa.int32()),
                                                  "automaton": [build_automaton(windows[x], counts[x]) for x in some], "words": pa.nulls(len(some), pa.list_(pa.string()))})
        for lang, known in spelled.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "range": pa.array([-1], pa.int32()), "automaton": pa.nulls(1, pa.binary()), "words": [[x.decode() for x in known]]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, held, spelled, size = frequent() if frequent else (), {}, {}, 0
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes = langs.indices.to_numpy()
            for part in text_slices(batch.column(1)):
                windows, row, used, of, starts, ends = _windows(part, width, *tables)
                spoken = codes[part.first:part.first + part.rows]
                for code in np.unique(spoken):
                    lang, own = langs.dictionary[int(code)].as_py(), spoken[row] == code
                    if own.any():
                        held.setdefault(lang, []).append(_summed([(windows[own], np.ones(own.sum()))]))
                        size += len(held[lang][-1][0])
                if tables:
                    text = _AS_READ[part.data].tobytes()
                    one = np.unique(used ^ mix(spoken[of].astype(np.uint64)), return_index=True)[1]
                    for code, start, end in zip(spoken[of[one]].tolist(), starts[one].tolist(), ends[one].tolist()):
                        spelled.setdefault(langs.dictionary[code].as_py(), set()).add(text[start:end])
                if size * width > HELD_WORDS:
                    held = {lang: [_summed(parts)] for lang, parts in held.items()}
                    size = sum(len(parts[0][0]) for parts in held.values())
                    if size * width > HELD_WORDS // 2:
                        yield from rows(held, spelled)
                        held, spelled, size = {}, {}, 0
        yield from rows(held, spelled)

    return work


def _united(min_count: int):
    """Automata of one language and range to its frequent phrases; the phrase without words counts all windows."""
    def work(table: pa.Table) -> pa.Table:
        levels: list[list] = []
        for data in table["automaton"]:
            for depth, found in enumerate(automaton_paths(data.as_py())):
                if depth == len(levels):
                    levels.append([])
                levels[depth].append(found)
                if sum(x.size for x, _ in levels[depth][1:]) > HELD_WORDS:
                    levels[depth] = [_summed(levels[depth])]
        phrases, counts = [[]], [int(sum(n.sum() for _, n in levels[0]))]
        for found in levels:
            windows, n = _summed(found)
            frequent = n >= min_count
            phrases += windows[frequent].view(np.int64).tolist()
            counts += n[frequent].tolist()
        return pa.table({"lang": [table["lang"][0].as_py()] * len(counts), "phrase": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(counts, pa.int64())})

    return work


def _spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1), 1 << 62):
            hashes = span_hashes(part.data, part.bounds[:-1], part.bounds[1:]) | np.uint64(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes.view(np.int64)), batch.column(1)], ["lang", "hash", "word"])


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases that occur at least ``min_count`` times, and how their words are spelled.

    The first table has ``lang``, ``phrase`` (word hashes; an empty one has the
    number of all words) and ``n``; the second ``lang``, ``hash`` and ``word``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    ranges = -(-(texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1) // RANGE_BYTES)
    schema, counted = "lang string, range int, automaton binary, words array<string>", "lang string, phrase array<long>, n long"
    single = (texts.mapInArrow(_shard_automata(1, ranges), schema).select("lang", "range", "automaton")
              .groupBy("lang", "range").applyInArrow(_united(min_count), counted))
    single = materialise(single, "word-counts")
    share = docs.sparkSession.sparkContext.broadcast
    frequent = share(bit_table(single.filter(F.size("phrase") > 0).select(F.col("phrase")[0].alias("hash"))))
    met = (texts.select("text").mapInArrow(_pair_codes(ranges, lambda: frequent.value), "range int, pairs binary")
           .groupBy("range").applyInArrow(_frequent_pairs(min_count), "hash long"))
    both = share((frequent.value, bit_table(met, PAIR_BITS)))
    shards = materialise(texts.mapInArrow(_shard_automata(max_words, ranges, lambda: both.value), schema), "phrase-automata")
    longer = (shards.filter("range >= 0").select("lang", "range", "automaton").groupBy("lang", "range")
              .applyInArrow(_united(min_count), counted).filter(F.size("phrase") > 1))
    spelling = shards.filter("range < 0").select("lang", F.explode("words").alias("word")).distinct().mapInArrow(_spelling, "lang string, hash long, word string")
    return materialise(single.union(longer), "phrase-counts"), spelling


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, absorbed_percent: int = 100) -> DataFrame:
    """The ``top`` collocations of every language (null: ``und``) with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Words are lower-cased (A-Z) and end at spaces and tabs; phrases also end at
    ``. , ; : ! ?`` and line breaks. ``a`` counts the phrase, ``l`` and ``r`` its
    two parts where it holds together least, ``n`` all words of the language, and
    the score is 1000 times the ratio to the chance of the parts meeting. A phrase
    is dropped if a longer frequent one holds at least ``absorbed_percent`` of its
    occurrences. Empty texts and an empty table have no phrases; repeated rows count.
    """
    counts, spelling = phrase_counts(docs, min_count, max_words)
    words_of = counts.filter(F.size("phrase") == 0).groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.filter(F.size("phrase") > 0)
    candidates = known.filter(F.size("phrase") > 1).withColumnRenamed("n", "a")
    part = lambda side: known.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))
    cuts = (candidates.join(words_of, "lang").select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
            .withColumn("left", F.slice("phrase", F.lit(1), F.col("cut"))).withColumn("right", F.slice("phrase", F.col("cut") + 1, F.size("phrase") - F.col("cut")))
            .join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
            .withColumn("score", F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(15,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("x")).select("lang", "phrase", "x.*")
    inner = (candidates.filter(F.size("phrase") > 2)
             .select("lang", "a", "phrase", F.explode(F.sequence(F.lit(2), F.size("phrase") - 1)).alias("size"))
             .select("lang", "a", "phrase", "size", F.explode(F.sequence(F.lit(1), F.size("phrase") - F.col("size") + 1)).alias("start"))
             .groupBy("lang", F.slice("phrase", F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("within")))
    left = scored.join(inner, ["lang", "phrase"], "left").filter(F.expr(f"within is null or 100 * within < {absorbed_percent} * a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = left.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top)
    texts = (near.select("lang", "phrase", F.posexplode("phrase").alias("at", "hash")).join(spelling, ["lang", "hash"])
             .groupBy("lang", "phrase").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("words")))
    return (near.join(texts, ["lang", "phrase"])
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "words")).cast("long"))
            .filter(F.col("rank") <= top).select("lang", "rank", F.col("words").alias("phrase"), "a", "l", "r", "n", "score"))
