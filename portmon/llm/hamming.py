"""Exact nearest binary codes by incremental multi-index hashing.

A code has one or more words of 64 bits. Each word is cut into four segments,
each indexed by value. If two codes of ``s`` segments differ in at most
``s r + s - 1`` bits, some segment differs in at most ``r``. A
query therefore looks up its own segment values first, then all values one bit
away, two bits away and so on, computes the full distance of every code it
meets, and stops as soon as its k-th best distance is covered by the radius
searched. Once a radius has more segment values than the block has codes, the
queries still open are compared with each code. Results are exact, ties included.

Queries and codes are packed into blocks of fixed size. Each pair of blocks is
one unit of work with its own small index, so memory does not grow with either
table, and only the k best of each pair are shuffled. Of equal codes only the
rows that can be among the k nearest are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BITS = 64
SEGMENTS, SEGMENT_BITS = 4, 16
#: Words in a block.
BLOCK_CODES = 1 << 18
BLOCK_QUERIES = 1 << 14
#: Queries looked up at once within a task.
STEP = 512
#: Codes compared at once, but for those that a single query meets.
CANDIDATES = 1 << 21


def sign_code(vector: Column) -> Column:
    """One bit for each number of a vector, set if it is above 0, in words of 64 bits; null for a null vector."""
    bit = lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    word = lambda w: F.aggregate(F.transform(F.slice(vector, w * WORD_BITS + 1, WORD_BITS), bit), F.lit(0).cast("long"), lambda a, x: a.bitwiseOR(x))
    last = F.greatest(F.ceil(F.size(vector) / WORD_BITS) - 1, F.lit(0)).cast("int")
    return F.when(vector.isNotNull(), F.transform(F.sequence(F.lit(0), last), word))


def _segments(codes: np.ndarray) -> list[np.ndarray]:
    return [((word >> np.uint64(SEGMENT_BITS * s)) & np.uint64(0xFFFF)).astype(np.int64) for word in codes.T for s in range(SEGMENTS)]


def _rank(*keys: np.ndarray) -> np.ndarray:
    """Position of each row among those with the same keys, which stand together."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in keys], axis=0)
    first = np.flatnonzero(new)
    return np.arange(len(new)) - np.repeat(first, np.diff(np.append(first, len(new))))


def reachable(codes: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and ids without rows that always have k better ones: those of the same code with smaller ids."""
    order = np.lexsort((ids, *codes.T))
    codes, ids = codes[order], ids[order]
    keep = _rank(ids, *codes.T) < k  # one id may be repeated any number of times
    codes, ids = codes[keep], ids[keep]
    first = _rank(ids, *codes.T) == 0
    code_start = np.flatnonzero(_rank(*codes.T) == 0)
    nth = np.cumsum(first)
    keep = nth - np.repeat(nth[code_start], np.diff(np.append(code_start, len(ids)))) <= k  # k others beside the query's own id
    return codes[keep], ids[keep]


def nearest(queries: np.ndarray, query_ids: np.ndarray, codes: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest codes of each query without those of its own id: query number, distance, id, in this order.

    Codes have a row each and a column per word.
    """
    index = []
    for values in _segments(codes):
        order = np.argsort(values, kind="stable").astype(np.int32)
        index.append((order, np.searchsorted(values[order], np.arange((1 << SEGMENT_BITS) + 1))))
    best = [np.zeros(0, dtype=np.int64) for _ in range(3)]
    distances = lambda row, at: np.bitwise_count(queries[row] ^ codes[at]).sum(axis=1, dtype=np.int64)

    def offer(row: np.ndarray, at: np.ndarray) -> None:
        """Let further codes compete for the places of their queries."""
        other = ids[at] != query_ids[row]
        row, at = row[other], at[other]
        row, distance, at = (np.concatenate(x) for x in zip(best, (row, distances(row, at), at)))
        order = np.lexsort((at, ids[at], distance, row))
        row, distance, at = row[order], distance[order], at[order]
        new = _rank(row, at) == 0
        row, distance, at = row[new], distance[new], at[new]
        first = _rank(row) < k
        best[:] = row[first], distance[first], at[first]

    open_ = np.arange(len(queries))
    for radius in range(SEGMENT_BITS + 1):
        if comb(SEGMENT_BITS, radius) * len(index) > len(codes):
            for row in open_:
                distance = distances(row, slice(None))
                others = np.flatnonzero(ids != query_ids[row])
                last = np.partition(distance[others], k - 1)[k - 1] if len(others) > k else distance.max(initial=0)
                at = others[distance[others] <= last]
                offer(np.full(len(at), row), at)
            break
        flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)
        for (order, starts), values in zip(index, _segments(queries[open_])):
            cells = values[:, None] ^ flips
            first, size = starts[cells], starts[cells + 1] - starts[cells]
            step = np.cumsum(size.sum(axis=1)) // CANDIDATES
            for some in np.split(np.arange(len(open_)), np.flatnonzero(np.diff(step)) + 1):
                begin, n = first[some].ravel(), size[some].ravel()
                at = order[np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                offer(np.repeat(np.repeat(open_[some], len(flips)), n), at)
        reached = np.bincount(best[0][best[1] <= len(index) * (radius + 1) - 1], minlength=len(queries))
        open_ = open_[reached[open_] < k]
        if not len(open_):
            break
    return best[0], best[1], ids[best[2]]


def _search(k: int, words: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries, ids, codes = (batch.column(i)[row].values.to_numpy() for i in range(4))
                queries = queries.view(np.uint64).reshape(-1, words)
                codes, ids = reachable(codes.view(np.uint64).reshape(-1, words), ids, k)
                for low in range(0, len(queries), STEP):
                    at, distance, found = nearest(queries[low:low + STEP], query_ids[low:low + STEP], codes, ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[low + at]), pa.array(distance.astype(np.int32)), pa.array(found)], ["query", "distance", "neighbour"])
    return work


def _blocks(rows: DataFrame, count: int, words: int, names: tuple[str, str], size: int) -> DataFrame:
    """``id`` and the words of ``code`` packed into arrays of about ``size`` words."""
    blocks = -(-count * words // size) or 1
    full = F.concat("code", F.array_repeat(F.lit(0).cast("long"), F.lit(words) - F.size("code")))
    return (rows.select("id", full.alias("code")).groupBy(F.pmod(F.xxhash64("id", "code"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(F.struct("id", "code")).alias("all"))
            .select(F.col("all.id").alias(names[0]), F.flatten("all.code").alias(names[1])))


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``query``, ``rank`` (from 1), ``neighbour`` and ``distance`` for the k nearest of ``rows`` to each of ``queries``.

    Both have ``id`` and ``code``: 64 bits, or an array of 64-bit words. Bits that
    a shorter code lacks count as 0. A row is no neighbour of a query
    with its own id. Of equal distances the smaller id comes first; repeated rows
    each count, repeated queries are asked once, and an id with several codes gets
    the rows nearest to any of them. Rows without id or code take no part; fewer
    than k rows are all returned.
    """
    as_words = lambda table: table.select("id", F.array("code").alias("code") if dict(table.dtypes)["code"] == "bigint" else "code")
    asked, held = as_words(queries.dropna(subset=["id", "code"])).distinct(), as_words(rows.dropna(subset=["id", "code"]))
    (n_asked, wide), (n_held, wider) = (x.agg(F.count("*"), F.max(F.size("code"))).first() for x in (asked, held))
    words = max(wide or 1, wider or 1)
    # Blocks, not rows, are paired: a stated set of queries against all codes.
    found = (_blocks(asked, n_asked, words, ("query_ids", "queries"), BLOCK_QUERIES)
             .crossJoin(_blocks(held, n_held, words, ("ids", "codes"), BLOCK_CODES))
             .mapInArrow(_search(k, words), "query long, distance int, neighbour long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "rank", "neighbour", "distance")
