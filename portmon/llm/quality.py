"""Document quality from weak labels.

Five overlapping heuristics vote on every text or abstain: share of symbols,
share of capitals, repeated phrases, runs of one symbol, sentence marks. Nobody labels
documents by hand. Expectation-maximisation over the counts of vote combinations
in the whole corpus (at most 3**5, whatever its size) estimates how often each
heuristic is right, and the posteriors of a bounded sample train a linear scorer
of hashed byte triples, which then judges all texts, including those on which the
heuristics disagree or abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.llm.text import TextSlice, segment_sums, shingles, span_hashes, text_slices, words
from portmon.llm.weak_labels import estimate_labels

BUCKET_BITS = 13
#: At most so many different texts train the scorer; votes are counted over all.
TRAINING_ROWS = 3000
#: Texts with fewer words are too short for most heuristics, which then abstain.
SHORT = 20
LABELLERS = 5
#: A filter should not lose good texts: only what the scorer is rather sure about goes.
KEEP_FROM = 0.2

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[x for x in range(33, 127) if not chr(x).isalnum() and chr(x) not in ".,;:'\"()-?"]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[33, 46, 63]] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_LETTER[128:] = True


def heuristic_votes(part: TextSlice) -> np.ndarray:
    """A row of votes per text: 1 good, 0 bad, -1 abstains."""
    found = words(part)
    counts = np.diff(found.bounds)
    share = lambda table, of: segment_sums(table[part.data].astype(np.int64), part.bounds) / np.maximum(of, 1)
    letters = segment_sums(_LETTER[part.data].astype(np.int64), part.bounds)
    written = segment_sums(found.ends - found.starts, found.bounds)
    grams, bounds = shingles(span_hashes(part.data, found.starts, found.ends), found.bounds, 5)
    rows = np.repeat(np.arange(part.rows), np.diff(bounds))
    order = np.lexsort((grams, rows))
    again = np.zeros(len(grams), dtype=bool)
    again[1:] = (grams[order][1:] == grams[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    repeated = np.bincount(rows[order][again], minlength=part.rows) / np.maximum(np.diff(bounds), 1)
    symbols, capitals = share(_SYMBOL, written), share(_CAPITAL, letters)
    twice = np.zeros(len(part.data), dtype=np.int64)
    twice[1:] = _SYMBOL[part.data[1:]] & (part.data[1:] == part.data[:-1])
    runs, stops = segment_sums(twice, part.bounds) / np.maximum(counts, 1), share(_STOP, counts)
    vote = lambda good, bad: np.where(counts < SHORT, -1, np.where(good, 1, np.where(bad, 0, -1)))
    votes = np.column_stack((
        vote(symbols < 0.02, symbols > 0.08), vote(capitals < 0.1, capitals > 0.3), vote(repeated < 0.1, repeated > 0.3),
        vote(runs < 0.02, runs > 0.2), vote((stops > 0.01) & (stops < 0.35), (stops < 0.004) | (stops > 0.6))))
    votes[counts == 0] = 0
    return votes


def _features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte triples within a text, and each text's first."""
    data = part.data.astype(np.uint32)
    codes = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS) if len(data) > 2 else np.zeros(0, dtype=np.uint32)
    keep = np.ones(len(codes), dtype=bool)
    for k in (1, 2):
        edge = part.bounds[1:-1] - k
        keep[edge[(edge >= 0) & (edge < len(codes))]] = False
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[np.minimum(part.bounds, len(codes))]


@dataclass(frozen=True)
class QualityModel:
    """Each heuristic's estimated chances of passing good and catching bad texts, and the scorer's weights."""

    reliability: np.ndarray
    weights: np.ndarray
    bias: float


def _fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by Newton steps in the space of the rows, fewer than the features."""
    mean = inputs.mean(axis=0)
    inputs = inputs - mean
    alike = (inputs @ inputs.T).astype(np.float64) + 1.0
    # Good and bad texts weigh the same, however rare either is.
    balance = len(labels) / 2 * (labels / labels.sum() + (1 - labels) / (1 - labels).sum())
    share, points = np.zeros(len(labels)), np.zeros(len(labels))
    for _ in range(15):
        chance = 1 / (1 + np.exp(-np.clip(points, -15, 15)))
        curve = np.maximum(chance * (1 - chance), 1e-4)
        target = points + (labels - chance) / curve
        share = np.linalg.solve(alike + np.diag(penalty / (balance * curve)), target)
        moved, points = points, alike @ share
        if np.abs(points - moved).max() < 1e-3:
            break
    weights = share @ inputs
    return weights, float(share.sum() - mean @ weights)


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Estimate the labellers on all of ``docs``, the scorer on the ``training_rows`` different texts with the smallest hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(3 ** LABELLERS, dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                cells += np.bincount((heuristic_votes(part) + 1) @ 3 ** np.arange(LABELLERS), minlength=len(cells))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(cells)), pa.array(cells[cells > 0])], ["votes", "n"])

    texts = docs.select("text")
    counted = texts.mapInArrow(count, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n")).orderBy("votes").toPandas()
    codes, counts = counted["votes"].to_numpy(), counted["n"].to_numpy(dtype=float)
    posterior, right = estimate_labels(codes[:, None] // 3 ** np.arange(LABELLERS) % 3 - 1, counts, confirms=0.95, rejects=0.5)
    chance = np.full(3 ** LABELLERS, 0.5)
    chance[codes] = posterior

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                buckets, bounds = _features(part)
                cells = np.bincount(np.repeat(np.arange(part.rows), np.diff(bounds)) * (1 << BUCKET_BITS) + buckets, minlength=part.rows << BUCKET_BITS)
                rows = cells.reshape(part.rows, -1) / np.maximum(np.diff(bounds), 1)[:, None]
                labels = chance[(heuristic_votes(part) + 1) @ 3 ** np.arange(LABELLERS)]
                yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array([np.sqrt(x).astype(np.float16).tobytes() for x in rows], pa.binary())], ["label", "features"])

    hashed = texts.filter(F.octet_length("text") > 2).withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(training_rows).agg(F.max("hash")).first()[0]
    # Copies fall together before they are described: one text may fill much of the corpus.
    sample = (hashed.filter(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("text").alias("text"))
              .select("text").mapInArrow(describe, "label double, features binary").toPandas())
    weights, bias = np.zeros(1 << BUCKET_BITS), 0.0
    if len(sample):
        inputs = np.frombuffer(b"".join(sample["features"]), dtype=np.float16).reshape(len(sample), -1).astype(np.float32)
        weights, bias = _fit_logistic(inputs, np.clip(sample["label"].to_numpy(), 0.01, 0.99))
    return QualityModel(right, weights.astype(np.float32), float(bias))


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``keep`` (at least ``KEEP_FROM``) in place of columns of those names.

    A text under three bytes, null included, has quality 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, out = shared.value, [np.zeros(0)]
        for part in text_slices(texts):
            buckets, bounds = _features(part)
            size = np.diff(bounds)
            rows = np.repeat(np.arange(part.rows), size)
            # Features are square roots of shares: each triple adds its bucket's weight times sqrt(n) / n.
            cells, n = np.unique(rows * (1 << BUCKET_BITS) + buckets, return_counts=True)
            owner = cells >> BUCKET_BITS
            points = np.bincount(owner, model.weights[cells & ((1 << BUCKET_BITS) - 1)] * np.sqrt(n / size[owner]), minlength=part.rows)
            out.append(np.where(size > 0, 1 / (1 + np.exp(-np.clip(points + model.bias, -30, 30))), 0))
        return pa.array(np.concatenate(out))

    return docs.drop("quality", "keep").withColumn("quality", score("text")).withColumn("keep", F.col("quality") >= KEEP_FROM)
