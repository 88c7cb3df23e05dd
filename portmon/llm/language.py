"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts character pairs and triples per language in a fixed number of
hash buckets, over all labelled texts: each task adds up one count table per
language, and only these tables are shuffled. The log-probability matrix
(languages x buckets, so its size depends on neither rows nor text length) is
broadcast, and texts are scored in numpy over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.llm.text import segment_sums

BUCKET_BITS = 15
UNDETERMINED = "und"

_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0][codes]


def _gram_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For runs of texts: first row, whether each text has a letter, and the bucket and text bounds of its n-grams."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        done = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, done + (1 << 18), side="right")))
        joined = "".join(lowered.slice(first, last - first).to_pylist())
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = _is_letter(codes)
        codes = np.where(letter, codes, np.uint32(32)).astype(np.uint64)
        bounds = np.concatenate(([0], ends[first:last] - done))
        grams = []
        hashed = codes * np.uint64(0x9E3779B97F4A7C15)
        for size in (2, 3):
            hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[size - 1:] if len(hashed) else hashed
            useful = np.ones(len(hashed), dtype=bool)
            for k in range(1, size):  # an n-gram belongs to one text
                edge = bounds[1:-1] - k
                useful[edge[(edge >= 0) & (edge < len(useful))]] = False
            useful &= letter[:len(hashed)] | letter[1:len(hashed) + 1]
            bucket = ((hashed * np.uint64(0x94D049BB133111EB)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
            kept = np.concatenate(([0], np.cumsum(useful)))
            grams.append((bucket[useful], kept[np.minimum(bounds, len(useful))]))
        yield first, segment_sums(letter.astype(np.int64), bounds) > 0, grams
        first = last
    del lowered
    pa.default_memory_pool().release_unused()  # workers stay alive between stages


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, their log priors, and log probabilities by language and bucket."""

    languages: list[str]
    priors: np.ndarray
    log_probs: np.ndarray


def train(labelled: DataFrame, lang: str = "lang", text: str = "text") -> LanguageModel:
    """Fit the model on every row of ``labelled`` whose language and text are not null.

    Without such rows the model knows no language and predicts ``und``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            codes = batch.column(0).dictionary_encode()
            names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False)
            for k, name in enumerate(names):
                # The last cell counts documents.
                total = totals.setdefault(name, np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64))
                own = batch.column(1).filter(pa.array(codes == k))
                total[-1] += len(own)
                for _, _, grams in _gram_buckets(own):
                    for buckets, _ in grams:
                        total[:-1] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for name, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells)), pa.array(cells.astype(np.int32)), pa.array(total[cells])], ["lang", "cell", "n"])

    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counted = (rows.mapInArrow(count, "lang string, cell int, n long")
               .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((len(languages), (1 << BUCKET_BITS) + 1))
    counts[np.searchsorted(languages, counted["lang"]) if languages else [], counted["cell"]] = counted["n"]
    grams, documents = counts[:, :-1] + 0.5, counts[:, -1]
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)),
                         np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def classify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the prediction's posterior, 0 to 1) in place of columns of those names.

    A text that is null or has no letter is ``und`` with score 0; of equally
    likely languages the alphabetically first is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for first, lettered, grams in _gram_buckets(texts) if model.languages else ():
            points = np.tile(model.priors, (len(lettered), 1))
            for k, log_probs in enumerate(model.log_probs):
                for buckets, bounds in grams:
                    points[:, k] += segment_sums(log_probs[buckets], bounds)
            likely = np.exp(points - points.max(axis=1, keepdims=True))
            at = slice(first, first + len(lettered))
            best[at] = np.where(lettered, points.argmax(axis=1), -1)
            score[at] = np.where(lettered, 1 / likely.sum(axis=1), 0)
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        return pa.StructArray.from_arrays([names.take(pa.array(np.where(best < 0, len(model.languages), best))), pa.array(score)], ["lang_pred", "score"])

    # Not deterministic: a filter on the result must not run the function a second time.
    return (docs.drop("lang_pred", "score").withColumn("_language", predict.asNondeterministic()(F.col(text)))
            .select("*", "_language.lang_pred", "_language.score").drop("_language"))
