"""Vectorised text handling inside Arrow batches.

The operators of this package read whole texts, so their per-byte work runs in
numpy over the batch's own byte buffer instead of a Python loop over rows. A
word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in runs of whole documents of about this many bytes.
SLICE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class TextSlice:
    """Rows ``first`` .. ``first + len(bounds) - 1`` of a batch: text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole texts; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_powers: list[np.ndarray] = []


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        with np.errstate(over="ignore"):
            _powers[:] = [np.concatenate(([np.uint64(1)], np.full(size - 1, base, dtype=np.uint64))).cumprod(dtype=np.uint64)
                          for base in (_BASE, _INVERSE)]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[starts[i]:ends[i]]``; equal strings get equal hashes.

    ``starts`` must not decrease. Prefix sums of a polynomial hash give every
    span in constant time, so spans may overlap.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, low + SLICE_BYTES)))
        high = int(ends[i:j].max())
        forward, back = _power_tables(max(high - low + 1, SLICE_BYTES // 4))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * forward[:high - low], out=sums[1:])
        at = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[at]) * back[at]
        i = j
    return mix(out)


@dataclass(frozen=True)
class Words:
    """Words of a text slice: byte spans, and the first word of each text in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """For each word, the number of its text within the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(part: TextSlice) -> Words:
    """Find all words; none runs over the end of its text."""
    inside = ~WHITE_SPACE[part.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = part.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, part.bounds))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words per text, and each text's first shingle.

    A text with fewer words has one shingle of all of them; a text without
    words has none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate((hashes, np.zeros(size, dtype=np.uint64)))
    joined = np.zeros(len(hashes), dtype=np.uint64)
    room = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    factor = np.uint64(1)
    for k in range(size):
        factor = np.uint64((int(factor) * _BASE + 2 * k) & 0xFFFFFFFFFFFFFFFF)
        joined += np.where(room > k, padded[k:k + len(hashes)], np.uint64(0)) * factor
    keep = room >= np.minimum(size, np.repeat(counts, counts))
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(joined[keep]), np.concatenate(([0], np.cumsum(kept)))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; empty segments give 0."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
