"""Licence notices in documents.

Templates and documents are read as lower-case words without punctuation, and
compared in windows of five-word shingles. Windows overlap: one starts at every
word, in sizes of one, two, four and so on shingles, each template using the
largest size that fits into it. MinHash bands of the windows retrieve templates:
an unchanged window always meets its template, one at similarity 0.8 with a
probability of 0.98 in each of its many positions. What is retrieved counts only
if the text around it holds at least 0.8 of the template's shingles.

Whole licence texts are cut into overlapping passages, each a template, so quoted
parts are found too. Short notices are worded in many ways: there the name of a
licence is enough where words such as "under", "license" or "licensed" lead to it.
Names that are also common words or institutions need a verb of licensing, too. Licences share much of their wording, so
one whose finds all lie within the larger finds of another is left out.

Templates are a parameter of the program, not data: they go along with the code,
and each document is settled in one pass without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.llm.decontamination import template_words
from portmon.llm.text import mix, shingles, text_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS, BAND_ROWS = 4, 2
SIZES = (1, 2, 4, 8, 16, 32)
#: Shingles of a passage of a whole licence text; the next one starts halfway.
PASSAGE = 32
#: What leads to a licence's name, words that may stand between, and verbs that tell a licence from another "under".
LEAD_INS = "under license licence licensed identifier"
BETWEEN = "the a an terms conditions and of is same standard permissive new modified simplified"
VERBS = "licensed released distributed available published provided shared"
#: So many words may stand between.
NAME_WITHIN = 6

#: Opening words of widely used licences and notices.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "LGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
}

#: Names by which short notices call a licence.
NAMES = [
    ("MIT", "MIT License"), ("MIT", "MIT Licence"), ("ISC", "ISC License"), ("BSD", "BSD License"), ("BSD", "BSD 3-Clause"), ("BSD", "BSD 2-Clause"),
    ("Apache-2.0", "Apache License Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0"), ("MPL-2.0", "MPL 2.0"),
    ("GPL", "GNU General Public License"), ("GPL-3.0", "GNU General Public License version 3"), ("GPL-2.0", "GNU General Public License version 2"),
    ("GPL", "GNU GPL"), ("GPL-3.0", "GNU GPL version 3"), ("GPL-3.0", "GNU GPL v3"), ("GPL-3.0", "GPLv3"), ("GPL-3.0", "GPL v3"), ("GPL-3.0", "GPL 3.0"),
    ("GPL-2.0", "GNU GPL version 2"), ("GPL-2.0", "GNU GPL v2"), ("GPL-2.0", "GPLv2"), ("GPL-2.0", "GPL v2"), ("GPL-2.0", "GPL 2.0"),
    ("LGPL", "GNU Lesser General Public License"), ("LGPL-2.1", "LGPL 2.1"), ("LGPL-3.0", "LGPL 3.0"), ("LGPL-3.0", "LGPLv3"),
    ("AGPL", "GNU Affero General Public License"), ("AGPL", "AGPL 3.0"), ("AGPL", "AGPLv3"),
    ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"), ("CC0-1.0", "CC0 1.0"),
]
#: Names that mean other things without a verb of licensing, and titles that need nothing to lead to them.
SHORT_NAMES = [("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD")]
TITLES = [("MIT", "The MIT License MIT"), ("ISC", "ISC License ISC"), ("BSD", "BSD 3-Clause License"), ("BSD", "BSD 2-Clause License")]


def license_texts() -> dict[str, str]:
    """Whole licence texts by name."""
    files = (resources.files("portmon.llm") / "license_texts").iterdir()
    return {x.name.removesuffix(".txt"): x.read_text(encoding="utf-8") for x in sorted(files, key=lambda x: x.name)}


def _shingled(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: its first row, shingles and their bounds, word hashes and their bounds."""
    for part in text_slices(texts, 1 << 20):
        found, hashes, *_ = template_words(part)
        yield part.first, *shingles(hashes, found.bounds, SHINGLE_WORDS), hashes, found.bounds


def _passages(templates: Mapping[str, str], texts: Mapping[str, str]) -> list[tuple[str, np.ndarray]]:
    """Licence and shingles of every notice and of every passage of the whole texts."""
    grams = lambda text: next(_shingled(pa.array([text])))[1]
    out = [(name, grams(text)) for name, text in templates.items()]
    for name, text in texts.items():
        own = grams(text)
        starts = {*range(0, max(len(own) - PASSAGE, 0) + 1, PASSAGE // 2), max(len(own) - PASSAGE, 0)}
        out += [(name, own[k:k + PASSAGE]) for k in sorted(starts)]
    return out


def _word_hashes(text: str) -> np.ndarray:
    return next(_shingled(pa.array([text])))[3]


class _Names:
    """Finds licences by name."""

    def __init__(self) -> None:
        self.names = [(name, _word_hashes(text), kind) for kind, names in enumerate((NAMES, SHORT_NAMES, TITLES)) for name, text in names]
        self.lead_ins, self.between, self.verbs = map(_word_hashes, (LEAD_INS, BETWEEN, VERBS))
        self.under, self.licensed = _word_hashes("under licensed")

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
        """Row, licence, and first and last word (within the text) of every notice."""
        padded = np.concatenate((np.zeros(1, dtype=np.uint64), hashes, np.zeros(8, dtype=np.uint64)))
        leads = np.isin(padded, np.concatenate((self.lead_ins, self.between)))
        for name, words, kind in self.names:
            at = np.flatnonzero(hashes == words[0])
            for k, word in enumerate(words[1:], 2):
                at = at[padded[at + k] == word]
            if kind < 2:
                at = at[leads[at] | (padded[at + len(words) + 1] == self.licensed)]
            for first in at.tolist():
                row = int(np.searchsorted(bounds, first, side="right")) - 1
                low, end = int(bounds[row]), first + len(words)
                begin = first if kind == 2 else self._lead_in(hashes, low, first, end, int(bounds[row + 1]), kind == 1)
                if end <= bounds[row + 1] and begin is not None:
                    yield row, name, begin - low, end - low

    def _lead_in(self, hashes: np.ndarray, low: int, first: int, end: int, high: int, short: bool) -> int | None:
        """Where the notice begins that holds the name at ``first``; None if nothing tells that it is one."""
        if end < high and hashes[end] == self.licensed:
            return first
        at = first - 1
        while at >= low and first - at <= NAME_WITHIN and hashes[at] in self.between:
            at -= 1
        if at < low or hashes[at] not in self.lead_ins:
            return None
        if short and hashes[at] == self.under and (at == low or hashes[at - 1] not in self.verbs):
            return None
        return at


def _window_bands(grams: np.ndarray) -> dict[int, np.ndarray]:
    """For each window size, the band values (one column each) of the windows that start at each shingle."""
    least = np.stack([mix(grams + np.uint64((k + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)) for k in range(BANDS * BAND_ROWS)])
    out, reach = {}, 1
    for size in SIZES:
        while reach < size and least.shape[1] > reach:
            least = np.minimum(least[:, :-reach], least[:, reach:])
            reach *= 2
        if reach != size:
            break
        out[size] = np.stack([mix(least[i] ^ mix(least[i + 1]) ^ np.uint64(i)) for i in range(0, len(least), BAND_ROWS)])
    return out


def _index(passages: list[tuple[str, np.ndarray]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By window size: sorted band values and the number of the passage of each."""
    rows: dict[int, list[tuple[int, int]]] = {}
    for number, (_, grams) in enumerate(passages):
        bands = _window_bands(grams)
        size = max(bands)
        rows.setdefault(size, []).extend((int(x), number) for x in np.unique(bands[size]))
    return {size: tuple(np.array(x, dtype=t) for x, t in zip(zip(*sorted(found)), (np.uint64, np.int64))) for size, found in rows.items()}


def find_notices(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, containment: float = CONTAINMENT,
                 texts: Mapping[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``license``, ``share`` and ``word`` for every licence that a document names or quotes.

    ``share`` is the best containment found and ``word`` the first word of that
    place. Repeated notices of one document count once; null and empty texts have
    none; rows are taken one by one, so repeated rows repeat their result.
    Templates need at least five words; ``texts`` are whole licences, by default ``license_texts()``.
    """
    texts = license_texts() if texts is None else texts

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = _passages(templates, texts)
        index = _index(passages)
        names = _Names()
        for batch in batches:
            # By row and passage: share, first word, and the words at which shared shingles start.
            found: dict[tuple[int, int], tuple[float, int, set[int]]] = {}
            held: dict[int, dict[str, tuple[float, int, set[int]]]] = {}

            def add(row: int, name: str, share: float, word: int, places: set[int]) -> None:
                best = held.setdefault(row, {}).get(name, (0.0, 0, set()))
                held[row][name] = (*max(best[:2], (share, word), key=lambda x: (x[0], -x[1])), best[2] | places)

            for first, grams, bounds, hashes, word_bounds in _shingled(batch.column(1)):
                for size, bands in _window_bands(grams).items() if len(grams) else ():
                    if size not in index:
                        continue
                    values, numbers = index[size]
                    hit = np.unique(np.nonzero(np.isin(bands, values))[1])
                    for at in hit.tolist():
                        low, high = np.searchsorted(values, bands[:, at], "left"), np.searchsorted(values, bands[:, at], "right")
                        row = int(np.searchsorted(bounds, at, side="right")) - 1
                        for number in {int(n) for a, b in zip(low, high) for n in numbers[a:b]}:
                            key, (_, own) = (first + row, number), passages[number]
                            before = found.get(key, (0.0,))[0]
                            if before == 1:
                                continue
                            begin, end = max(int(bounds[row]), at - len(own) + size), min(int(bounds[row + 1]), at + len(own))
                            share = float(np.isin(own, grams[begin:end]).mean())
                            if share >= containment and share > before:
                                places = np.flatnonzero(np.isin(grams[begin:end], own)) + begin - int(bounds[row])
                                found[key] = (share, at - int(bounds[row]), set(places.tolist()))
                for row, name, begin, end in names.find(hashes, word_bounds):
                    add(first + row, name, 1.0, begin, set(range(begin, end)))
            for (row, number), (share, word, places) in found.items():
                add(row, passages[number][0], share, word, places)
            rows = [(row, name, share, word) for row, own in sorted(held.items()) for name, (share, word, places) in sorted(own.items())
                    if not any(places < other[2] for other in own.values())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([x[0] for x in rows], pa.int64())), *(pa.array([x[k] for x in rows], kind) for k, kind in ((1, pa.string()), (2, pa.float64()), (3, pa.int64())))],
                ["doc_id", "license", "share", "word"])

    rows = docs.select("doc_id", F.col("text"))
    return rows.mapInArrow(scan, f"doc_id {dict(rows.dtypes)['doc_id']}, license string, share double, word long")
