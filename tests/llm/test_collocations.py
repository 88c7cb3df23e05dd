"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from portmon.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n string, phrase string"
RNG = np.random.default_rng(3)
PHRASES = ["New York", "the king of Spain", "of the", "in order to", "Straße", "a  b\tc", "end. Start", "x,y", "new york city hall"]


def counted(rows, min_count, top):
    words_of, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda x: x.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words_of[lang or "und"] += len(found)
            for size in range(1, 6):
                for i in range(len(found) - size + 1):
                    counts[lang or "und"][tuple(found[i:i + size])] += 1
    out = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        absorbed = {p[i:i + size] for p, a in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if a >= candidates[p[i:i + size]]}
        scored = []
        for p in candidates.keys() - absorbed:
            score, k = min((1000 * seen[p] * words_of[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -seen[p], " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words_of[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_against_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_BYTES", 4000)
    monkeypatch.setattr(collocations, "HELD_WORDS", 3000)
    rows = [(None, None), ("en", ""), ("en", " \n ..")]
    rows += [(("en", "de", None)[i % 3], " ".join(RNG.choice(PHRASES, 60))) for i in range(40)] + [("en", "Same text here")] * 30
    docs = spark.createDataFrame([(i, text, lang, "clash", None) for i, (lang, text) in enumerate(rows)], SCHEMA)
    for min_count, top in ((5, 2000), (40, 7)):
        assert sorted(map(tuple, collocations.collocations(docs, min_count, top=top).collect())) == counted(rows, min_count, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_automata_hold_all_prefixes():
    windows = np.unique(RNG.integers(1, 5, (300, 4)).astype(np.uint64) * (np.arange(4) < RNG.integers(1, 5, (300, 1))), axis=0)
    counts = RNG.integers(1, 3, len(windows))
    expected = Counter()
    for row, n in zip(windows.tolist(), counts.tolist()):
        for size in range(1, 5):
            if row[size - 1]:
                expected[tuple(row[:size])] += n
    data = collocations.build_automaton(windows, counts)
    found = {tuple(p): n for paths, weights in collocations.automaton_paths(data) for p, n in zip(paths.tolist(), weights.tolist())}
    assert found == expected
