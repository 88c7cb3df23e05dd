"""Corpus operators on small tables, most against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from portmon.llm import (code_length, decontamination, hamming, language, licenses, mixing, near_duplicates, personal_data,
                         quality, repeats)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string"
RNG = np.random.default_rng(7)
SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku ma me mi mo mu".split()


def sentence(words: int) -> str:
    return " ".join("".join(RNG.choice(SYLLABLES, RNG.integers(1, 4))) for _ in range(words))


LONG = sentence(20_000)
BASE = sentence(120)
TEXTS = [None, "", " \n\t ", "one", BASE, BASE, BASE.replace(" ", "\n"), BASE + " tail", LONG, sentence(150), sentence(150) + " " + BASE,
         "x" * 5000, "Grüße aus Köln. " * 30, *(sentence(60) for _ in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "xx" if i % 2 else None, [None, "a", "b", "c"][i % 4], 0, "clash") for i, text in enumerate(TEXTS)]
    rows += [(5, TEXTS[5], None, "a", 0, "clash"), (None, "without an id", None, None, 0, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_learns_and_flags_texts_without_letters(spark, docs, empty):
    rows = [(i, ("the house of the lord " if i % 2 else "das haus und der hund ") * 3, "en" if i % 2 else "de", None, 0, None) for i in range(40)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    found = {x["doc_id"]: x for x in language.classify(spark.createDataFrame([(1, "the lord of the house", None, None, 0, "s"), (2, "und das haus", None, None, 0, "s"), (3, "123 !", None, None, 0, "s"), (4, None, None, None, 0, "s")], SCHEMA), model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert found[1]["score"] > 0.5 and found[3]["score"] == 0
    assert language.classify(docs, language.train(empty)).filter("lang_pred <> 'und'").count() == 0


def test_near_duplicate_classes(docs, empty):
    found = {x["doc_id"]: x["class_id"] for x in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [found[i] for i in (4, 5, 6, 7)] == [4, 4, 4, 4]
    assert all(found[i] == i for i in (0, 1, 2, 3, 8, 9, 10))
    assert near_duplicates.near_duplicate_classes(docs).count() == docs.count()
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_with_text_ids(spark):
    rows = spark.createDataFrame([("b", BASE), ("a", BASE + " tail"), ("c", sentence(90)), (None, BASE)], "doc_id string, text string")
    assert {x["doc_id"]: x["class_id"] for x in near_duplicates.near_duplicate_classes(rows).collect()} == {"a": "a", "b": "a", "c": "c", None: "a"}


def test_no_link_is_lost_to_a_low_estimate(spark):
    """The two texts are similar enough, but only 81 of their 120 coordinates agree."""
    words = [f"w{x}" for x in np.random.default_rng(575).integers(0, 10 ** 6, 600)]
    texts = [" ".join(words), " ".join("new" if i % 46 == 20 else x for i, x in enumerate(words))]
    assert near_duplicates.weighted_jaccard(*(pa.array([x]) for x in texts))[0].as_py() >= near_duplicates.SIMILARITY
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {x["class_id"] for x in near_duplicates.near_duplicate_classes(rows).collect()} == {0}


def test_divided_buckets_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 2)
    monkeypatch.setattr(near_duplicates, "CENTRAL_MEMBERS", 1)
    texts = []
    for _ in range(6):  # chains of edits: only neighbours are similar enough
        words = sentence(300).split()
        for k in range(12):
            words[k * 24:k * 24 + 20] = sentence(20).split()
            texts.append(" ".join(words))
    first, second = np.triu_indices(len(texts), 1)
    alike = near_duplicates.weighted_jaccard(pa.array([texts[i] for i in first]), pa.array([texts[i] for i in second])).to_numpy() >= near_duplicates.SIMILARITY
    classes = list(range(len(texts)))
    for a, b in zip(first[alike], second[alike]):
        low, high = sorted((classes[a], classes[b]))
        classes = [low if x == high else x for x in classes]
    table = spark.createDataFrame([(i, text, None, None, 0, None) for i, text in enumerate(texts)], SCHEMA)
    found = {x["doc_id"]: x["class_id"] for x in near_duplicates.near_duplicate_classes(table).collect()}
    assert [found[i] for i in range(len(texts))] == classes


def test_benchmark_items_are_found_with_other_numbers(spark, docs, empty):
    item = "a train leaves the town with 12 coaches and then Maria counts 12 people on board before noon"
    changed = item.replace("12", "47").replace("Maria", "Peter")
    mixed = item.replace("12", "47", 1)  # equal numbers of the item became different
    rows = [(1, sentence(30) + " " + changed + " " + sentence(30), None, None, 0, None), (2, mixed, None, None, 0, None), (3, sentence(50), None, None, 0, None), (4, None, None, None, 0, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [(x["doc_id"], x["item_id"]) for x in decontamination.benchmark_matches(spark.createDataFrame(rows, SCHEMA), benchmark).collect()] == [(1, 7)]
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0


def test_changed_questions_are_found(spark):
    forms = ["{a} has {n} apples. {b} gives {a} {m} more apples. How many apples does {a} have now?",
             "{a} walks {n} km to the station. Then {b} drives {m} km further. How far did they travel together that day?",
             "A shop sells {n} pens and {m} books. {a} buys all of them for the school. What does {b} have to pay in the end?",
             "On Monday {a} read {n} pages of the long novel. {b} read {m} pages. Who of them was the faster reader, and by how much?"]
    names = ["Maria", "Peter", "Anna", "Oscar", "Ingrid", "Tom", "Lucia", "Hugo", "Vera", "Emil"]
    draw = lambda: dict(zip("abnm", [*RNG.choice(names, 2, replace=False), *RNG.choice(np.arange(2, 99), 2, replace=False)]))
    benchmark = spark.createDataFrame([(i, form.format(**draw())) for i, form in enumerate(forms)], "item_id long, text string")
    changed = [(i, f"{sentence(40)}. {forms[i % 4].format(**draw())} {sentence(40)}") for i in range(80)]
    clean = [(1000 + i, f"{names[i % 10]} has {i} {sentence(6)}. How many {sentence(8)} does {names[i % 7]} have now?") for i in range(40)]
    docs = spark.createDataFrame(changed + clean, "doc_id long, text string")
    found = {(x["doc_id"], x["item_id"]) for x in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert found <= {(i, i % 4) for i in range(80)} and len(found) >= 0.9 * 80


def test_benchmark_items_of_numbers_and_names_are_found_as_written(spark):
    items = ["Compute 12 * 7 - 5 + 3", "2 3 5 7 11 13 17 19", "Alice Bob Carol Dave Erin Frank Grace", "Anna counts 4 8 15 16 23 42 64 99"]
    other = ["Compute 14 * 6 - 5 + 3", "2 4 6 8 10 12 14 16", "Alice Carol Bob Erin Dave Grace Frank", "then Anna counts 8 4 15 23 16 42 99 64"]
    rows = [(i, f"{sentence(30)} and {text}, {sentence(30)}", None, None, 0, None) for i, text in enumerate(items + other)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.benchmark_matches(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted((x["doc_id"], x["item_id"]) for x in found) == [(i, i) for i in range(len(items))]


def test_loose_personal_data_needs_evidence(spark):
    # Numbers made up for the test.
    personal = ["my SSN is 123-45-6789", "social security number 321-54-9876", "call 202-555-0143 now", "bank transfer to GB82 WEST 1234 5698 7654 32"]
    other = ["order code 123-45-6789", "build 202-555-0143 failed", "part 2123465659789240 of the list"]
    plain = [f"write to user{i}@mail.example.com from 10.0.{i}.1" for i in range(200)]
    table = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for model in (personal_data.train(table(plain)), personal_data.train(table(plain + personal + other))):
        found = {x["text"]: len(x["personal"]) for x in personal_data.find_personal_data(table(personal + other), model).collect()}
        assert found == {**dict.fromkeys(personal, 1), **dict.fromkeys(other, 0)}


def test_personal_data_offsets_and_redaction(spark, docs, empty):
    text = "é mail a.b@c.example.com or +1 (202) 555-0143, card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.1"
    rows = spark.createDataFrame([(1, text, None, None, 0, None), (2, None, None, None, 0, None)], SCHEMA)
    model = personal_data.train(rows)
    spans = {x["doc_id"]: x["personal"] for x in personal_data.find_personal_data(rows, model).collect()}
    assert [(x["kind"], text[x["start"]:x["end"]]) for x in spans[1]] == [
        ("email", "a.b@c.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    assert spans[2] == []
    clean = {x["doc_id"]: x["clean"] for x in rows.select("doc_id", personal_data.redacted(F.col("text"), model).alias("clean")).collect()}
    assert clean == {1: "é mail <EMAIL> or <PHONE>, card <CARD>, host 10.0.0.256 <IP>", 2: None}
    assert personal_data.find_personal_data(docs, personal_data.train(empty)).count() == docs.count()


def test_mix_meets_targets_and_repeats_itself(docs, empty):
    taken = lambda: mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", F.expr("aggregate(pieces, 0L, (a, p) -> a + p.words)").alias("taken"))
    rows = taken().collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, taken().collect()))
    by_source = Counter()
    for x in rows:
        assert 0 <= x["taken"] <= 2 * x["size"]
        by_source[x["source"]] += x["taken"]
    assert all(abs(by_source[x["source"]] - x["target"]) <= 1 for x in rows)
    pieces = mixing.mixed_shards(docs)
    assert pieces.filter(mixing.word_count(F.col("text")) != F.col("words")).count() == 0
    assert mixing.mix_sources(empty).count() == 0


def test_mix_without_ids_repeats_itself(spark):
    rows = spark.createDataFrame([(None, sentence(20 + i % 50), None, "ab"[i % 3 > 0], 0, None) for i in range(300)], SCHEMA)
    pieces = lambda table: sorted((x["shard"], x["position"], x["text"]) for x in mixing.mixed_shards(table).collect())
    assert pieces(rows.repartition(7, "text")) == pieces(rows.repartition(2))


def test_quotas_of_very_many_blocks(spark):
    blocks = spark.createDataFrame([("a", 5_000_000_000), ("b", 3_000_000_000), (None, 7)], "source string, n long")
    found = {x["source"]: np.diff(x["bounds"]) for x in mixing.shard_quotas(blocks, 8).collect()}
    assert {k: int(v.sum()) for k, v in found.items()} == {"a": 5_000_000_000, "b": 3_000_000_000, None: 7}
    assert np.ptp(sum(found.values())) <= 1 and 1 < np.std(found["a"]) < 100_000


def test_draws_follow_the_hypergeometric_distribution(spark):
    drawn = spark.range(20_000).select(mixing._hypergeometric(F.lit(6), F.lit(5), F.lit(7), F.rand(3)).alias("k")).groupBy("k").count().collect()
    for x in drawn:
        chance = math.comb(5, x["k"]) * math.comb(7, 6 - x["k"]) / math.comb(12, 6)
        assert abs(x["count"] / 20_000 - chance) < 4 * math.sqrt(chance / 20_000) + 1e-4


@pytest.mark.parametrize("group_rows", [0, 100_000])
def test_repeats_against_every_window(docs, group_rows):
    rows = [(x["doc_id"], (x["text"] or "").encode()) for x in docs.collect()]
    seen = Counter(data[i:i + 200] for _, data in rows for i in range(len(data) - 199))
    expected = []
    for key, data in rows:
        marks = bytearray(len(data))
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                marks[i:i + 200] = b"\1" * 200
        expected.append((key, bytes(b for b, m in zip(data, marks) if not m)))
    found = [(x["doc_id"], bytes(x["kept"])) for x in repeats.remove_repeats(docs, group_rows).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_code_lengths(docs, empty):
    learn = F.col("doc_id") % 3 != 0
    found = {x["doc_id"]: x for x in code_length.score_texts(docs, learn).collect()}
    assert found[0]["n_tokens"] == 1 and found[0]["score"] < 0
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    counts = Counter(t for x in docs.filter(learn).collect() for t in tokens(x["text"]))
    total = sum(counts.values())
    for key in (3, 9, 11):
        own = tokens(TEXTS[key])
        assert found[key]["n_known"] == sum(t in counts for t in own)
        assert found[key]["base_score"] == pytest.approx(sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
    assert code_length.score_texts(empty, learn).count() == 0


def test_a_chunk_is_read_batch_by_batch():
    batches = [{"learn": [k % 2 == 0] * 20, "chunk": pa.array([5] * 20, pa.int32()), "text": [sentence(8000) for _ in range(20)]} for k in range(8)]
    held = []

    def read():
        for batch in batches:
            held.append(pa.total_allocated_bytes())
            yield pa.RecordBatch.from_pydict(batch)

    rows = lambda found: sorted(zip(*pa.Table.from_batches(found).to_pydict().values()))
    listed = rows(code_length._chunk_codes(read()))
    assert max(held) - held[0] < 2.5 * sum(map(len, batches[0]["text"]))  # eight batches if all are kept
    assert listed == rows(code_length._chunk_codes(pa.Table.from_batches(read()).combine_chunks().to_batches()))


def test_chances_add_up_to_one():
    codes = np.unique(RNG.integers(97, 100, (500, 6)).astype(np.uint64) @ (np.uint64(256) ** np.arange(6, dtype=np.uint64)))
    counts = RNG.integers(1, 5, len(codes))
    short = code_length._counted([(codes & np.uint64(0xFFFFFF), counts)])
    context = codes[0] >> np.uint64(8) << np.uint64(8)
    following = context + np.arange(256, dtype=np.uint64)
    both = code_length._counted([(codes, counts), (following, np.zeros(256, dtype=np.int64))])
    assert (10 ** code_length.log_probabilities(*both, short))[np.isin(both[0], following)].sum() == pytest.approx(1)


def test_nearest_codes_against_all_pairs(spark):
    codes = RNG.integers(-2**63, 2**63 - 1, 300)
    rows = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(None, 1), (999, None)], "id long, code long")
    found = hamming.nearest_codes(rows.filter("id % 20 = 0"), rows, 5).orderBy("query", "rank").collect()
    for query in range(0, 300, 20):
        distance = np.bitwise_count((codes ^ codes[query]).view(np.uint64)).astype(int)
        order = [int(i) for i in np.lexsort((np.arange(300), distance)) if i != query][:5]
        assert [x["neighbour"] for x in found if x["query"] == query] == order


@pytest.mark.parametrize("words, spread", [(1, 3), (1, 64), (3, 6)])
def test_nearest_wide_and_repeated_codes(words, spread):
    centres = RNG.integers(0, 2**63, (40, words)).astype(np.uint64)
    codes = centres[RNG.integers(0, 40, 3000)]
    for _ in range(spread):  # most codes are a few bits from a centre
        codes[np.arange(3000), RNG.integers(0, words, 3000)] ^= np.uint64(1) << RNG.integers(0, 64, 3000).astype(np.uint64)
    codes[:1000] = codes[0]
    ids = RNG.integers(0, 2500, 3000)
    ids[:100] = 7
    asked = np.concatenate((np.arange(5), RNG.integers(0, 3000, 30)))
    row, distance, found = hamming.nearest(codes[asked], ids[asked], *hamming.reachable(codes, ids, 5), 5)
    for i, at in enumerate(asked):
        away = np.bitwise_count(codes ^ codes[at]).sum(axis=1)
        expected = sorted((int(d), int(x)) for d, x in zip(away, ids) if x != ids[at])[:5]
        assert list(zip(distance[row == i].tolist(), found[row == i].tolist())) == expected


def test_sign_codes_have_all_numbers(spark):
    vectors = [[1.0] * 64 + [-1.0] * 64 + [1.0], [-1.0] * 64 + [1.0], [], None]
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<double>").withColumn("code", hamming.sign_code(F.col("vector")))
    assert [x["code"] for x in rows.orderBy("id").collect()] == [[-1, 0, 1], [0, 1], [0], None]
    found = hamming.nearest_codes(rows.union(rows), rows).orderBy("query", "rank").collect()
    assert [(x["query"], x["neighbour"], x["distance"]) for x in found] == [(0, 2, 65), (0, 1, 66), (1, 2, 1), (1, 0, 66), (2, 1, 1), (2, 0, 65)]
    assert hamming.nearest_codes(rows.limit(0), rows.limit(0)).count() == 0


def test_quality_learns_from_different_texts_at_any_size(spark, monkeypatch):
    good = [(i, sentence(40).capitalize() + ". " + sentence(30) + ".", None, None, 0, None) for i in range(60)]
    bad = [(100 + i, " ".join(w.upper() + "!!" for w in sentence(60).split()), None, None, 0, None) for i in range(30)]
    table = spark.createDataFrame(good + bad + good[:1] * 400 + bad[:1] * 400, SCHEMA)
    sizes = []
    fit = quality._fit_logistic
    monkeypatch.setattr(quality, "_fit_logistic", lambda inputs, labels: sizes.append(len(labels)) or fit(inputs, labels))
    for rows in (1000, 40, 1):
        quality.train(table, training_rows=rows)
    assert sizes == [90, 40, 1]


def test_quality_and_licences(spark, docs, empty):
    good = [(i, (sentence(40).capitalize() + ". ") * 1 + sentence(30) + ".", None, None, 0, None) for i in range(60)]
    bad = [(100 + i, " ".join(w.upper() + "!!" for w in sentence(60).split()), None, None, 0, None) for i in range(30)]
    table = spark.createDataFrame(good + bad + [(200, None, None, None, 0, None)], SCHEMA)
    kept = {x["doc_id"]: x["keep"] for x in quality.judge(table, quality.train(table)).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[100 + i] for i in range(30)) and not kept[200]
    assert quality.judge(docs, quality.train(empty)).count() == docs.count()
    notice = spark.createDataFrame([(1, BASE + "\nReleased under the MIT License.\n" + BASE, None, None, 0, None), (2, BASE, None, None, 0, None)], SCHEMA)
    assert [(x["doc_id"], x["license"]) for x in licenses.find_notices(notice).collect()] == [(1, "MIT")]
    assert licenses.find_notices(empty).count() == 0


def test_quoted_edited_and_reworded_licences(spark):
    texts = licenses.license_texts()
    part = lambda name, first, last: " ".join(texts[name].split()[first:last])
    edited = " ".join("changed" if k % 60 == 59 else word for k, word in enumerate(texts["MPL-2.0"].split()[300:700]))
    lesser = licenses.TEMPLATES["LGPL"].replace("This program", "This library")
    cases = [("Apache-2.0", part("Apache-2.0", 400, 500)), ("ISC", part("ISC", 30, 100)), ("MPL-2.0", edited), ("GPL-3.0", texts["GPL-3.0"]), ("LGPL", lesser),
             ("AGPL", licenses.TEMPLATES["AGPL"]), ("MIT", "Released under MIT License"), ("CC-BY-SA-4.0", "shared under CC BY-SA 4.0")]
    rows = [(i, f"{BASE}. {text}. {BASE}", None, None, 0, None) for i, (_, text) in enumerate(cases)]
    found = licenses.find_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((x["doc_id"], x["license"]) for x in found) == [(i, name) for i, (name, _) in enumerate(cases)]


def test_common_notices_by_name(spark):
    cases = {"SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "Licensed under the GPLv3": "GPL-3.0", "This project is MIT licensed": "MIT", "The MIT License (MIT)": "MIT",
             "licensed under the terms of the GNU GPL version 2": "GPL-2.0", "License: CC BY-SA 4.0": "CC-BY-SA-4.0", "License: MIT": "MIT", "Released under MIT.": "MIT",
             "distributed under the BSD 3-Clause License": "BSD", "SPDX-License-Identifier: GPL-2.0": "GPL-2.0", "This file is available under the Mozilla Public License 2.0": "MPL-2.0"}
    other = ["we moved under the old MIT License plate", "she studied under MIT professors", "er kommt mit der Bahn", "a license to fish", "the BSD and ISC offices are closed"]
    rows = spark.createDataFrame([(i, f"{BASE}. {text}. {BASE}") for i, text in enumerate([*cases, *other])], "doc_id long, text string")
    found = {}
    for x in licenses.find_notices(rows.union(rows.limit(0)).union(spark.createDataFrame([(99, None)], rows.schema))).collect():
        found.setdefault(x["doc_id"], set()).add(x["license"])
    assert found == {i: {name} for i, name in enumerate(cases.values())}
