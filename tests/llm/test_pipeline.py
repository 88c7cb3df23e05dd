"""The cleaning pipeline on small tables. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from portmon.session import materialise

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
TEXTS = ["the river runs past the old mill and on to the sea", "eine kleine Stadt am Fluss mit einer alten Mühle", "three boats lie on the shore and wait for the tide"]


def test_unlabelled_documents_stay(spark, tmp_path):
    rows = [(i, text, None, "a", len(text)) for i, text in enumerate([*TEXTS, "12 + 34 = 46"])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "which of these seven words is the longest one")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {x["doc_id"] for x in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2}


def test_texts_labelled_as_undetermined_stay(spark):
    docs = spark.createDataFrame([(i, text, "und", "a", len(text)) for i, text in enumerate(TEXTS)], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(TEXTS)


def test_stages_decide_by_row(spark, tmp_path):
    item = "which of these seven words is the longest one in the whole list"
    # Copies with the same id and without one, an id used for two texts, and leaks without an id or with another text's.
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[0]), (1, TEXTS[1]), (None, item), (2, item + " of words"), (2, TEXTS[2])]
    spark.createDataFrame([(i, text, "en", "a", len(text)) for i, text in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_each_class, corpus_pipeline.drop_benchmark_leaks):
        docs = materialise(stage(spark, docs, str(tmp_path)), "stages")
    assert sorted(x["text"] for x in docs.collect()) == sorted(TEXTS)


def test_columns_named_like_the_operators_stay(spark, tmp_path):
    names = ["score", "lang_pred", "row_key", "class_id", "source_size"]
    rows = [(i, text, "en", "a", len(text), *[f"own {name}" for name in names]) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA + "".join(f", {x} string" for x in names)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, str(tmp_path)), "stages")
    assert docs.select(names).distinct().collect() == [tuple(f"own {name}" for name in names)] and docs.count() == len(TEXTS)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
