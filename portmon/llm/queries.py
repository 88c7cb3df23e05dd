"""The corpus operators applied to the tables of one folder.

Each function takes a session and the folder holding ``<table>.parquet`` and
returns the operator's full result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portmon.llm import (code_length, collocations, conversations, decontamination, hamming, language, licenses, mixing,
                         near_duplicates, passages, personal_data, quality, repeats)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def _held_out(folds: int) -> Column:
    """The fixed fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model of the labelled documents outside the held-out fold."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    model = language.train(docs.filter(~_held_out(4)))
    return language.classify(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: its smallest member and its size."""
    return near_duplicates.near_duplicate_classes(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources at their target weights takes of every document, in words."""
    mixed = mixing.mix_sources(_documents(spark, folder))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whatever numbers, names and units it was given."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontamination.benchmark_matches(_documents(spark, folder), benchmark)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by standard form, a digest of these spans, and all spans as text."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).drop("text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("personal", lambda x: x["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined("personal").alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once in the corpus."""
    found = repeats.remove_repeats(_documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_code_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a byte-context model and under word counts, both learnt outside the held-out fold."""
    scored = code_length.score_texts(_documents(spark, folder), ~_held_out(7))
    return scored.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding, among all embeddings."""
    rows = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), hamming.sign_code(F.col("embedding")).alias("code"))
    return hamming.nearest_codes(rows.filter(F.col("id") % 20 == 0), rows)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a scorer that learnt from weak labels, and whether to keep it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return quality.judge(docs, quality.train(docs)).select("doc_id", "quality", "keep")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices that documents hold."""
    return licenses.find_notices(_documents(spark, folder))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations.collocations(_documents(spark, folder))


def documents_without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document has."""
    found = passages.remove_earlier_passages(_documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for every conversation of ``turns``."""
    reports, repaired = conversations.repair_conversations(turns)
    digests = conversations.conversation_digests(repaired).withColumnRenamed("conv_id", "of")
    return (reports.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256"))
