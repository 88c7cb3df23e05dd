"""Cleaning pipeline from raw documents to training shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``. The first stage adds the
column ``ROW_KEY`` to those of the documents, as ids may be missing or repeated;
the next ones return the columns of ``docs``, and the last returns its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmon.llm import decontamination, language, mixing, near_duplicates, personal_data
from portmon.session import materialise

#: Tells the rows apart: unique, and fixed once the first stage's result is written.
ROW_KEY = "__pipeline_row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter; a missing language is filled in with the predicted one.

    Without labelled documents no language is known, and the missing ones become ``und``.
    """
    model = language.train(docs)
    # Letters newer than the JVM's tables are still known to the classifier.
    lettered = F.col("text").rlike(r"\p{L}") | (F.col("lang_pred") != language.UNDETERMINED)
    # The documents' own columns stay apart from those of the classifier, which may have the same names; texts are not held twice.
    own = F.struct(*[c for c in docs.columns if c != "text"])
    found = language.classify(docs.select(own.alias("row"), "text"), model).filter(lettered)
    new = {"text": F.col("text"), "lang": F.coalesce(F.col("row")["lang"], "lang_pred")}
    return found.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns], F.monotonically_increasing_id().alias(ROW_KEY))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, the first by ``row_key``, of every near-duplicate class."""
    classes = near_duplicates.near_duplicate_classes(docs, doc_id=ROW_KEY)
    others = classes.filter(F.col("class_id") != F.col("doc_id")).select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(others, ROW_KEY, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows whose text holds a benchmark item."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    rows = docs.select(F.col(ROW_KEY).alias("doc_id"), "text")
    leaks = decontamination.benchmark_matches(rows, benchmark).select(F.col("doc_id").alias(ROW_KEY)).distinct()
    return docs.join(leaks, ROW_KEY, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    both = docs.select(F.struct("*").alias("row"), personal_data.redacted(F.col("text"), personal_data.train(docs)).alias("clean"))
    n_chars = F.when(F.col("clean") != F.col("row")["text"], F.length("clean").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row")["n_chars"])
    new = {"text": F.col("clean"), "n_chars": n_chars}
    return both.select([new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training shards in which every source has its target share."""
    return mixing.mixed_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_to_target_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
