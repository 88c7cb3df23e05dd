"""The product dimension as the business delivers it: one delimited text file."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _records(encoding: str, sep: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Line breaks inside quotes belong to the text, so the file is not cut into lines.
                records = csv.reader(io.StringIO(content.as_py().decode(encoding).removeprefix("﻿"), newline=""), delimiter=sep, strict=True)
                next(records, None)
                rows = [(*record[:2], None)[:2] for record in records if record]
                yield pa.RecordBatch.from_pydict({"Product": pa.array([x[0] for x in rows], pa.string()), "Category": pa.array([x[1] for x in rows], pa.string()),
                                                  "file": pa.array([path] * len(rows), pa.string()), "row": pa.array(range(len(rows)), pa.int64())})

    return work


def read_category_file(spark: SparkSession, path: str, encoding: str = "UTF-8", sep: str = ";") -> DataFrame:
    """Products and categories from a delimited file with a header, in the order of its records.

    The first two columns count, whatever the header calls them. Texts stay as they
    are, with outer spaces and, in quoted fields, separators, quotes and line
    breaks. ``encoding`` is any that Python knows, such as windows-1251.
    ``line_no`` is the record's place, so that a repeated product's last record
    can be told. A missing file or broken quoting is an error. Each file is read
    by one task: a product dimension does not grow with the portfolio.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return (files.mapInArrow(_records(encoding, sep), "Product string, Category string, file string, row long")
            .select("Product", "Category", F.struct("file", "row").alias("line_no")))


def last_categories(records: DataFrame) -> DataFrame:
    """One row per product text: the category of its last record, and how many records it has."""
    return records.groupBy("Product").agg(F.max_by("Category", "line_no").alias("category"), F.count("*").alias("records"))
