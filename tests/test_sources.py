"""Readers: file order, the delimited dimension file, SQL-defined applications."""

from __future__ import annotations

import csv
import tempfile

import pytest
from pyspark.errors import AnalysisException

from portmon.plans.loan_base import resolve_product_categories
from portmon.sources.category_file import last_categories, read_category_file
from portmon.sources.tables import applications_from_sql


def test_category_file_keeps_texts_and_order(spark):
    """A delivery made up for the test, with everything a quoted field may hold."""
    records = [("Линия Торговая", "Оборотный"), ("Бизнес-Карта Про", " Карта"), ('с "кавычками"; и\r\nстрокой', "Прочее"),
               ("Бизнес-Карта Про", "Карта"), (" бизнес", ""), *((f"Продукт {i % 7}", str(i)) for i in range(5000))]
    for encoding in ("utf-8", "windows-1251"):
        path = f"{tempfile.mkdtemp(prefix='portmon-csv-')}/categories.csv"
        with open(path, "w", encoding=encoding, newline="") as file:
            csv.writer(file, delimiter=";").writerows([("a", "b"), *records])
        found = read_category_file(spark, path, encoding)
        assert [(r["Product"], r["Category"]) for r in found.orderBy("line_no").collect()] == records
        last = {r["Product"]: (r["category"], r["records"]) for r in last_categories(found).collect()}
        assert last == {product: (category, sum(x == product for x, _ in records)) for product, category in records}
    resolved = {r["Product"]: r for r in resolve_product_categories(found).collect()}
    assert resolved["Бизнес-Карта Про"]["conflicting"] and resolved["Линия Торговая"]["code"] == 3


def test_missing_category_file_fails(spark):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_category_file(spark, f"{tempfile.mkdtemp(prefix='portmon-csv-')}/none.csv").collect()


def test_applications_from_sql_keeps_distinct_rows(spark, sf001):
    spark.read.parquet(f"{sf001}/applications.parquet").createOrReplaceTempView("app_source")
    apps = applications_from_sql(spark, "SELECT * FROM app_source")
    assert apps.columns == ["TotalValue", "req_id", "req_date", "inn"]
    assert apps.count() == spark.table("app_source").distinct().count()
