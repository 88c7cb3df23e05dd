"""Reading the input tables.

Each table is one Parquet dataset (a file or a folder) read with its
declared schema, so Catalyst can prune columns and push filters into the
scan. Nothing is cached or collected here: callers get lazy DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmon.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one input table at ``path`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_in_file_order(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table and attach ``line_no``, its position in file order.

    Some inputs are defined by "the last line wins". Spark has no row order,
    so the order is taken from the files themselves: (file path, row index
    inside the file), exposed by the Parquet reader's hidden ``_metadata``
    column. The struct sorts like the files read one after another.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(path)
    return df.select(
        *df.columns,
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias("line_no"),
    )


@dataclass(frozen=True)
class PanelInputs:
    """The six monitoring inputs as lazy DataFrames."""

    portfolio: DataFrame
    portfolio_prev: DataFrame
    issues: DataFrame
    restruct: DataFrame
    applications: DataFrame
    product_category: DataFrame  # with line_no (file order)


def load_inputs(spark: SparkSession, folder: str) -> PanelInputs:
    """Open the six tables stored as ``<folder>/<name>.parquet``."""
    return PanelInputs(
        portfolio=read_table(spark, table_path(folder, "portfolio"), "portfolio"),
        portfolio_prev=read_table(spark, table_path(folder, "portfolio_prev"), "portfolio_prev"),
        issues=read_table(spark, table_path(folder, "issues"), "issues"),
        restruct=read_table(spark, table_path(folder, "restruct"), "restruct"),
        applications=read_table(spark, table_path(folder, "applications"), "applications"),
        product_category=read_in_file_order(
            spark, table_path(folder, "product_category"), "product_category"),
    )


def applications_from_sql(spark: SparkSession, sql_text: str, **tables: DataFrame) -> DataFrame:
    """Client applications produced by a SQL query over the metastore, or over ``tables`` named in braces.

    Keeps the four columns the route flag needs, each distinct row once.
    """
    return spark.sql(sql_text, **tables).select("TotalValue", "req_id", "req_date", "inn").distinct()
