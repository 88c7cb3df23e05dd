"""Aggregation operators shared by the marts.

All are plain ``groupBy().agg()`` plans: Catalyst splits them into a
partial (map-side) and a final aggregate, so a hot key is pre-combined in
every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true; NULL conditions do not count."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def drop_last_groups(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Drop the ``n`` rows with the greatest ``order_col`` (NULL sorts first).

    Meant for small, already aggregated marts (one row per date): the window
    has no partition key, so Spark brings the rows into one task, which is
    bounded by the number of distinct dates, not by the panel size.
    """
    w = Window.orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rank_from_end", F.row_number().over(w)) \
        .where(F.col("_rank_from_end") > n).drop("_rank_from_end")


def share_of_total(value: Column, partition_cols: Sequence[str]) -> Column:
    """``value`` divided by the sum of non-NULL values of its partition.

    NULL when the value is NULL or the total is 0.
    """
    total = F.sum(value).over(Window.partitionBy(*partition_cols))
    return F.when(value.isNotNull() & (total != 0), value / total)
