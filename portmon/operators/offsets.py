"""Month-offset lookups: "the same loan k months later" as an equi-join.

A self-join on ``month(b) = month(a) + k`` written per offset k costs one
shuffle join per k and multiplies rows when keys repeat. Instead every later
row is pre-aggregated once per (loan, month it answers for): a row at month m
in bucket k answers the question asked at month m - k. One aggregate and one
equi-join on (loan, month) then serve all offsets, and a hot loan is reduced
to one row per month before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forward_sums(rows: DataFrame, key: str, month: str, value: Column,
                 buckets: Sequence[tuple[str, int, Column]]) -> DataFrame:
    """Per (key, month m): for each named bucket, the sum of ``value`` over the
    key's rows at month m + offset that fall in the bucket (NULL if none).

    ``buckets`` holds (output name, month offset, row condition); one scan of
    ``rows`` tags every row with the buckets it falls in.
    """
    tags = F.array(*[F.when(condition, F.struct(F.lit(name).alias("name"), F.lit(offset).alias("offset")))
                     for name, offset, condition in buckets])
    tagged = (rows
              .select(F.col(key), F.col(month), value.alias("_value"), F.explode(tags).alias("_tag"))
              .where(F.col("_tag").isNotNull())
              .select(F.col(key), (F.col(month) - F.col("_tag.offset")).alias(month),
                      F.col("_tag.name").alias("_bucket"), "_value"))
    return (tagged
            .groupBy(key, month)
            .agg(*[F.sum(F.when(F.col("_bucket") == name, F.col("_value"))).alias(name)
                   for name, _, _ in buckets]))
