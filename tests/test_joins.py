"""Join helpers: results equal a plain left join, NULL keys included."""

from __future__ import annotations

from pyspark.sql import functions as F

from portmon.operators.joins import left_join_spreading_nulls


def test_left_join_spreading_nulls_equals_plain_left_join(spark):
    left = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "d"), (3, "e"), (-7, "f")], "k bigint, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y"), (-7, "z"), (9, "w")], "k bigint, w string")
    got = sorted(left_join_spreading_nulls(left, right, "k").collect(), key=str)
    want = sorted(left.join(right, on="k", how="left").select("k", "v", "w").collect(), key=str)
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_null_key_copies_keep_every_row(spark):
    left = spark.range(2000).select(F.lit(None).cast("bigint").alias("k"), F.lit("same").alias("v"))
    right = spark.createDataFrame([(1, "x")], "k bigint, w string")
    joined = left_join_spreading_nulls(left, right, "k", spread=64)
    assert joined.count() == 2000
    assert joined.where(F.col("w").isNotNull()).count() == 0
