"""Join helpers that keep shuffles bounded."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_SPREAD = 1024


def with_row_position(df: DataFrame, name: str = "_row_position") -> DataFrame:
    """Add a per-row position that is stable across task re-runs.

    For a DataFrame read straight from Parquet files this is the row's index
    inside its file (a deterministic metadata column, so filters still reach
    the scan); otherwise Spark's generated id.
    """
    try:
        return df.select("*", F.col("_metadata.row_index").alias(name))
    except AnalysisException:
        return df.withColumn(name, F.monotonically_increasing_id())


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str,
                              spread: int = NULL_KEY_SPREAD, position: str | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key``, safe when many left keys are NULL.

    NULL keys never match, yet a plain shuffle join sends all of them to one
    partition. Here the join key is the pair (key is NULL, key or a salt):
    right rows carry (false, key); left rows with a NULL key carry (true, the
    row's position modulo ``spread``), so they spread over many partitions -
    exact copies included - and still match nothing. ``position`` names a
    column from ``with_row_position`` (a re-run task assigns the same salts);
    without it Spark's generated id is used. ``right`` must hold ``key`` once
    per value for the join not to multiply rows.
    """
    row = F.col(position) if position else F.monotonically_increasing_id()
    salt = F.pmod(row, F.lit(spread))
    keyed_left = (left
                  .withColumn("_null_key", F.col(key).isNull())
                  .withColumn("_join_key", F.coalesce(F.col(key), salt)))
    keyed_right = (right
                   .withColumn("_null_key", F.lit(False))
                   .withColumnRenamed(key, "_join_key"))
    joined = keyed_left.join(keyed_right, on=["_null_key", "_join_key"], how="left")
    return joined.drop("_null_key", "_join_key", *([position] if position else []))
