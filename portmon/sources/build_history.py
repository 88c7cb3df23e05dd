"""All builds of the panel in one table, readable as it stood on any date.

A row that did not change from one build to the next is stored once, with the date
of the first build that holds it and, once a build lacks it, that build's date.
Versions that still hold form one partition, those that a build ended another
each. Adding a build rewrites the first and adds one; what ended before is not
read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from portmon.sources import schemas
from portmon.sources.panel_store import ensure_table, replace_partitions

#: The build's own name does not make a row a new version.
COLUMNS = [x for x in schemas.PORTFOLIO.names if x != "TABLE_SIGNATURE"]
HISTORY = StructType([*(schemas.PORTFOLIO[x] for x in COLUMNS), *(StructField(x, DateType()) for x in ("valid_from", "valid_to"))])
#: Equal rows are equal in these, so they meet by them; fractions have two zeros.
MEET_BY = [x for x in COLUMNS if schemas.PORTFOLIO[x].dataType != DoubleType()]
STILL_VALID = "open"


def add_build(build: DataFrame, table: str, delivered: date) -> None:
    """Add a build that replaces the one before; one that the history has, or older ones, change nothing."""
    spark = build.sparkSession
    ensure_table(spark, table, HISTORY, "ended")
    history = spark.table(table)
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest and delivered < latest:
        return
    held = history.where(F.col("ended") == STILL_VALID).select(*COLUMNS, "valid_from", F.lit(False).alias("found"))
    new = build.select(*COLUMNS, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("found"))
    # Rows are moved once, before they are grouped: few repeat within a build, so grouping them earlier only fills memory and disk.
    versions = (held.unionByName(new).repartition(*MEET_BY).groupBy(*COLUMNS).agg(F.max("valid_from").alias("valid_from"), F.max("found").alias("found"))
                .withColumn("valid_from", F.coalesce("valid_from", F.lit(delivered)))
                .withColumn("valid_to", F.when(~F.col("found"), F.lit(delivered))))
    # Ended versions come first by name: if the job breaks off, adding the build again completes it.
    replace_partitions(versions.select(*HISTORY.names, F.coalesce(F.col("valid_to").cast("string"), F.lit(STILL_VALID)).alias("ended")),
                       table, "ended", [STILL_VALID])


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version with the dates between which it held."""
    return spark.table(table).select(*HISTORY.names)


def as_of(spark: SparkSession, table: str, day: date) -> DataFrame:
    """The different rows of the latest build delivered up to ``day``."""
    return read_history(spark, table).where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*COLUMNS)
