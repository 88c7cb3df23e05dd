"""Panel tables kept by report month in Spark's catalog.

A delivery is validated on its report date: a real calendar date written
``yyyy-MM-dd``. Valid rows go unchanged into the panel table; the rest go to a
quarantine table with the reason.

The catalog knows the folder of every month. A load writes its months to a new
folder and then points the catalog to them, so readers see a month either before
or after a load, also when a load breaks off, and other months stay as they are.
Folders of replaced months remain until someone clears them. ``report_dt``
itself stays a data column so that texts a folder name cannot carry (NULL, empty,
odd spellings kept by older builds) survive unchanged. Rows whose report date is
not a valid date share the month ``_invalid``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from portmon.functions import dates as dt
from portmon.session import new_run_dir
from portmon.sources import schemas

LOADED = "loaded"
MISSING = "report_dt_missing"
INVALID = "report_dt_invalid"

INVALID_PARTITION = "_invalid"

#: Rows that one task compares by key: whole rows take much memory.
KEYED_ROWS = 100_000


def classify_report_dates(panel: DataFrame) -> DataFrame:
    """Add ``outcome``: 'loaded', 'report_dt_missing' (NULL) or 'report_dt_invalid'."""
    outcome = (F.when(F.col("report_dt").isNull(), F.lit(MISSING))
               .when(dt.is_iso_date("report_dt"), F.lit(LOADED))
               .otherwise(F.lit(INVALID)))
    return panel.withColumn("outcome", outcome)


def ensure_table(spark: SparkSession, table: str, columns: StructType, partition: str) -> None:
    """Create a catalog table partitioned by the text column ``partition`` unless it exists."""
    if not spark.catalog.tableExists(table):
        declared = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in columns)
        spark.sql(f"CREATE TABLE {table} ({declared}, {partition} string) USING parquet "
                  f"PARTITIONED BY ({partition}) LOCATION '{new_run_dir(spark, f'tables/{table}')}'")


def replace_partitions(rows: DataFrame, table: str, partition: str, emptied: Sequence[str] | None = ()) -> None:
    """Write ``rows`` to a new folder and point the catalog to its partitions, in their order.

    Partitions in ``emptied`` (None: all) go if ``rows`` has none of their rows.
    """
    spark = rows.sparkSession
    load = new_run_dir(spark, f"tables/{table}")
    rows.write.partitionBy(partition).parquet(load)
    stored = [r[0] for r in spark.read.schema(f"{partition} string").parquet(load).distinct().collect()]
    point_to_partitions(spark, load, stored, table, partition, emptied)


def point_to_partitions(spark: SparkSession, load: str, stored: Sequence[str], table: str, partition: str, emptied: Sequence[str] | None) -> None:
    """Point the catalog to the partitions ``stored`` in the folder ``load``; others in ``emptied`` (None: all) go."""
    known = {r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for name in sorted(stored):
        change = "PARTITION ({0} = '{1}') SET LOCATION" if name in known else "ADD PARTITION ({0} = '{1}') LOCATION"
        spark.sql(f"ALTER TABLE {table} {change.format(partition, name)} '{load}/{partition}={name}'")
    for name in sorted((known if emptied is None else known & set(emptied)) - set(stored)):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION ({partition} = '{name}')")


def write_panel(rows: DataFrame, table: str, months: Sequence[str] | None = ()) -> None:
    """Store panel rows in a catalog table, replacing the months they hold and nothing else.

    ``months`` (None: all) are replaced even if ``rows`` has none of theirs.
    Creates the table if it is new. Files follow the size of a month.
    """
    ensure_table(rows.sparkSession, table, schemas.PORTFOLIO, "report_part")
    part = F.when(dt.is_iso_date("report_dt"), F.col("report_dt")).otherwise(F.lit(INVALID_PARTITION))
    replace_partitions(rows.select(*schemas.PORTFOLIO.names).withColumn("report_part", part).hint("rebalance", "report_part"), table, "report_part", months)


def read_panel(spark: SparkSession, table: str) -> DataFrame:
    """Rows of a panel table, columns in declared order."""
    return spark.table(table).select(*schemas.PORTFOLIO.names)


def load_panel(delivery: DataFrame, table: str, quarantine_path: str) -> DataFrame:
    """Validate a delivery, write valid rows by month and quarantine the rest.

    Returns (outcome, rows) for the outcomes that occur; the counts add up
    to the delivery's row count.
    """
    classified = classify_report_dates(delivery.select(*schemas.PORTFOLIO.names))
    write_panel(classified.where(F.col("outcome") == LOADED).drop("outcome"), table)
    quarantine(classified.where(F.col("outcome") != LOADED).withColumnRenamed("outcome", "reason"), quarantine_path)
    return (classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("outcome"))


def quarantine(rejected: DataFrame, path: str) -> None:
    """Set rows aside with their ``reason``.

    Each delivery keeps its own partition, named by what it rejects: setting the
    same rows aside again replaces them, and other deliveries' rows stay.
    """
    name = rejected.agg(F.md5(F.sum(F.xxhash64(*rejected.columns).cast("decimal(38,0)")).cast("string"))).first()[0]
    (rejected.withColumn("quarantined_at", F.current_timestamp())
     .withColumn("delivery", F.lit(f"d{name}"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery").parquet(path))


def upsert_month(spark: SparkSession, table: str, delivery: DataFrame, month: str) -> DataFrame:
    """Replace report month ``month`` of the stored panel with the delivery's rows.

    Other months stay as they are, and a delivery without rows of the month
    leaves it empty. Applying the same delivery again gives the same table.
    Returns per report date of the resulting table: rows and the sum of
    ``balance_at_report_dt``.
    """
    rows = delivery.select(*schemas.PORTFOLIO.names).where(F.col("report_dt") == month)
    write_panel(rows, table, [month])
    return month_totals(read_panel(spark, table))


def month_totals(panel: DataFrame) -> DataFrame:
    """Row count and balance sum per report date (NULL its own group)."""
    return (panel.groupBy("report_dt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("balance_at_report_dt").cast("double").alias("balance_sum"))
            .orderBy("report_dt"))


def _rows_by_key(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that cannot have a key, with the ``reason``, and rows with one; ``differ`` tells those that share theirs with a different row.

    Rows with a key are moved once, ordered by report date and loan. Repeats go, but for rows that differ.
    """
    key, columns = ["report_dt", "agr_cred_id"], schemas.PORTFOLIO.names
    rows = classify_report_dates(panel.select(*columns))
    reason = F.when(F.col("outcome") != LOADED, F.col("outcome")).when(F.col("agr_cred_id").isNull(), "agr_cred_id_missing")
    whole, same_key = F.struct(*columns), Window.partitionBy(*key)
    keyed = (rows.where(reason.isNull()).select(*columns).repartitionByRange(panel.count() // KEYED_ROWS + 1, *key)
             .withColumns({"differ": F.min(whole).over(same_key) != F.max(whole).over(same_key), "_nth": F.row_number().over(same_key.orderBy(*key))})
             .where("differ or _nth = 1").drop("_nth"))
    return rows.select(*columns, reason.alias("reason")).where("reason is not null"), keyed


def trusted_rows(panel: DataFrame) -> DataFrame:
    """Panel rows whose loan id and valid report date no different row shares, each once."""
    return _rows_by_key(panel)[1].where("not differ").drop("differ")


def publish_clean_panel(panel: DataFrame, table: str, quarantine_path: str) -> DataFrame:
    """Publish one trusted row per loan and report date, and set aside what cannot be used.

    Exact repeats count as one row. Unusable, with their reason in the quarantine,
    are rows without a loan id or a valid report date, and rows that differ
    although they share both: nothing says which of them is right. The table is
    replaced as a whole; publishing its own rows again changes nothing.
    """
    spark, columns = panel.sparkSession, schemas.PORTFOLIO.names
    unusable, keyed = _rows_by_key(panel)
    ensure_table(spark, table, schemas.PORTFOLIO, "report_part")
    # One pass writes both kinds of rows; the table gets the folders of the trusted ones.
    load = new_run_dir(spark, f"tables/{table}")
    keyed.withColumn("report_part", F.col("report_dt")).write.partitionBy("differ", "report_part").parquet(load)
    stored = spark.read.schema(StructType([*schemas.PORTFOLIO, StructField("differ", BooleanType()), StructField("report_part", StringType())])).parquet(load)
    months = [r[0] for r in stored.where("not differ").select("report_part").distinct().collect()]
    point_to_partitions(spark, f"{load}/differ=false", months, table, "report_part", None)
    unclear = stored.where("differ").select(*columns, F.lit("rows_differ").alias("reason"))
    quarantine(unusable.unionByName(unclear).distinct(), quarantine_path)
    return read_panel(spark, table)
