"""Dated snapshots of marts, stored as Parquet.

Layout: ``<root>/<mart>/epoch=<e>/snapshot_date=<yyyy-MM-dd>/part-*.parquet``.
Each snapshot is a table of its own, so a mart without rows keeps its columns.
Writing a mart for a date replaces only that snapshot, so re-running a day is
idempotent; one whose write did not finish is not visible. Clearing
the store starts a new epoch (one row appended to ``<root>/_epochs``): older
snapshots become invisible to readers without the job deleting anything.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_FOLDER = "snapshot_date="


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class SnapshotStore:
    """Get-or-compute store of dated mart results under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- epochs -----------------------------------------------------------------

    def _epochs_path(self) -> str:
        return f"{self.root}/_epochs"

    def current_epoch(self) -> int:
        if not _path_exists(self.spark, self._epochs_path()):
            return 0
        row = self.spark.read.parquet(self._epochs_path()).agg(F.max("epoch").alias("e")).first()
        return int(row["e"] or 0)

    def clear(self) -> int:
        """Hide every stored snapshot by starting a new epoch; returns the new epoch."""
        epoch = self.current_epoch() + 1
        (self.spark.createDataFrame([(epoch,)], "epoch int")
         .withColumn("cleared_at", F.current_timestamp())
         .write.mode("append").parquet(self._epochs_path()))
        return epoch

    # -- snapshots --------------------------------------------------------------

    def _epoch_path(self, mart: str) -> str:
        return f"{self.root}/{mart}/epoch={self.current_epoch()}"

    def write(self, mart: str, df: DataFrame, as_of: date | str) -> None:
        """Store ``df`` as the snapshot of ``mart`` dated ``as_of`` (replacing that date)."""
        df.write.mode("overwrite").parquet(f"{self._epoch_path(mart)}/{DATE_FOLDER}{as_of}")

    def latest_date(self, mart: str) -> date | None:
        """Date of the newest visible snapshot of ``mart``, or None."""
        path = self._epoch_path(mart)
        fs, folder = _file_system(self.spark, path)
        if not fs.exists(folder):
            return None
        names = [entry.getPath().getName() for entry in fs.listStatus(folder)]
        dates = [name.removeprefix(DATE_FOLDER) for name in names
                 if name.startswith(DATE_FOLDER) and _path_exists(self.spark, f"{path}/{name}/_SUCCESS")]
        return date.fromisoformat(max(dates)) if dates else None

    def read(self, mart: str, snapshot_date: date) -> DataFrame:
        """The stored snapshot of ``mart`` for ``snapshot_date`` (with ``snapshot_date``)."""
        return (self.spark.read.parquet(f"{self._epoch_path(mart)}/{DATE_FOLDER}{snapshot_date}")
                .withColumn("snapshot_date", F.lit(snapshot_date)))

    def get_or_compute(self, mart: str, compute: Callable[[], DataFrame], update: bool = False,
                       as_of: date | str | None = None) -> DataFrame:
        """Latest stored snapshot of ``mart``; computed and stored under ``as_of``
        when the store has none or when ``update`` is set."""
        latest = None if update else self.latest_date(mart)
        if latest is not None:
            return self.read(mart, latest)
        as_of = as_of or date.today()
        self.write(mart, compute(), as_of)
        return self.read(mart, date.fromisoformat(str(as_of)))
