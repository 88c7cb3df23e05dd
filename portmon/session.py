"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the monitoring jobs rely on. AQE re-plans joins from runtime sizes
# (broadcast when a side turns out small, split skewed partitions, coalesce
# tiny ones); UTC keeps date arithmetic independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "portmon",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to roughly input bytes / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (snapshots, loaded panels,
    streaming checkpoints) put them below this folder so every executor
    sees them. It has to be set by whoever runs the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/portmon/{purpose}/{uuid.uuid4().hex}"


_job_tables: ContextVar[list[str] | None] = ContextVar("job_tables", default=None)


@contextmanager
def job_tables(spark: SparkSession) -> Iterator[None]:
    """For jobs that store their results before they return: intermediate tables written inside go when the job ends."""
    made: list[str] = []
    token = _job_tables.set(made)
    try:
        yield
    finally:
        _job_tables.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialise(df, purpose: str):
    """Write ``df`` as a Parquet table in a fresh folder below the shared folder
    and return it read back: later plans start from the table (lineage cut,
    survives executor loss) and read only the columns they use. Inside
    ``job_tables`` the table lives as long as the job."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    if (made := _job_tables.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
