"""Structured Streaming versions of the panel marts and loaders.

Panel rows (or applications) arrive as Parquet files in a folder and are read
with ``readStream`` (see ``read_landing``). Progress and aggregation state
live in a checkpoint folder, so a stopped job restarts where it left off
without losing or double-counting rows:

* running marts keep exact counts and decimal sums per report date in the
  state store (``complete`` output); each micro-batch writes the whole small
  result table to ``<sink>/batch=<id>`` - a re-run of a batch rewrites its
  own folder, and readers take the newest batch;
* ingestion appends rows through the file sink, whose commit log makes the
  output exactly-once;
* the application route adds up new applications per (client, month) in each
  micro-batch and stores these sums only.

Shares, colours and flags are computed when the result is read, from the
exact counts stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.functions import measures as m
from portmon.functions.traffic import color_of
from portmon.operators.aggregates import count_where
from portmon.operators.intervals import add_up_months, events_by_month
from portmon.plans.loan_base import loan_routes
from portmon.quality import rules as R
from portmon.sources import schemas
from portmon.sources.panel_store import INVALID_PARTITION, LOADED, classify_report_dates

#: Most files that one micro-batch writes into a report month.
FILES_PER_MONTH = 8


def read_landing(spark: SparkSession, landing_dir: str, table: str = "portfolio",
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir`` with the table's declared schema."""
    stream = spark.readStream.schema(schemas.TABLES[table])
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing_dir)


def _run(query_df: DataFrame, sink_dir: str, checkpoint_dir: str, output_mode: str = "complete",
         on_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Process all that has arrived, writing each batch's table under ``sink_dir/batch=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch).write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    (query_df.writeStream.outputMode(output_mode)
     .foreachBatch(write_batch)
     .option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())


def latest_result(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The result table written by the newest micro-batch."""
    written = spark.read.parquet(sink_dir)
    newest = written.agg(F.max("batch").alias("_b")).first()["_b"]
    return written.where(F.col("batch") == newest).drop("batch")


# -- running marts -----------------------------------------------------------------

def npl_counts(panel_stream: DataFrame) -> DataFrame:
    """Exact per-date counts behind the past-due shares."""
    return panel_stream.groupBy("report_dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(m.dpd_flag(90)).alias("dpd91_rows"),
        F.sum(m.dpd_flag(0)).alias("dpd1_rows"))


def npl_from_counts(counts: DataFrame) -> DataFrame:
    return (counts.select("report_dt", (F.col("dpd91_rows") / F.col("rows")).alias("npl91"),
                          (F.col("dpd1_rows") / F.col("rows")).alias("npl1"))
            .orderBy("report_dt"))


def balance_sums(panel_stream: DataFrame) -> DataFrame:
    """Exact decimal sums per date behind the balance mart."""
    return panel_stream.groupBy("report_dt").agg(
        F.sum("debt_due_rub").alias("total_due_debt"),
        F.sum("debt_ovr_rub").alias("total_ovr_debt"),
        F.sum("intrst_due_bal_rub").alias("total_due_int"),
        F.sum("intrst_ovr_bal_rub").alias("total_ovr_int"),
        F.sum(m.four_term_balance()).alias("total_balance"),
        F.sum("off_balance_at_report_dt").alias("total_offbalance"))


def balances_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select("report_dt", *[F.col(c).cast("double").alias(c) for c in sums.columns
                                      if c != "report_dt"]).orderBy("report_dt")


def row_rule_counts(panel_stream: DataFrame, rules=R.PORTFOLIO_RULES) -> DataFrame:
    """One running row with the hit count of every row rule."""
    row_rules = [r for r in rules if r.kind == R.ROW]
    return panel_stream.agg(*[count_where(r.predicate()).alias(r.rule_id) for r in row_rules])


def rule_results_from_counts(counts: DataFrame, rules=R.PORTFOLIO_RULES) -> DataFrame:
    """(rule_id, value, color) from the running counts, in catalogue order."""
    row_rules = [r for r in rules if r.kind == R.ROW]
    long = counts.select(*[F.col(r.rule_id).cast("double").alias(r.rule_id) for r in row_rules]) \
        .unpivot([], [r.rule_id for r in row_rules], "rule_id", "value")
    spark = counts.sparkSession
    meta = spark.createDataFrame([(r.rule_id, r.severity, i) for i, r in enumerate(row_rules)],
                                 "rule_id string, severity string, position int")
    color = F.lit(None).cast("string")
    for severity in ("red", "yellow", "threshold"):
        color = F.when(F.col("severity") == severity, color_of(severity, F.col("value"))).otherwise(color)
    return (long.join(F.broadcast(meta), on="rule_id")
            .select("rule_id", "value", color.alias("color"), "position")
            .orderBy("position").drop("position"))


def run_npl(panel_stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything landed so far into the running past-due shares."""
    _run(npl_counts(panel_stream), sink_dir, checkpoint_dir)
    return npl_from_counts(latest_result(panel_stream.sparkSession, sink_dir))


def run_balances(panel_stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything landed so far into the running balance totals."""
    _run(balance_sums(panel_stream), sink_dir, checkpoint_dir)
    return balances_from_sums(latest_result(panel_stream.sparkSession, sink_dir))


def run_row_rules(panel_stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything landed so far into the running row-rule counts and colours."""
    _run(row_rule_counts(panel_stream), sink_dir, checkpoint_dir)
    return rule_results_from_counts(latest_result(panel_stream.sparkSession, sink_dir))


# -- ingestion ----------------------------------------------------------------------

def run_ingest(panel_stream: DataFrame, table_path: str, quarantine_path: str, checkpoint_dir: str) -> DataFrame:
    """Append landed panel rows with a valid report date to the panel table
    (partitioned by report date) and the others to the quarantine, exactly once.

    Two file-sink queries read the stream, each with its own checkpoint; the
    sinks' commit logs make restarts neither lose nor repeat rows. Rows are
    dealt by month first, so that a batch writes few files into each. Returns
    (outcome, rows) over everything stored so far.
    """
    spark = panel_stream.sparkSession
    classified = classify_report_dates(panel_stream)
    part = F.when(dt.is_iso_date("report_dt"), F.col("report_dt")).otherwise(F.lit(INVALID_PARTITION))
    piece = F.pmod(F.xxhash64("agr_cred_id", "balance_at_report_dt"), F.lit(FILES_PER_MONTH))
    valid = (classified.where(F.col("outcome") == LOADED).drop("outcome")
             .withColumn("report_part", part).repartition("report_part", piece)
             .writeStream.format("parquet").partitionBy("report_part")
             .option("checkpointLocation", f"{checkpoint_dir}/panel")
             .trigger(availableNow=True).start(table_path))
    invalid = (classified.where(F.col("outcome") != LOADED).withColumnRenamed("outcome", "reason")
               .writeStream.format("parquet")
               .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
               .trigger(availableNow=True).start(quarantine_path))
    valid.awaitTermination()
    invalid.awaitTermination()
    loaded = spark.read.parquet(table_path).select(F.lit(LOADED).alias("outcome"))
    rejected = spark.read.parquet(quarantine_path).select(F.col("reason").alias("outcome"))
    return (loaded.unionByName(rejected).groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("outcome"))


# -- application route ---------------------------------------------------------------

def run_application_route(applications_stream: DataFrame, portfolio: DataFrame, sink_dir: str,
                          checkpoint_dir: str) -> DataFrame:
    """Each eligible loan's application route, from all applications landed so far.

    Applications are de-duplicated on ``req_id`` (equal ids are copies), which
    is all the state kept. A micro-batch stores how many new ones each
    (client, month) has; late and out-of-order applications simply add to
    their month. The per-loan flags come from the sums of all batches and the
    panel (same rules as ``plans.loan_base.route_flags``).
    """
    _run(applications_stream.dropDuplicates(["req_id"]), sink_dir, checkpoint_dir, "append",
         lambda batch: events_by_month(batch, "inn", "req_date", "req_id"))
    stored = applications_stream.sparkSession.read.parquet(sink_dir).drop("batch")
    return loan_routes(portfolio, add_up_months(stored, "inn"))
