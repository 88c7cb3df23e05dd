"""Previous-row rules as a range-partitioned ordered scan.

A rule that compares each row with the row before it in its loan's order
(balance unchanged despite inflows, days past due growing faster than the
calendar) would normally be a window partitioned by loan. A window task
holds a whole loan; rows without a loan id form one pooled loan that can
hold a large share of the panel. Here Spark range-partitions the panel by
the full sort order instead, so any single loan is spread over as many
tasks as its size needs. Each task walks its sorted rows in Arrow batches
and compares neighbours with vectorised numpy; the one pair per partition
border is then resolved by a window over one summary row per partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.operators.joins import with_row_position

# The per-partition scan runs in Python workers; ship this module's functions
# by value so the workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["_gid", "report_dt", "eks_src_id", "balance_at_report_dt", "delinq_days", "cash_flow", "cash_flow_disc"]

SUMMARY_SCHEMA = (
    "part int, hits_qt54 long, hits_qt55 long, hits_qt59 long, "
    "first_gid string, first_bal string, first_dd double, first_day double, first_cf double, first_cfd double, "
    "last_gid string, last_bal string, last_dd double, last_day double"
)


def _pair_hits(gid, bal, dd, day, cf, cfd, prev_gid, prev_bal, prev_dd, prev_day):
    """Per row: hits of the three rules against the given previous row (arrays)."""
    both_null = pd.isna(gid) & pd.isna(prev_gid)
    same_group = both_null | (~pd.isna(gid) & ~pd.isna(prev_gid) & (gid == prev_gid))
    same_balance = same_group & ~pd.isna(bal) & ~pd.isna(prev_bal) & (bal == prev_bal)
    with np.errstate(invalid="ignore"):
        qt54 = same_balance & (np.nan_to_num(cf, nan=0.0) > 0)
        qt55 = same_balance & (np.nan_to_num(cfd, nan=0.0) > 0)
        known = same_group & ~np.isnan(dd) & ~np.isnan(prev_dd) & ~np.isnan(day) & ~np.isnan(prev_day)
        grew = np.where(known, (dd - prev_dd) > (day - prev_day), False)
    return qt54, qt55, grew


def _scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext
    part = TaskContext.get().partitionId()
    totals = np.zeros(3, dtype=np.int64)
    first = None
    prev = None
    for batch in batches:
        if batch.empty:
            continue
        gid = batch["_gid"].to_numpy(dtype=object)
        bal = batch["_bal"].to_numpy(dtype=object)
        dd = batch["delinq_days"].to_numpy(dtype=float)
        day = batch["_day"].to_numpy(dtype=float)
        cf = batch["cash_flow"].to_numpy(dtype=float)
        cfd = batch["cash_flow_disc"].to_numpy(dtype=float)
        if first is None:
            first = (gid[0], bal[0], dd[0], day[0], cf[0], cfd[0])
        if prev is None:
            head_gid, head_bal = np.array([None], dtype=object), np.array([None], dtype=object)
            head_dd = head_day = np.array([np.nan])
            skip_first = True
        else:
            head_gid, head_bal = np.array([prev[0]], dtype=object), np.array([prev[1]], dtype=object)
            head_dd, head_day = np.array([prev[2]]), np.array([prev[3]])
            skip_first = False
        prev_gid = np.concatenate([head_gid, gid[:-1]])
        prev_bal = np.concatenate([head_bal, bal[:-1]])
        prev_dd = np.concatenate([head_dd, dd[:-1]])
        prev_day = np.concatenate([head_day, day[:-1]])
        hits = _pair_hits(gid, bal, dd, day, cf, cfd, prev_gid, prev_bal, prev_dd, prev_day)
        for k, h in enumerate(hits):
            if skip_first:
                h = h[1:]
            totals[k] += int(np.count_nonzero(h))
        prev = (gid[-1], bal[-1], dd[-1], day[-1])
    if first is None:
        return
    yield pd.DataFrame([{
        "part": part, "hits_qt54": totals[0], "hits_qt55": totals[1], "hits_qt59": totals[2],
        "first_gid": first[0], "first_bal": first[1], "first_dd": first[2], "first_day": first[3],
        "first_cf": first[4], "first_cfd": first[5],
        "last_gid": prev[0], "last_bal": prev[1], "last_dd": prev[2], "last_day": prev[3],
    }])


def previous_row_hits(panel: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row with the exact hit counts of qt54, qt55 and qt59.

    Rows are grouped by ``agr_cred_id`` (NULL ids form one group) and ordered
    by report date text, then ledger id, balance, days past due, cash flow and
    discounted cash flow, NULLs first.
    """
    spark = panel.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Exact copies share the whole sort key; their file position breaks the
    # tie so that even a large group of copies can be split across tasks
    # (copies are identical in every compared column, so their order is moot).
    rows = with_row_position(panel).select(
        F.col("agr_cred_id").cast("string").alias("_gid"),
        F.col("agr_cred_id").alias("_gid_order"),
        "report_dt", "eks_src_id", "balance_at_report_dt", "delinq_days", "cash_flow", "cash_flow_disc",
        F.col("balance_at_report_dt").cast("string").alias("_bal"),
        F.datediff(dt.iso_date("report_dt"), F.lit("1970-01-01").cast("date")).alias("_day"),
        "_row_position")
    order = ([F.col("_gid_order").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in ORDER[1:]]
             + [F.col("_row_position")])
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    summaries = ranged.select("_gid", "_bal", "delinq_days", "_day", "cash_flow", "cash_flow_disc") \
        .mapInPandas(_scan_partition, SUMMARY_SCHEMA)
    # Missing numbers travel as NaN through pandas; turn them back into NULLs.
    doubles = ["first_dd", "first_day", "first_cf", "first_cfd", "last_dd", "last_day"]
    summaries = summaries.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) if c in doubles else F.col(c)
                                   for c in summaries.columns])
    w = Window.orderBy("part")
    linked = summaries.select(
        "*", F.lag("part").over(w).alias("prev_part"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in ("last_gid", "last_bal", "last_dd", "last_day")])
    linked_ok = F.col("prev_part").isNotNull() & F.col("first_gid").eqNullSafe(F.col("prev_last_gid"))
    same_balance = linked_ok & (F.col("first_bal") == F.col("prev_last_bal"))
    grew = linked_ok & ((F.col("first_dd") - F.col("prev_last_dd")) > (F.col("first_day") - F.col("prev_last_day")))

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("long")
    return linked.agg(
        (F.sum("hits_qt54") + F.sum(flag(same_balance & (F.col("first_cf") > 0)))).alias("qt54"),
        (F.sum("hits_qt55") + F.sum(flag(same_balance & (F.col("first_cfd") > 0)))).alias("qt55"),
        (F.sum("hits_qt59") + F.sum(flag(grew))).alias("qt59"))
