"""How published figures were restated from one stored snapshot to another."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.sources.snapshots import SnapshotStore

REVISED_MARTS = ("mart_balances", "mart_npl", "mart_dr", "mart_risk_metrics")


def revision_history(store: SnapshotStore, earlier: date, later: date, marts: Sequence[str] = REVISED_MARTS) -> DataFrame:
    """Each figure of marts by report date, as stored in two snapshots.

    A series is a mart's column. ``earlier`` and ``later`` are NULL where the
    snapshot has no such date or no value. Both snapshots are read, not computed.
    """
    def figures(mart: str, day: date, column: str) -> DataFrame:
        stored = store.read(mart, day).drop("snapshot_date")
        names = [x for x in stored.columns if x != "report_dt"]
        return (stored.select(F.col("report_dt").cast("string").alias("report_dt"), *[F.col(x).cast("double").alias(x) for x in names])
                .unpivot("report_dt", names, "series", "value")
                .select(F.lit(mart).alias("mart"), "series", "report_dt", F.lit(column).alias("column"), "value"))

    both = reduce(DataFrame.unionByName, [figures(mart, *side) for mart in marts for side in ((earlier, "earlier"), (later, "later"))])
    return both.groupBy("mart", "series", "report_dt").agg(
        *[F.max(F.when(F.col("column") == x, F.col("value"))).alias(x) for x in ("earlier", "later")])
