"""Exact "how many values lie below" per group, without one task per group.

Rank statistics (AUC, PowerStat) need, for every distinct value of a group,
the total weight of smaller values in the same group: a prefix sum. A window
ordered by value and partitioned by group alone would put a whole group
(e.g. one report date of the panel) in a single task. Here each group's
value range is first cut into buckets at approximate quantiles; prefix sums
run inside (group, bucket) partitions and across the few bucket totals of a
group. Bucket bounds only decide placement - equal values always share a
bucket - so the result is exact whatever the quantile error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weight_below(values: DataFrame, group: Sequence[str], value: str, weights: Sequence[str],
                 buckets: int = 64) -> DataFrame:
    """Add ``<w>_below`` = sum of ``w`` over rows of the same group with a smaller value.

    ``values`` should hold one row per (group, value) with the weights
    already summed (pre-aggregate before calling).
    """
    group = list(group)
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy(*group).agg(F.percentile_approx(value, fractions, 1000).alias("_bounds"))
    placed = (_join_null_safe(values, bounds, group)
              .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
              .drop("_bounds"))
    totals = placed.groupBy(*group, "_bucket").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    across = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket",
                            *[F.coalesce(F.sum(f"_bt_{w}").over(across), F.lit(0)).alias(f"_off_{w}")
                              for w in weights])
    within = Window.partitionBy(*group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select("*", *[F.coalesce(F.sum(w).over(within), F.lit(0)).alias(f"_in_{w}") for w in weights])
    return (_join_null_safe(local, offsets, [*group, "_bucket"])
            .select(*values.columns,
                    *[(F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"{w}_below") for w in weights]))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])
