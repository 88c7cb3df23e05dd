"""Drift of the rated population against a base month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.functions import dates as dt

BASE_MONTH = date(2021, 12, 31)
#: Stands for a share of 0, whose logarithm is infinite.
SMALLEST_SHARE = 0.0001


def rating_stability(portfolio: DataFrame, base: date = BASE_MONTH) -> DataFrame:
    """Population stability index of performing loans' ratings per month.

    The index is the sum of (p - q) ln(p / q) over all ratings of the month or the
    base month, p and q being their shares of the rows. It is NULL if the base
    month has no rows.
    """
    cells = (portfolio.where((F.col("cur_default") == 0) & F.col("rating_pit").isNotNull() & dt.is_iso_date("report_dt"))
             .groupBy(dt.month_end(dt.iso_date("report_dt")).alias("month_end"), "rating_pit").agg(F.count("*").alias("rows")))
    months = cells.groupBy("month_end").agg(
        F.sum("rows").alias("n"), F.map_from_entries(F.collect_list(F.struct("rating_pit", "rows"))).alias("own"))
    of_base = F.col("month_end") == F.last_day(F.lit(base))
    # One row per month is left, so a window over all of them is small.
    known = months.select("*", *[F.max_by(F.when(of_base, F.col(x)), F.when(of_base, 1)).over(Window.partitionBy(F.lit(0))).alias(f"base_{x}") for x in ("own", "n")])

    def term(rating):
        share = lambda counts, n: F.coalesce(F.try_element_at(counts, rating) / F.col(n), F.lit(SMALLEST_SHARE))
        p, q = share(F.col("own"), "n"), share(F.col("base_own"), "base_n")
        return (p - q) * F.log(p / q)

    ratings = F.array_sort(F.array_union(F.map_keys("own"), F.map_keys("base_own")))
    return known.select("month_end", "n", F.aggregate(ratings, F.lit(0.0), lambda total, rating: total + term(rating)).alias("psi"))
