"""One aggregate of the panel per (report date, product type) that every
per-date mart rolls up from.

Balances, past-due shares, product mix, default rate, the risk averages and
the current side of the build comparison all group the panel by report date
(some also by product type). Instead of scanning and shuffling the panel once
per mart, the panel is aggregated once into exact sums and counts per
(report_dt, cred_type) - a table of dates x types rows - and each mart is a
cheap roll-up of it. Decimal sums stay exact; means are sums over counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portmon.functions import measures as m
from portmon.session import materialise

KEYS = ["report_dt", "cred_type"]


def _count_if(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False)))


def panel_cube(portfolio: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact sums and counts per (report_dt, cred_type), NULL keys kept as groups.

    A mart built on its own passes its own grain as ``keys`` (e.g. only
    ``report_dt``): its roll-up then needs no second shuffle and the scan
    reads no column the mart does not use.
    """
    performing = F.col("cur_default") == 0
    defaulted = F.col("cur_default") == 1
    el = F.col("pd_pit") * F.col("lgd_monitoring_longrun")
    flag_perf = F.when(performing, F.col("default_in_1y_flag"))
    pd_perf = F.when(performing, F.col("pd_pit"))
    lgd_perf = F.when(performing, F.col("lgd_monitoring_longrun"))
    lgd_def = F.when(defaulted, F.col("lgd_indefault_longrun"))
    return portfolio.groupBy(*(keys or KEYS)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("agr_cred_id").alias("n_ids"),
        F.sum("debt_due_rub").alias("s_due"),
        F.sum("debt_ovr_rub").alias("s_ovr"),
        F.sum("intrst_due_bal_rub").alias("s_due_int"),
        F.sum("intrst_ovr_bal_rub").alias("s_ovr_int"),
        F.sum(m.four_term_balance()).alias("s_balance4"),
        F.sum("off_balance_at_report_dt").alias("s_off"),
        F.sum("balance_at_report_dt").alias("s_bal"),
        F.sum(m.principal()).alias("s_principal"),
        F.sum(m.dpd_flag(90)).alias("n_dpd90"),
        F.sum(m.dpd_flag(0)).alias("n_dpd0"),
        F.sum("cur_default").alias("s_default"),
        F.count("cur_default").alias("n_default_known"),
        _count_if(performing).alias("n_perf"),
        _count_if(defaulted).alias("n_def"),
        F.sum(flag_perf).alias("s_flag_perf"),
        F.count(flag_perf).alias("n_flag_perf"),
        F.sum(pd_perf).alias("s_pd_perf"),
        F.count(pd_perf).alias("n_pd_perf"),
        F.sum(lgd_perf).alias("s_lgd_perf"),
        F.count(lgd_perf).alias("n_lgd_perf"),
        F.sum(lgd_def).alias("s_lgd_def"),
        F.count(lgd_def).alias("n_lgd_def"),
        F.sum(el).alias("s_el"),
        F.count(el).alias("n_el"))


def ratio(numerator: str, denominator: str) -> Column:
    """sum(numerator) / sum(denominator) over a roll-up; NULL when the count is 0."""
    den = F.sum(denominator)
    return F.when(den > 0, F.sum(numerator) / den).cast("double")


def double_sum(name: str) -> Column:
    """Exact decimal total of a cube column, as double (NULL if all NULL)."""
    return F.sum(name).cast("double")


def shared_cube(portfolio: DataFrame) -> DataFrame:
    """The cube computed once and written to the shared folder, for plans that
    read it several times (its size is dates x product types, whatever the
    panel's size)."""
    return materialise(panel_cube(portfolio), "panel-cube")
