"""Portfolio marts: one row per report date (or date and product type).

Every mart here is a roll-up of the panel cube (exact sums and counts per
report date and product type, see ``plans.panel_cube``); pass a precomputed
``cube`` to build several marts from one scan of the panel. The report date
is grouped as stored (text), so NULL and malformed dates stay visible as
their own groups instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.operators.aggregates import drop_last_groups
from portmon.plans.panel_cube import double_sum, panel_cube, ratio

BY_DATE = ["report_dt"]


def npl_shares(portfolio: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Share of loan-months more than 90 and more than 0 days past due, per date.

    NULL days past due stay in the denominator and count as not past due.
    """
    cube = panel_cube(portfolio, BY_DATE) if cube is None else cube
    return (cube.groupBy("report_dt")
            .agg((F.sum("n_dpd90") / F.sum("n_rows")).cast("double").alias("npl91"),
                 (F.sum("n_dpd0") / F.sum("n_rows")).cast("double").alias("npl1"))
            .orderBy("report_dt"))


def balances(portfolio: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Due/overdue principal and interest, their row-wise total and off-balance, per date.

    Sums are exact decimals converted to double at the end; a row with any
    NULL term adds nothing to ``total_balance``.
    """
    cube = panel_cube(portfolio, BY_DATE) if cube is None else cube
    return (cube.groupBy("report_dt")
            .agg(double_sum("s_due").alias("total_due_debt"),
                 double_sum("s_ovr").alias("total_ovr_debt"),
                 double_sum("s_due_int").alias("total_due_int"),
                 double_sum("s_ovr_int").alias("total_ovr_int"),
                 double_sum("s_balance4").alias("total_balance"),
                 double_sum("s_off").alias("total_offbalance"))
            .orderBy("report_dt"))


def products(portfolio: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Loan-month count and principal per report date and product type."""
    cube = panel_cube(portfolio) if cube is None else cube
    return (cube.select("report_dt", "cred_type", F.col("n_ids").alias("cnt"),
                        F.col("s_principal").cast("double").alias("sum"))
            .orderBy("report_dt", "cred_type"))


def default_rate(portfolio: DataFrame, unknown_outcome_dates: int = 12,
                 cube: DataFrame | None = None) -> DataFrame:
    """One-year default rate of performing loans per date.

    Dates with performing rows only; the last ``unknown_outcome_dates`` of them
    are dropped: their one-year outcome is not observed yet.
    """
    cube = panel_cube(portfolio, BY_DATE) if cube is None else cube
    per_date = (cube.groupBy("report_dt")
                .agg(F.sum("n_perf").alias("_performing"), ratio("s_flag_perf", "n_flag_perf").alias("dr"))
                .where(F.col("_performing") > 0)
                .select("report_dt", "dr"))
    return drop_last_groups(per_date, "report_dt", unknown_outcome_dates).orderBy("report_dt")


def _risk_averages(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Averages from sums and counts that are complete for each group."""
    mean = lambda name: F.when(F.col(f"n_{name}") > 0, F.col(f"s_{name}") / F.col(f"n_{name}")).cast("double")
    return (cells
            .where((F.col("n_perf") > 0) & (F.col("n_def") > 0))
            .select(*keys, mean("pd_perf").alias("pd_pit"), mean("lgd_perf").alias("lgd_lr"), mean("lgd_def").alias("lgd_id"),
                    mean("el").alias("el"), F.lit(1.0).alias("cor"))
            .orderBy(*keys))


def risk_metrics(portfolio: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Average PD and LGD of performing loans, LGD of defaulted loans and EL per date.

    Conditional sums and counts instead of one aggregate per population; a
    date is kept only when it has both performing and defaulted rows (the
    populations the averages are over).
    """
    dated = F.col("report_dt").isNotNull()
    if cube is None:
        return _risk_averages(panel_cube(portfolio.where(dated), BY_DATE), BY_DATE)
    parts = [f"{kind}_{name}" for name in ("pd_perf", "lgd_perf", "lgd_def", "el") for kind in "sn"] + ["n_perf", "n_def"]
    return _risk_averages(cube.where(dated).groupBy("report_dt").agg(*[F.sum(x).alias(x) for x in parts]), BY_DATE)


def risk_by_product(portfolio: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """The same risk averages per report date and product type, which is the cube's own grain."""
    keys = ["report_dt", "cred_type"]
    cells = panel_cube(portfolio) if cube is None else cube
    return _risk_averages(cells.where(F.col("report_dt").isNotNull() & F.col("cred_type").isNotNull()), keys)


def build_aggregates(panel: DataFrame, suffix: str, cube: DataFrame | None = None) -> DataFrame:
    """Per-date figures of one build of the panel, columns suffixed by ``suffix``."""
    cube = panel_cube(panel, BY_DATE) if cube is None else cube
    agg = (cube
           .where(F.col("report_dt").isNotNull())
           .groupBy("report_dt")
           .agg(F.sum("n_ids").cast("double").alias("count"),
                double_sum("s_bal").alias("balance_sum"),
                double_sum("s_off").alias("off_balance_sum"),
                ratio("s_default", "n_default_known").alias("defaults_share"),
                F.when(F.sum("n_perf") > 0, F.sum("n_flag_perf")).cast("double").alias("DR")))
    return agg.select("report_dt", *[F.col(c).alias(f"{c}{suffix}") for c in
                                     ("count", "balance_sum", "off_balance_sum", "defaults_share", "DR")])


def build_comparison(current: DataFrame, previous: DataFrame, current_cube: DataFrame | None = None,
                     previous_cube: DataFrame | None = None) -> DataFrame:
    """Side-by-side per-date aggregates of two builds of the panel (dates in both).

    ``DR`` is the number of performing rows with a known one-year outcome
    (a count, kept so for continuity of the published series).
    """
    return (build_aggregates(current, "_curr", current_cube)
            .join(build_aggregates(previous, "_prev", previous_cube), on="report_dt", how="inner")
            .orderBy("report_dt"))
