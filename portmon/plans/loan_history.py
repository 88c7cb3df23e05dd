"""Loan histories by calendar month: realised default outcomes and default episodes.

A loan's rows of one month are first reduced to one, so repeated rows change
nothing and a window over a loan holds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.functions import measures as m
from portmon.plans.analytics import dated_loan_rows
from portmon.session import materialise


def _any(condition: Column) -> Column:
    return F.max(F.coalesce(condition, F.lit(False)))


def _loan_months(rows: DataFrame, *measures: Column) -> tuple[DataFrame, int | None]:
    """One row per loan and ``month`` (index) with ``measures``, and the latest month of all loans."""
    months = materialise(rows.groupBy("agr_cred_id", F.col("_mi").alias("month")).agg(*measures), "loan-months")
    return months, months.agg(F.max("month")).first()[0]


def realised_default_flags(portfolio: DataFrame) -> DataFrame:
    """One-year default outcome of every performing loan-month, from the loan's own later months.

    ``flag`` is 1 with a default in the next twelve months (the first is
    ``default_month``), 0 if the panel reaches twelve months further without
    one, and NULL while that is not known. ``stored_flag`` is what the panel says.
    """
    months, latest = _loan_months(
        dated_loan_rows(portfolio), _any(F.col("cur_default") == 1).alias("defaulted"),
        _any(F.col("cur_default") == 0).alias("performing"), F.max("default_in_1y_flag").alias("stored_flag"))
    loan = Window.partitionBy("agr_cred_id")
    default = F.min(F.when(F.col("defaulted"), F.col("month"))).over(loan.orderBy("month").rangeBetween(1, 12))
    return (months.withColumn("default", default)
            .where(F.col("performing") & ~F.col("defaulted"))
            .select("agr_cred_id", dt.month_end_of_index(F.col("month")).alias("month_end"),
                    F.when(F.col("default").isNotNull(), 1).when(F.col("month") + 12 <= F.lit(latest), 0).alias("flag"),
                    dt.month_end_of_index(F.col("default")).alias("default_month"), "stored_flag"))


def default_episodes(portfolio: DataFrame) -> DataFrame:
    """Runs of successive observed months in default, with length, entry exposure and outcome.

    Months without a row don't end an episode. It is 'cured' if the loan is
    seen performing afterwards, 'open' if it lasts to the panel's latest
    month, and 'left' if the loan leaves the panel in default.
    """
    months, latest = _loan_months(
        dated_loan_rows(portfolio).where(F.col("cur_default").isNotNull()),
        _any(F.col("cur_default") == 1).alias("defaulted"), F.max(m.exposure()).cast("double").alias("exposure"))
    loan = Window.partitionBy("agr_cred_id")
    healthy_before = F.count_if(~F.col("defaulted")).over(loan.orderBy("month"))
    runs = (months.withColumn("run", healthy_before).withColumn("seen_until", F.max("month").over(loan))
            .where("defaulted").groupBy("agr_cred_id", "run")
            .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.count("*").alias("months"),
                 F.min_by("exposure", "month").alias("exposure_at_default"), F.max("seen_until").alias("seen_until")))
    outcome = (F.when(F.col("seen_until") > F.col("last"), "cured")
               .when(F.col("last") == F.lit(latest), "open").otherwise("left"))
    return runs.select("agr_cred_id", dt.month_end_of_index(F.col("first")).alias("first_month"),
                       dt.month_end_of_index(F.col("last")).alias("last_month"), "months", "exposure_at_default",
                       outcome.alias("outcome"))
