"""Clients of the portfolio: their loans per month, and how their applications turn into loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.functions import measures as m
from portmon.operators.intervals import window_cells
from portmon.plans.loan_base import ROUTE_MONTHS_BACK, not_guarantee


def client_months(portfolio: DataFrame) -> DataFrame:
    """Loans, exposure, default state and worst delinquency per client and month.

    A client is a taxpayer id without outer spaces. A loan counts once per month,
    with its greatest exposure, so repeated rows change nothing.
    """
    client = F.trim("inn")
    per_loan = (portfolio.where((client != "") & dt.is_iso_date("report_dt"))
                .groupBy(client.alias("inn"), dt.month_end(dt.iso_date("report_dt")).alias("month_end"), "eks_src_id")
                .agg(F.max(m.exposure()).alias("exposure"), F.max(F.when(F.col("cur_default") == 1, 1).otherwise(0)).alias("in_default"),
                     F.max("delinq_days").alias("max_delinq"), F.max("cl_cur_max_delinq").alias("stored_max_delinq")))
    return per_loan.groupBy("inn", "month_end").agg(
        F.count("*").alias("loans"), F.sum("exposure").cast("double").alias("exposure"),
        F.sum(F.when(F.col("in_default") == 0, F.col("exposure")).otherwise(0)).cast("double").alias("performing_exposure"),
        *[F.max(x).alias(x) for x in ("in_default", "max_delinq", "stored_max_delinq")])


def application_conversion(applications: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Applications and their amounts per month, and those that at least one loan followed.

    An application leads to a loan of the same client signed in its month or the six
    months after (see ``loan_base.route_flags``). ``complete`` tells months whose
    outcome the panel covers.
    """
    day = dt.iso_date("req_date")
    asked = (applications.distinct().where(day.isNotNull())
             .groupBy("inn", dt.month_index(day).alias("_mi"), (F.dayofmonth(day) == 1).alias("_first"))
             .agg(F.count("*").alias("n"), F.sum("TotalValue").alias("value")))
    windows = (portfolio.where(F.col("agr_cred_id").isNotNull() & not_guarantee() & F.col("inn").isNotNull())
               .select("inn", dt.month_index(dt.iso_date("signed_dt")).alias("_start_mi")).distinct())
    signed = window_cells(windows, ["inn"], F.col("inn"), "_start_mi", ROUTE_MONTHS_BACK)
    months = dt.month_index(dt.iso_date("report_dt"))
    first, last = portfolio.agg(F.min(months), F.max(months)).first()
    followed = F.col("_full") | (F.col("_full").isNotNull() & F.col("_first"))
    return (asked.join(signed, on=["inn", "_mi"], how="left")
            .groupBy("_mi")
            .agg(F.sum("n").alias("applications"), F.coalesce(F.sum(F.when(followed, F.col("n"))), F.lit(0)).alias("converted"),
                 F.sum("value").cast("double").alias("amount"), F.sum(F.when(followed, F.col("value"))).cast("double").alias("converted_amount"))
            .select(dt.month_end_of_index(F.col("_mi")).alias("month_end"), "applications", "converted", "amount", "converted_amount",
                    (F.col("converted") / F.col("applications")).alias("conversion_rate"),
                    F.coalesce((F.lit(first) <= F.col("_mi")) & (F.lit(last) >= F.col("_mi") + ROUTE_MONTHS_BACK), F.lit(False)).alias("complete")))
