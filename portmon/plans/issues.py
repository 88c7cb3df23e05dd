"""Marts over issued loans: issue mix and issue vintages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.functions import dates as d
from portmon.functions import measures as m
from portmon.functions.traffic import yellow_if_positive

FIRST_GENERATION = "2011-01-01"


def issues_products(issues: DataFrame, first_generation: str = FIRST_GENERATION) -> DataFrame:
    """Number and principal of issued loans per issue month and product type.

    ``generation`` is rendered as ``yyyy-MM-dd 00:00:00`` text, the form the
    dashboard's time axis expects.
    """
    return (issues
            .where(F.col("generation") >= first_generation)
            .groupBy("generation", "cred_type")
            .agg(F.count("agr_cred_id").alias("cnt"),
                 m.to_double_sum(m.principal()).alias("sum"))
            .select(F.date_format(d.iso_date("generation"), "yyyy-MM-dd HH:mm:ss").alias("generation"),
                    "cred_type", "cnt", "sum")
            .orderBy("generation", "cred_type"))


def issues_vintage(portfolio: DataFrame, first_generation: str = FIRST_GENERATION) -> DataFrame:
    """Default share by issue month and months on book (rounded half up)."""
    mob = F.round(d.months_between(d.iso_date("report_dt"), d.iso_date("generation")), 0)
    return (portfolio
            .where(F.col("generation") >= first_generation)
            .groupBy(F.col("generation"), mob.cast("double").alias("mob"))
            .agg(F.avg("cur_default").cast("double").alias("npl"))
            .orderBy("generation", "mob"))


def issues_quality(issues: DataFrame) -> DataFrame:
    """Data-quality result of the issues table: loans already in default at issue."""
    value = F.count_if(F.coalesce(F.col("cur_default") == 1, F.lit(False))).cast("double")
    return (issues.agg(value.alias("value"))
            .select(F.lit("issues_qt1").alias("rule_id"),
                    F.lit("Defaulted at issue").alias("name"),
                    F.format_string("Issued loans already in default at the issue month: %s",
                                    F.col("value").cast("bigint")).alias("description"),
                    "value",
                    yellow_if_positive(F.col("value")).alias("color")))


def complete_issues(issues: DataFrame, clean_panel: DataFrame) -> DataFrame:
    """Issued loans, and loans missing there as the panel first shows them in their month of issue.

    ``clean_panel`` has one row per loan and report date. Loans that it shows later
    only are left out: their amounts at issue are unknown. ``source`` tells the two apart.
    """
    columns = issues.columns
    first = (clean_panel.join(issues.select("agr_cred_id").distinct(), on="agr_cred_id", how="left_anti")
             .groupBy("agr_cred_id").agg(F.min_by(F.struct("report_dt", *[x for x in columns if x != "agr_cred_id"]), "report_dt").alias("_first"))
             .select("agr_cred_id", "_first.*"))
    at_issue = first.where(F.substring("report_dt", 1, 7) == F.substring("generation", 1, 7))
    return (issues.withColumn("source", F.lit("issues"))
            .unionByName(at_issue.select(*columns, F.lit("panel").alias("source"))))
