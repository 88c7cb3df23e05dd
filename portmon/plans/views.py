"""Dashboard views derived from finished marts.

Marts are small (one row per date, or per date and a few attributes), so
these views only reshape them: unpivot to long series, shares within a date,
the latest slice, filters for the interactive charts. They stay lazy
DataFrames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.operators.aggregates import share_of_total

# Headline cards: (card, scale divisor, rising is good).
KPI_CARDS = (
    ("total_due_debt", 1e9, True),
    ("total_ovr_debt", 1e9, False),
    ("total_due_int", 1e9, True),
    ("total_ovr_int", 1e9, False),
    ("total_balance", 1e9, True),
    ("total_offbalance", 1e9, True),
    ("npl1", 1.0, True),
    ("npl91", 1.0, True),
    ("dr", 1.0, True),
    ("defaults_share_curr", 1.0, True),
    ("defaults_share_prev", 1.0, True),
    ("count_curr", 1.0, True),
    ("count_prev", 1.0, True),
)

COMPARISON_SERIES = ("defaults_share_curr", "defaults_share_prev", "count_curr", "count_prev")


def long_series(mart: DataFrame, series: Sequence[str], x: str = "report_dt") -> DataFrame:
    """Unpivot ``series`` columns of a mart into (x, series, value double) rows."""
    return mart.select(x, *[F.col(s).cast("double").alias(s) for s in series]) \
        .unpivot([x], list(series), "series", "value")


def kpi_cards(balances: DataFrame, npl: DataFrame, dr: DataFrame, comparison: DataFrame) -> DataFrame:
    """One card per series: latest value, change from the previous date, colour, shown values.

    Colour is red when the move goes the bad way for the series (``good_ascending``
    differs from ``delta >= 0``); a single-date series has no delta and no colour.
    """
    series = (long_series(balances, [c for c, s, _ in KPI_CARDS if s == 1e9])
              .unionByName(long_series(npl, ["npl1", "npl91"]))
              .unionByName(long_series(dr, ["dr"]))
              .unionByName(long_series(comparison, list(COMPARISON_SERIES)))
              .where(dt.is_iso_date("report_dt")))
    spark = balances.sparkSession
    config = spark.createDataFrame(list(KPI_CARDS), "series string, scale double, good_ascending boolean")
    w = Window.partitionBy("series").orderBy(F.col("report_dt").desc())
    latest = (series
              .withColumn("_pos", F.row_number().over(w))
              .withColumn("_previous", F.lead("value").over(w))
              .withColumn("_has_previous", F.lead("report_dt").over(w).isNotNull())
              .where(F.col("_pos") == 1))
    delta = F.when(F.col("_has_previous"), F.col("value") - F.col("_previous"))
    cards = (latest.join(F.broadcast(config), on="series", how="inner")
             .select(F.col("series").alias("card"), "report_dt", "value", delta.alias("delta"),
                     "good_ascending", "scale"))
    color = F.when(F.col("delta").isNotNull(),
                   F.when(F.col("good_ascending") != (F.col("delta") >= 0), F.lit("red")).otherwise(F.lit("green")))
    return cards.select("card", "report_dt", "value", "delta", "good_ascending", color.alias("color"),
                        F.bround(F.col("value") / F.col("scale"), 2).alias("shown_value"),
                        F.bround(F.col("delta") / F.col("scale"), 2).alias("shown_delta"))


def product_shares(products: DataFrame, measure: str = "cnt") -> DataFrame:
    """Per (date, product type): the chosen measure and its share of the date's total."""
    if measure not in ("cnt", "sum"):
        raise ValueError("measure must be 'cnt' or 'sum'")
    value = F.col(measure).cast("double")
    return (products
            .where(dt.is_iso_date("report_dt"))
            .select("report_dt", "cred_type", value.alias("value"))
            .withColumn("share", share_of_total(F.col("value"), ["report_dt"]))
            .orderBy("report_dt", "cred_type"))


def latest_rows(df: DataFrame, date_col: str = "report_dt") -> DataFrame:
    """Rows of a mart whose date is its greatest valid ``yyyy-MM-dd`` date; the mart is worked out once."""
    newest = F.max(date_col).over(Window.partitionBy(F.lit(0)))
    return (df.where(dt.is_iso_date(date_col)).withColumn("_latest", newest)
            .where(F.col(date_col) == F.col("_latest")).drop("_latest"))


def product_mix_latest(products: DataFrame, measure: str = "cnt") -> DataFrame:
    """Product-type mix at the latest report date."""
    return latest_rows(product_shares(products, measure)).orderBy("cred_type")


def comparison_series(comparison: DataFrame) -> DataFrame:
    """Default share and observation count of both builds as long series."""
    return long_series(comparison, list(COMPARISON_SERIES)).orderBy("report_dt", "series")


def issue_vintage_years(issue_vintage: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Issue-vintage rows whose issue year lies in [first_year, last_year]."""
    year = F.expr("try_cast(substr(generation, 1, 4) AS INT)")
    return issue_vintage.where(year.between(first_year, last_year)).orderBy("generation", "mob")


def issues_of_type(issue_products: DataFrame, cred_type: str, measure: str = "cnt") -> DataFrame:
    """Issued count (``cnt``) or amount (``sum``) by issue month for one product type."""
    if measure not in ("cnt", "sum"):
        raise ValueError("measure must be 'cnt' or 'sum'")
    return (issue_products
            .where(F.col("cred_type") == cred_type)
            .select("generation", F.col(measure).cast("double").alias("value"))
            .orderBy("generation"))


def _attribute_filter(categories: Sequence[int] | None, entity: str, route: str, restruct: str) -> F.Column:
    """Filters shared by the vintage and hazard slices.

    entity: 'IP' (sole traders), 'UL' (companies) or 'Both'; route: 'white'
    (applied before signing), 'gray' or 'Both'; restruct: 'yes', 'no' or
    'Both' (not restructured = no restructuring since 2021).
    """
    cond = F.lit(True)
    if categories is not None:
        cond = cond & F.col("category").isin(list(categories))
    if entity == "IP":
        cond = cond & (F.col("IP") == 1)
    elif entity == "UL":
        cond = cond & (F.col("IP") == 0)
    if route == "white":
        cond = cond & (F.col("route") == 1)
    elif route == "gray":
        cond = cond & (F.col("route") == 0)
    if restruct == "yes":
        cond = cond & (F.col("restruct") == 1)
    elif restruct == "no":
        cond = cond & F.col("restruct").isNull()
    return cond


def vintage_slice(vintages: DataFrame, categories: Sequence[int] | None = None, entity: str = "Both",
                  route: str = "Both", restruct: str = "Both", start: str | None = None, end: str | None = None,
                  count_or_sum: str = "count", ratio: bool = True, dpd: int = 30, axis: str = "mob") -> DataFrame:
    """Vintage curve for the chosen cut.

    value = sum of ``npl_<dpd>_<count|summ>``; with ``ratio`` divided by the
    matching vintage denominator (``gen_count`` or ``gen_summ``). One line per
    generation over months on book (``axis='mob'``), or one line per months
    on book over generations (``axis='generation'``).
    """
    kind = "count" if count_or_sum == "count" else "summ"
    numerator = F.sum(f"npl_{dpd}_{kind}")
    denominator = F.sum("gen_count" if kind == "count" else "gen_summ")
    cond = _attribute_filter(categories, entity, route, restruct)
    if start:
        cond = cond & (F.col("generation") >= start)
    if end:
        cond = cond & (F.col("generation") <= end)
    value = F.try_divide(numerator, denominator) if ratio else numerator
    line, x = ("generation", "mob") if axis == "mob" else ("mob", "generation")
    return (vintages.where(cond)
            .groupBy(line, x)
            .agg(value.cast("double").alias("value"))
            .orderBy(line, x))


def hazard_slice(hazard: DataFrame, categories: Sequence[int] | None = None, entity: str = "Both",
                 route: str = "Both", restruct: str = "Both", start: str | None = None,
                 end: str | None = None) -> DataFrame:
    """Hazard rates by report date for the chosen cut: each numerator over the
    healthy denominator, plus the denominator itself."""
    cond = _attribute_filter(categories, entity, route, restruct)
    if start:
        cond = cond & (F.col("report_dt") >= F.lit(start).cast("date"))
    if end:
        cond = cond & (F.col("report_dt") <= F.lit(end).cast("date"))
    denom = F.sum("balance_denom")
    return (hazard.where(cond)
            .groupBy("report_dt")
            .agg(denom.alias("balance_denom"),
                 F.try_divide(F.sum("hazard_30_2"), denom).alias("hazard_30"),
                 F.try_divide(F.sum("hazard_60_3"), denom).alias("hazard_60"),
                 F.try_divide(F.sum("hazard_90_4"), denom).alias("hazard_90"))
            .orderBy("report_dt"))


def roll_rate_slice(hazard: DataFrame, categories: Sequence[int] | None = None, entity: str = "Both",
                    route: str = "Both", restruct: str = "Both", start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Roll rate 0 -> 1-30 days by report date for the chosen cut."""
    cond = _attribute_filter(categories, entity, route, restruct)
    if start:
        cond = cond & (F.col("report_dt") >= F.lit(start).cast("date"))
    if end:
        cond = cond & (F.col("report_dt") <= F.lit(end).cast("date"))
    return (hazard.where(cond)
            .groupBy("report_dt")
            .agg(F.sum("balance_denom").alias("balance_denom"),
                 F.try_divide(F.sum("rol_1_1"), F.sum("balance_denom")).alias("roll_rate"))
            .orderBy("report_dt"))


def issues_on_report_axis(issue_mart: DataFrame) -> DataFrame:
    """Issue marts keyed by ``generation`` shown on the report-date axis of the charts."""
    return issue_mart.withColumn("report_dt", F.col("generation"))


def split_series(mart: DataFrame, split_column: str, value_column: str,
                 argument_column: str = "report_dt") -> DataFrame:
    """Long (argument, split, value) rows ordered for one line per split value."""
    return (mart.select(F.col(argument_column).alias("argument"), F.col(split_column).alias("split"),
                        F.col(value_column).cast("double").alias("value"))
            .orderBy("split", "argument"))


def dashboard_series(products: DataFrame, issued: DataFrame) -> DataFrame:
    """The charts by product type as one long table: count and amount of the portfolio and of issued loans.

    A product type of NULL is a line of its own, and a missing amount stays NULL.
    """
    def lines(mart: DataFrame, source: str) -> DataFrame:
        return (mart.select("report_dt", "cred_type", F.col("cnt").cast("double").alias("cnt"), F.col("sum").cast("double").alias("sum"))
                .unpivot(["report_dt", "cred_type"], ["cnt", "sum"], "measure", "value").withColumn("source", F.lit(source)))

    return (lines(products, "portfolio").unionByName(lines(issues_on_report_axis(issued).select("report_dt", "cred_type", "cnt", "sum"), "issues"))
            .select("source", "measure", "report_dt", "cred_type", "value"))


def write_series_json(series: DataFrame, path: str) -> None:
    """One JSON object per source, measure and date, with ``values`` from product type to value; NULL types are called "empty"."""
    by_type = F.map_from_entries(F.sort_array(F.collect_list(F.struct(F.coalesce("cred_type", F.lit("empty")), "value"))))
    (series.groupBy("source", "measure", "report_dt").agg(by_type.alias("values"))
     .write.mode("overwrite").option("ignoreNullFields", "false").json(path))
