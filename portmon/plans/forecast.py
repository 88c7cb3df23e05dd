"""Default curves of young generations, continued from how older ones developed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.plans.analytics import cumulative_default, dated_loan_rows
from portmon.session import materialise


def default_forecast(portfolio: DataFrame) -> DataFrame:
    """Cumulative default rate per generation and months on book, observed and forecast.

    The rate of new defaults at an age is that of all generations seen at this age
    and the one before, over their loans not yet in default. Generations in the
    panel's latest month are continued up to the first age without such a rate.
    """
    # One row per generation and month on book: small whatever the panel's size.
    curves = materialise(cumulative_default(portfolio), "default-curves")
    before = curves.select("generation", (F.col("mob") + 1).alias("mob"), F.col("defaulted").alias("earlier"))
    rates = (curves.join(before, on=["generation", "mob"]).groupBy("mob")
             .agg(F.try_divide(F.sum(F.col("defaulted") - F.col("earlier")), F.sum(F.col("loans") - F.col("earlier"))).alias("rate"))
             .where(F.col("rate").isNotNull()))
    by_age = rates.agg(F.map_from_entries(F.collect_list(F.struct("mob", "rate"))).alias("rates"), F.max("mob").alias("oldest")).withColumn("all", F.lit(1))

    dated = dated_loan_rows(portfolio).where(dt.iso_date("signed_dt").isNotNull())
    seen = dated.groupBy("generation").agg(F.max("_mi").alias("seen"))
    latest = seen.agg(F.max("seen")).first()[0]
    young = (curves.groupBy("generation").agg(F.max_by(F.struct("mob", "cum_default_rate"), "mob").alias("last"))
             .join(seen.where(F.col("seen") == F.lit(latest)), on="generation").withColumn("all", F.lit(1)).join(by_age, on="all")
             .where(F.col("oldest") > F.col("last.mob")))

    ahead = F.sequence(F.col("last.mob") + 1, F.col("oldest"))
    known = F.transform(ahead, lambda mob: F.struct(mob.alias("mob"), F.try_element_at("rates", mob).alias("rate")))
    gap = F.array_position(F.transform(known, lambda x: x["rate"].isNull()), True)
    upto = F.when(gap > 0, gap - 1).otherwise(F.size(known)).cast("int")
    steps = young.select("generation", "last", F.slice(known, F.lit(1), upto).alias("steps"))
    survival = lambda n: F.aggregate(F.slice("steps", F.lit(1), n), F.lit(1.0), lambda left, x: left * (1 - x["rate"]))
    forecast = (steps.select("generation", "last", "steps", F.posexplode("steps").alias("at", "step"))
                .select("generation", "step.mob", F.lit(False).alias("observed"),
                        (1 - (1 - F.col("last.cum_default_rate")) * survival(F.col("at") + 1)).alias("cum_default_rate")))
    return curves.select("generation", "mob", F.lit(True).alias("observed"), "cum_default_rate").unionByName(forecast)
