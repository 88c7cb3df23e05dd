"""Combined data-quality results of the panel and issue suites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.functions.traffic import COLORS
from portmon.plans.issues import issues_quality
from portmon.quality import rules as R
from portmon.quality import runner


def combined_results(portfolio: DataFrame, issues: DataFrame, as_of: str = runner.DEFAULT_AS_OF) -> DataFrame:
    """(rule_id, value, color, status) of every panel rule and the issues rule."""
    panel = runner.run_rules(portfolio, R.PORTFOLIO_RULES, as_of).select("rule_id", "value", "color", "status")
    issue = issues_quality(issues).select("rule_id", "value", "color", F.lit("ok").alias("status"))
    return panel.unionByName(issue)


def results_by_color(portfolio: DataFrame, issues: DataFrame, color: str = "all",
                     as_of: str = runner.DEFAULT_AS_OF) -> DataFrame:
    """Computed results of one colour ('red', 'yellow', 'green') or of all of them."""
    if color != "all" and color not in COLORS:
        raise ValueError("color must be 'red', 'yellow', 'green' or 'all'")
    done = combined_results(portfolio, issues, as_of).where(F.col("status") == "ok")
    if color != "all":
        done = done.where(F.col("color") == color)
    return done.select("rule_id", "value", "color")


def color_counts(portfolio: DataFrame, issues: DataFrame, as_of: str = runner.DEFAULT_AS_OF) -> DataFrame:
    """Number of computed rules per colour; all three colours always present."""
    spark = portfolio.sparkSession
    colors = spark.createDataFrame([(c,) for c in COLORS], "color string")
    counts = results_by_color(portfolio, issues, "all", as_of).groupBy("color").agg(F.count(F.lit(1)).alias("n"))
    return (colors.join(counts, on="color", how="left")
            .select("color", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rules")))
