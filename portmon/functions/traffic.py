"""Traffic-light colours of data-quality results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RED, YELLOW, GREEN = "red", "yellow", "green"
COLORS = (RED, YELLOW, GREEN)


def red_if_positive(value: Column) -> Column:
    return F.when(value > 0, F.lit(RED)).otherwise(F.lit(GREEN))


def yellow_if_positive(value: Column) -> Column:
    return F.when(value > 0, F.lit(YELLOW)).otherwise(F.lit(GREEN))


def months_threshold(value: Column) -> Column:
    """Red at 2 or more (or below 0), yellow above 1, else green."""
    return (F.when((value >= 2) | (value < 0), F.lit(RED))
            .when(value > 1, F.lit(YELLOW))
            .otherwise(F.lit(GREEN)))


SEVERITY = {
    "red": red_if_positive,
    "yellow": yellow_if_positive,
    "threshold": months_threshold,
}


def color_of(severity: str, value: Column) -> Column:
    return SEVERITY[severity](value)
