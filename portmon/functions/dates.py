"""Date expressions over ``yyyy-MM-dd`` text columns.

All of them stay JVM-side (built-in functions, whole-stage codegen) and
return NULL instead of failing on malformed text, which matters under ANSI
mode where ``to_date('2023-06-31')`` would throw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    c = _col(c)
    return F.coalesce(c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def iso_date(c: Column | str) -> Column:
    """The text as a DATE, or NULL when it is not a valid ``yyyy-MM-dd`` date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_index(d: Column | str) -> Column:
    """12 * year + month of a DATE: consecutive months differ by one."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def month_end_of_index(mi: Column) -> Column:
    """Last day of the month with the given ``month_index``."""
    return F.last_day(F.make_date(F.floor((mi - 1) / 12).cast("int"), ((mi - 1) % 12 + 1).cast("int"), F.lit(1)))


def months_between(later: Column, earlier: Column) -> Column:
    """Calendar months from ``earlier`` to ``later`` (both DATE).

    12*(year diff) + (month diff) + (day diff)/31, with no day fraction when
    the days are equal or both are month-ends; Spark's ``months_between``
    computes exactly this for dates (rounded to 8 digits).
    """
    return F.months_between(later, earlier)


def month_end(d: Column | str) -> Column:
    """Last day of the month of a DATE."""
    return F.last_day(_col(d))


def first_date_in_text(c: Column | str) -> Column:
    """The first ``yyyy-MM-dd`` found inside a text, as a DATE (or NULL)."""
    found = F.regexp_extract(_col(c), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return iso_date(F.when(found != "", found))
