"""Interval matching by calendar-month expansion.

"Did the client file an application between the first day of the signing
month minus six months and that first day?" is an interval join on the
client id. Joined row by row it emits every (loan, application) pair of a
client, which explodes for a large client. The window always starts and
ends on a month's first day, so it covers six whole months plus one day:
applications are pre-aggregated per (client, month, filed-on-the-1st) and
every loan asks for at most seven (client, month) cells - a bounded
expansion followed by an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portmon.functions import dates as dt


def events_by_month(events: DataFrame, client: str, date_col: str, event_id: str) -> DataFrame:
    """Per (client, month index): events of the month and of its first day.

    ``events`` must already hold each event once. Columns: client, ``_mi``,
    ``n_month``, ``last_month`` (latest date), ``n_first``, ``last_first``.
    """
    day = dt.iso_date(date_col)
    first_day = F.dayofmonth(day) == 1
    return (events
            .where(F.col(client).isNotNull() & day.isNotNull())
            .groupBy(F.col(client), dt.month_index(day).alias("_mi"))
            .agg(F.count(event_id).alias("n_month"),
                 F.max(day).alias("last_month"),
                 F.count(F.when(first_day, F.col(event_id))).alias("n_first"),
                 F.max(F.when(first_day, day)).alias("last_first")))


def add_up_months(parts: DataFrame, client: str) -> DataFrame:
    """One row per (client, month index) from several results of ``events_by_month`` over different events."""
    return parts.groupBy(client, "_mi").agg(
        *[F.sum(c).alias(c) for c in ("n_month", "n_first")], *[F.max(c).alias(c) for c in ("last_month", "last_first")])


def window_cells(keys: DataFrame, by: list[str], client: Column, month_start_mi: str, months_back: int) -> DataFrame:
    """Months that the windows [start - months_back months, start] of each group touch: ``by``, ``_mi``, ``_full``.

    The months before the start are covered fully, the start month itself only on
    its first day; a month covered fully by any window of a group counts as full.
    Windows without client or start touch month -1, in which nothing happens.
    """
    known = client.isNotNull() & F.col(month_start_mi).isNotNull()
    months = F.transform(F.sequence(F.lit(0), F.lit(months_back)),
                         lambda k: F.struct((F.col(month_start_mi) - k).alias("_mi"), (k > 0).alias("_full")))
    nothing = F.array(F.struct(F.lit(-1).alias("_mi"), F.lit(False).alias("_full")))
    return (keys.select(*by, F.explode(F.when(known, months).otherwise(nothing)).alias("_cell"))
            .groupBy(*by, F.col("_cell._mi").alias("_mi"))
            .agg(F.max("_cell._full").alias("_full")))


def match_window_events(keys: DataFrame, events_monthly: DataFrame, owner: str, client: str,
                        month_start_mi: str, months_back: int) -> DataFrame:
    """Per owner: number of events in its windows (see ``window_cells``), and the latest date.

    ``keys`` holds (owner, client, month_start_mi) windows. Every owner gets a row;
    owners without a client are spread, as each stands for a client of its own.
    """
    own = keys.withColumn("_known", F.col(client)).withColumn(client, F.coalesce(client, F.col(owner).cast("string")))
    matched = (window_cells(own, [owner, client], F.col("_known"), month_start_mi, months_back)
               .join(events_monthly, on=[client, "_mi"], how="left"))
    return (matched
            .groupBy(owner)
            .agg(F.coalesce(F.sum(F.when(F.col("_full"), F.col("n_month")).otherwise(F.col("n_first"))), F.lit(0)).alias("n_events"),
                 F.max(F.when(F.col("_full"), F.col("last_month")).otherwise(F.col("last_first")))
                 .alias("last_event")))
