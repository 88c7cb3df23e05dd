"""Risk analytics over the panel: history checks, build differences,
concentration, transitions, PD/LGD back-tests and fast approximate monitors.

Loan histories are handled with pre-aggregation per (loan, month) and
equi-joins on (loan, month + 1) instead of row-pair self-joins, so work grows
with the number of loan-months, never with their square.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.functions import measures as m
from portmon.operators.ranks import weight_below
from portmon.plans.loan_base import first_restructuring
from portmon.plans.views import latest_rows
from portmon.session import materialise

BUCKETS = ("0", "1-30", "31-60", "61-90", "91+")
STATES = BUCKETS + ("exit",)
#: Rows of both builds that one task compares.
DIFF_ROWS = 250_000


def dated_loan_rows(portfolio: DataFrame) -> DataFrame:
    """Rows with a loan id and a valid report date, with ``_date`` and ``_mi`` (month index)."""
    report = dt.iso_date("report_dt")
    return (portfolio
            .where(F.col("agr_cred_id").isNotNull() & report.isNotNull())
            .withColumn("_date", report)
            .withColumn("_mi", dt.month_index(report)))


# -- panel history and builds ---------------------------------------------------

def month_gaps(portfolio: DataFrame) -> DataFrame:
    """Loans missing report months between their first and last observed month."""
    months = dated_loan_rows(portfolio).select("agr_cred_id", "_mi").distinct()
    per_loan = months.groupBy("agr_cred_id").agg(F.min("_mi").alias("_first"), F.max("_mi").alias("_last"),
                                                 F.count(F.lit(1)).alias("observed"))
    return (per_loan
            .withColumn("missing", F.col("_last") - F.col("_first") + 1 - F.col("observed"))
            .where(F.col("missing") > 0)
            .select("agr_cred_id", dt.month_end_of_index(F.col("_first")).alias("first_month"),
                    dt.month_end_of_index(F.col("_last")).alias("last_month"),
                    "observed", F.col("missing").cast("bigint").alias("missing"))
            .orderBy("agr_cred_id"))


def build_row_diff(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Per report date present in both builds: keys added, removed, changed, unchanged.

    A key (report_dt, agr_cred_id) changed when its set of distinct
    (balance, days past due, default flag) tuples differs between builds. Sets
    are compared without collecting them: distinct tuples of both builds are
    grouped together and counted per key.
    """
    tuple_cols = ["balance_at_report_dt", "delinq_days", "cur_default"]
    key = ["report_dt", "agr_cred_id"]

    def tuples(df: DataFrame, cur: int) -> DataFrame:
        return (df.where(F.col("report_dt").isNotNull() & F.col("agr_cred_id").isNotNull())
                .select(*key, *tuple_cols, F.lit(cur).alias("_cur"), F.lit(1 - cur).alias("_prev")))
    # These narrow rows compress so well that tasks sized by bytes would hold millions of them.
    parts = math.ceil((current.count() + previous.count()) / DIFF_ROWS) or 1
    both = (tuples(current, 1).unionByName(tuples(previous, 0)).repartition(parts, *key)
            .groupBy(*key, *tuple_cols)
            .agg(F.max("_cur").alias("_cur"), F.max("_prev").alias("_prev")))
    per_key = both.groupBy(*key).agg(F.sum("_cur").alias("n_cur"), F.sum("_prev").alias("n_prev"),
                                     F.sum(F.col("_cur") * F.col("_prev")).alias("n_common"))
    status = (F.when(F.col("n_prev") == 0, "added")
              .when(F.col("n_cur") == 0, "removed")
              .when((F.col("n_common") == F.col("n_cur")) & (F.col("n_common") == F.col("n_prev")), "unchanged")
              .otherwise("changed"))
    per_date = (per_key.groupBy("report_dt")
                .agg(*[F.count_if(status == s).alias(s) for s in ("added", "removed", "changed", "unchanged")]))
    return (per_date
            .where((F.col("added") + F.col("changed") + F.col("unchanged") > 0)
                   & (F.col("removed") + F.col("changed") + F.col("unchanged") > 0))
            .orderBy("report_dt"))


def expected_loss(portfolio: DataFrame) -> DataFrame:
    """Expected loss (PD x LGD x exposure) per report date and product type.

    Rows without a PD or LGD count towards ``exposure`` only; ``el_rate`` is the
    loss over the exposure of the rated rows, NULL when there is none.
    """
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("double")
    rows = portfolio.select("report_dt", "cred_type", "pd_pit", "lgd_monitoring_longrun",
                            (amount("balance_at_report_dt") + amount("off_balance_at_report_dt")).alias("exposure"))
    loss = F.col("pd_pit") * F.col("lgd_monitoring_longrun") * F.col("exposure")
    return (rows.withColumn("loss", loss).groupBy("report_dt", "cred_type")
            .agg(F.sum("exposure").alias("exposure"),
                 F.coalesce(F.sum(F.when(F.col("loss").isNotNull(), F.col("exposure"))), F.lit(0.0)).alias("rated_exposure"),
                 F.sum("loss").alias("expected_loss"))
            .withColumn("el_rate", F.try_divide("expected_loss", "rated_exposure")))


def issues_reconciliation(issues: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per issue month: issued loans, those seen in the panel, panel loans never issued.

    Each table is read once and reduced to its loans and months; what a loan is
    missing is told by its rows in the other table, of whatever month.
    """
    sides = [table.select("generation", "agr_cred_id", F.lit(number).alias("side")) for number, table in enumerate((issues, portfolio))]
    is_issue, is_panel = F.col("side") == 0, F.col("side") == 1
    keys = materialise(sides[0].unionByName(sides[1]).groupBy("generation", "agr_cred_id").agg(
        F.max(is_issue).alias("issued"), F.max(is_panel).alias("seen")), "issued-and-seen")
    loans = (keys.where(F.col("agr_cred_id").isNotNull()).groupBy("agr_cred_id")
             .agg(F.max("issued").alias("ever_issued"), F.max("seen").alias("ever_seen")))
    found = keys.where(F.col("generation").isNotNull() & F.col("agr_cred_id").isNotNull()).join(loans, on="agr_cred_id")
    # A generation counts as found even if none of its rows has a loan id.
    anonymous = keys.where(F.col("generation").isNotNull() & F.col("agr_cred_id").isNull())
    return (found.unionByName(anonymous, allowMissingColumns=True)
            .groupBy("generation")
            .agg(F.count_if(F.col("issued") & F.col("ever_issued")).alias("issued"),
                 F.count_if(F.col("issued") & F.col("ever_seen")).alias("in_panel"),
                 F.count_if(F.col("seen") & ~F.col("ever_issued")).alias("panel_only"))
            .orderBy("generation"))


def restructured_share(portfolio: DataFrame, restruct: DataFrame) -> DataFrame:
    """Share of loan-months and exposure of loans restructured since 2021, per date."""
    ids = first_restructuring(restruct).select(F.col("id").alias("_rid"))
    flagged = portfolio.join(ids, portfolio["eks_src_id"] == ids["_rid"], "left") \
        .withColumn("_restructured", F.col("_rid").isNotNull())
    return (flagged
            .groupBy("report_dt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_restructured")).alias("restructured_rows"),
                 F.coalesce(F.sum(F.when(F.col("_restructured"), m.exposure())), F.lit(0))
                 .cast("double").alias("restructured_exposure"))
            .select("report_dt", "rows", "restructured_rows",
                    (F.col("restructured_rows") / F.col("rows")).alias("share"), "restructured_exposure")
            .orderBy("report_dt"))


def latest_valid_rows(portfolio: DataFrame) -> DataFrame:
    """Panel rows at the greatest valid report date (joined to a one-row max)."""
    valid = portfolio.where(dt.is_iso_date("report_dt"))
    latest = valid.agg(F.max("report_dt").alias("_latest"))
    return valid.join(F.broadcast(latest), valid["report_dt"] == latest["_latest"], "inner").drop("_latest")


def top_clients(portfolio: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` clients by exposure at the latest date and their portfolio share."""
    # One row per client (NULL: all rows without one), read for the ranking and for the total.
    clients = materialise(latest_valid_rows(portfolio).groupBy("report_dt", "inn")
                          .agg(F.sum(m.exposure()).alias("exposure"), F.count_distinct("agr_cred_id").alias("loans")),
                          "client-exposure")
    total = clients.agg(F.sum("exposure").alias("_total"))
    best = clients.where(F.col("inn").isNotNull()).orderBy(F.col("exposure").desc(), F.col("inn").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("exposure").desc(),
                                                                        F.col("inn").asc())))
    return (ranked.withColumn("_one", F.lit(1))
            .join(F.broadcast(total.withColumn("_one", F.lit(1))), on="_one", how="inner")
            .select(F.col("rank").cast("int").alias("rank"), "report_dt", "inn",
                    F.col("exposure").cast("double").alias("exposure"), "loans",
                    (F.col("exposure").cast("double") / F.col("_total").cast("double")).alias("share"))
            .orderBy("rank"))


def entity_mix(portfolio: DataFrame) -> DataFrame:
    """Sole traders vs companies per date: loan-months, loans and exposure."""
    entity = F.when(F.length("inn") == 12, "IP").otherwise("UL")
    return (portfolio
            .groupBy("report_dt", entity.alias("entity"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("agr_cred_id").alias("loans"),
                 F.sum(m.exposure()).cast("double").alias("exposure"))
            .orderBy("report_dt", "entity"))


# -- transitions and lifetime default -----------------------------------------------

def transition_pairs(portfolio: DataFrame) -> DataFrame:
    """Per (report date, from bucket, to bucket): pairs and balance moving.

    A row pairs with every row of its loan one month later (or with 'exit'
    when there is none). From-rows are counted per (loan, month, date,
    bucket) and next-month rows per (loan, month, bucket); pairs are the
    product of the two counts after one equi-join on (loan, month).
    """
    rows = dated_loan_rows(portfolio).withColumn("_bucket", m.dpd_bucket())
    last_month = rows.agg(F.max("_mi").alias("_max_mi")).withColumn("_one", F.lit(1))
    origin = (rows.withColumn("_one", F.lit(1))
              .join(F.broadcast(last_month), on="_one", how="inner")
              .where(F.col("_mi") < F.col("_max_mi"))
              .groupBy("agr_cred_id", "_mi", "report_dt", F.col("_bucket").alias("from_bucket"))
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("balance_at_report_dt").alias("_bal"),
                   F.count("balance_at_report_dt").alias("_n_bal")))
    following = (rows.groupBy("agr_cred_id", (F.col("_mi") - 1).alias("_mi"), F.col("_bucket").alias("to_bucket"))
                 .agg(F.count(F.lit(1)).alias("_m")))
    linked = origin.join(following, on=["agr_cred_id", "_mi"], how="left")
    to_bucket = F.coalesce(F.col("to_bucket"), F.lit("exit"))
    multiplicity = F.coalesce(F.col("_m"), F.lit(1))
    return (linked
            .groupBy("report_dt", "from_bucket", to_bucket.alias("to_bucket"))
            .agg(F.sum(F.col("_n") * multiplicity).alias("pairs"),
                 F.sum(F.when(F.col("_n_bal") > 0, F.col("_bal") * multiplicity)).cast("double").alias("balance"))
            .orderBy("report_dt", "from_bucket", "to_bucket"))


def bucket_projection(portfolio: DataFrame, horizons: int = 12) -> DataFrame:
    """Project the bucket distribution ``horizons`` months ahead with the pooled
    month-to-month transition matrix ('exit' and states never left absorb).

    The pair counts behind the matrix are aggregated over the whole panel by
    Spark; what reaches the driver is the pooled matrix (at most 6 x 6 cells)
    and the starting distribution (6 shares) - sizes fixed by the number of
    buckets, not by the data - and the 12 vector-matrix products are numpy.
    """
    spark = portfolio.sparkSession
    pairs = (transition_pairs(portfolio)
             .where((F.col("from_bucket") != "unknown") & (F.col("to_bucket") != "unknown"))
             .groupBy("from_bucket", "to_bucket").agg(F.sum("pairs").alias("pairs")))
    rows = dated_loan_rows(portfolio).withColumn("state", m.dpd_bucket()).where(F.col("state") != "unknown")
    last_month = rows.agg(F.max("_mi").alias("_mi"))
    latest = (rows.join(F.broadcast(last_month), on="_mi", how="inner")
              .groupBy("state").agg(F.count(F.lit(1)).alias("n")))
    index = {state: i for i, state in enumerate(STATES)}
    counts = np.zeros((len(STATES), len(STATES)))
    for r in pairs.collect():
        counts[index[r["from_bucket"]], index[r["to_bucket"]]] += r["pairs"]
    matrix = np.zeros_like(counts)
    for i, state in enumerate(STATES):
        total = counts[i].sum()
        if state == "exit" or total == 0:
            matrix[i, i] = 1.0
        else:
            matrix[i] = counts[i] / total
    start = np.zeros(len(STATES))
    for r in latest.collect():
        start[index[r["state"]]] = r["n"]
    vector = start / start.sum() if start.sum() > 0 else start
    out = []
    for h in range(1, horizons + 1):
        vector = vector @ matrix
        out.extend((h, state, float(vector[i])) for i, state in enumerate(STATES))
    return spark.createDataFrame(out, "horizon int, state string, share double").orderBy("horizon", "state")


def _dated_with_mob(portfolio: DataFrame) -> DataFrame:
    signed = dt.iso_date("signed_dt")
    return (dated_loan_rows(portfolio)
            .where(signed.isNotNull())
            .withColumn("mob", (F.col("_mi") - dt.month_index(signed)).cast("int")))


def lifetime_pd(portfolio: DataFrame) -> DataFrame:
    """Monthly default hazard by months on book and the cumulative default probability.

    Pairs are a performing row and the loan's rows one month later with a
    known default flag, counted as products of per-(loan, month) counts.
    """
    rows = _dated_with_mob(portfolio)
    performing = (rows.where(F.col("cur_default") == 0)
                  .groupBy("agr_cred_id", "_mi", "mob").agg(F.count(F.lit(1)).alias("_n")))
    following = (rows.where(F.col("cur_default").isNotNull())
                 .groupBy("agr_cred_id", (F.col("_mi") - 1).alias("_mi"))
                 .agg(F.count(F.lit(1)).alias("_m"), F.count_if(F.col("cur_default") == 1).alias("_d")))
    per_mob = (performing.join(following, on=["agr_cred_id", "_mi"], how="inner")
               .groupBy("mob")
               .agg(F.sum(F.col("_n") * F.col("_m")).alias("pairs"),
                    F.sum(F.col("_n") * F.col("_d")).alias("defaults"))
               .withColumn("hazard", F.col("defaults") / F.col("pairs")))
    upto = Window.orderBy("mob").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    certain = F.max(F.col("hazard") >= 1).over(upto)
    survival = F.when(certain, F.lit(0.0)).otherwise(
        F.exp(F.sum(F.log1p(-F.least(F.col("hazard"), F.lit(0.999999999999)))).over(upto)))
    return (per_mob
            .select("mob", "pairs", "defaults", "hazard", (1 - survival).alias("cumulative_pd"))
            .orderBy("mob"))


def cumulative_default(portfolio: DataFrame) -> DataFrame:
    """Share of each generation's loans in default by each month on book."""
    rows = _dated_with_mob(portfolio)
    first_default = (rows.where(F.col("cur_default") == 1)
                     .groupBy("agr_cred_id").agg(F.min("mob").alias("_first_default")))
    members = rows.where(F.col("generation").isNotNull()).select("generation", "agr_cred_id").distinct()
    loans = members.groupBy("generation").agg(F.count(F.lit(1)).alias("loans"))
    new_defaults = (members.join(first_default, on="agr_cred_id", how="inner")
                    .groupBy("generation", F.col("_first_default").alias("mob"))
                    .agg(F.count(F.lit(1)).alias("_new")))
    present = rows.where(F.col("generation").isNotNull()).select("generation", "mob").distinct() \
        .withColumn("_present", F.lit(True))
    timeline = (present.join(new_defaults, on=["generation", "mob"], how="full")
                .withColumn("_new", F.coalesce(F.col("_new"), F.lit(0))))
    upto = Window.partitionBy("generation").orderBy("mob").rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    return (timeline
            .withColumn("defaulted", F.sum("_new").over(upto))
            .where(F.col("_present"))
            .join(loans, on="generation", how="inner")
            .select("generation", "mob", "loans", F.col("defaulted").cast("bigint").alias("defaulted"),
                    (F.col("defaulted") / F.col("loans")).alias("cum_default_rate"))
            .orderBy("generation", "mob"))


# -- PD and LGD back-tests ---------------------------------------------------------

def pd_calibration(portfolio: DataFrame) -> DataFrame:
    """Observed one-year default rate against mean PIT PD per rating and date."""
    rows = portfolio.where((F.col("cur_default") == 0) & F.col("default_in_1y_flag").isNotNull()
                           & F.col("rating_pit").isNotNull())
    return (rows.groupBy("report_dt", "rating_pit")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("default_in_1y_flag") == 1).alias("defaults"),
                 F.avg("pd_pit").alias("mean_pd"))
            .select("report_dt", "rating_pit", "n", "defaults",
                    (F.col("defaults") / F.col("n")).alias("observed_dr"), "mean_pd")
            .orderBy("report_dt", "rating_pit"))


def pd_powerstat(portfolio: DataFrame) -> DataFrame:
    """AUC and PowerStat (2 AUC - 1) of PIT PD against one-year defaults per date.

    AUC = P(PD of a defaulter > PD of a non-defaulter), ties counting one
    half, computed from ranks: for every distinct PD of a date, the number of
    non-defaulters with a smaller PD (an exact prefix sum, see
    ``operators.ranks``).
    """
    rows = portfolio.where((F.col("cur_default") == 0) & F.col("pd_pit").isNotNull()
                           & F.col("default_in_1y_flag").isin(0, 1))
    values = materialise(rows.groupBy("report_dt", "pd_pit")
                         .agg(F.count_if(F.col("default_in_1y_flag") == 1).alias("pos"),
                              F.count_if(F.col("default_in_1y_flag") == 0).alias("neg")), "pd-values")
    ranked = weight_below(values, ["report_dt"], "pd_pit", ["neg"])
    per_date = (ranked.groupBy("report_dt")
                .agg(F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum("pos").alias("defaults"),
                     F.sum("neg").alias("_neg"),
                     F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_wins")))
    defined = (F.col("defaults") > 0) & (F.col("_neg") > 0)
    auc = F.when(defined, F.col("_wins") / (F.col("defaults") * F.col("_neg")))
    return (per_date
            .select("report_dt", F.col("n").cast("bigint").alias("n"),
                    F.col("defaults").cast("bigint").alias("defaults"), auc.alias("auc"))
            .withColumn("powerstat", 2 * F.col("auc") - 1)
            .orderBy("report_dt"))


def lgd_backtest(portfolio: DataFrame) -> DataFrame:
    """Realised against long-run model LGD per date."""
    rows = portfolio.where(F.col("lgd_act").isNotNull() & F.col("lgd_monitoring_longrun").isNotNull())
    return (rows.groupBy("report_dt")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("lgd_act").alias("mean_actual"),
                 F.avg("lgd_monitoring_longrun").alias("mean_forecast"))
            .withColumn("deviation", F.col("mean_actual") - F.col("mean_forecast"))
            .orderBy("report_dt"))


def model_monitoring(portfolio: DataFrame, min_powerstat_green: float = 0.5, min_powerstat_yellow: float = 0.3,
                     max_lgd_gap_green: float = 0.05, max_lgd_gap_yellow: float = 0.10) -> DataFrame:
    """Traffic-light table of the models at the latest date with data.

    PD model: PowerStat of PIT PD (green at ``min_powerstat_green`` or more,
    yellow from ``min_powerstat_yellow``). LGD model: absolute gap between
    realised and long-run LGD (green up to ``max_lgd_gap_green``, yellow up to
    ``max_lgd_gap_yellow``). Level 1/2/3 is shown as green/yellow/red.
    """
    power = latest_rows(pd_powerstat(portfolio).where(F.col("powerstat").isNotNull()))
    pd_rows = power.select(F.lit("PD PIT").alias("model"), F.lit("discriminatory power").alias("test"),
                           "report_dt", F.col("powerstat").alias("result"),
                           F.lit(min_powerstat_green).alias("significance"),
                           F.when(F.col("powerstat") >= min_powerstat_green, 1)
                           .when(F.col("powerstat") >= min_powerstat_yellow, 2).otherwise(3).alias("level"))
    lgd = latest_rows(lgd_backtest(portfolio))
    gap = F.abs(F.col("deviation"))
    lgd_rows = lgd.select(F.lit("LGD long-run").alias("model"), F.lit("LGD deviation").alias("test"),
                          "report_dt", F.col("deviation").alias("result"),
                          F.lit(max_lgd_gap_green).alias("significance"),
                          F.when(gap <= max_lgd_gap_green, 1).when(gap <= max_lgd_gap_yellow, 2)
                          .otherwise(3).alias("level"))
    traffic = F.when(F.col("level") == 1, "green").when(F.col("level") == 2, "yellow").otherwise("red")
    return pd_rows.unionByName(lgd_rows).withColumn("traffic_light", traffic)


# -- approximate monitors -------------------------------------------------------------

def approx_distinct_clients(portfolio: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct clients and loans per date (about 1 % error)."""
    return (portfolio.groupBy("report_dt")
            .agg(F.approx_count_distinct("inn", rsd).alias("clients"),
                 F.approx_count_distinct("agr_cred_id", rsd).alias("loans"))
            .orderBy("report_dt"))


def approx_delinquency_quantiles(portfolio: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days past due of delinquent rows."""
    q = F.percentile_approx("delinq_days", [0.5, 0.9, 0.99], accuracy)
    return (portfolio.where(F.col("delinq_days") > 0)
            .groupBy("report_dt")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("report_dt", "n", *[F.col("_q")[i].cast("int").alias(name)
                                        for i, name in enumerate(("p50", "p90", "p99"))])
            .orderBy("report_dt"))


def approx_pd_quantiles(portfolio: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of PIT PD per date and product type."""
    q = F.percentile_approx("pd_pit", [0.05, 0.5, 0.95], accuracy)
    return (portfolio.where(F.col("pd_pit").isNotNull())
            .groupBy("report_dt", "cred_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("report_dt", "cred_type", "n", *[F.col("_q")[i].alias(name)
                                                     for i, name in enumerate(("p05", "p50", "p95"))])
            .orderBy("report_dt", "cred_type"))


def logistic_recalibration(portfolio: DataFrame, max_iter: int = 50, tol: float = 1e-12) -> DataFrame:
    """Fit P(default) = 1 / (1 + exp(-(a + b * logit(PD)))) by maximum likelihood.

    Rows are first reduced to distinct (x, flag) with counts; each Newton step
    is one distributed aggregate of the gradient and Hessian (five sums), so
    only five numbers per step reach the driver. No finite maximiser (no
    defaults, no non-defaults, or separated classes) gives NULL a, b, log_loss.
    """
    spark = portfolio.sparkSession
    x = F.log(F.col("pd_pit") / (1 - F.col("pd_pit")))
    rows = portfolio.where((F.col("cur_default") == 0) & F.col("default_in_1y_flag").isin(0, 1)
                           & (F.col("pd_pit") > 0) & (F.col("pd_pit") < 1))
    cells = materialise(rows.groupBy(x.alias("x"), F.col("default_in_1y_flag").alias("y"))
                        .agg(F.count(F.lit(1)).alias("w")), "logistic-cells")
    stats = cells.agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("d"),
                      F.max(F.when(F.col("y") == 0, F.col("x"))).alias("max0"),
                      F.min(F.when(F.col("y") == 0, F.col("x"))).alias("min0"),
                      F.max(F.when(F.col("y") == 1, F.col("x"))).alias("max1"),
                      F.min(F.when(F.col("y") == 1, F.col("x"))).alias("min1")).first()
    n, d = int(stats["n"] or 0), int(stats["d"] or 0)
    base_rate = d / n if n else None
    a = b = loss = None
    separated = (d == 0 or d == n or stats["max0"] is None or stats["max1"] is None
                 or stats["max0"] <= stats["min1"] or stats["max1"] <= stats["min0"])
    if n and not separated:
        a, b = math.log(d / (n - d)), 0.0
        for _ in range(max_iter):
            eta = F.lit(a) + F.lit(b) * F.col("x")
            p = 1 / (1 + F.exp(-eta))
            g = cells.agg(F.sum(F.col("w") * (F.col("y") - p)).alias("ga"),
                          F.sum(F.col("w") * (F.col("y") - p) * F.col("x")).alias("gb"),
                          F.sum(F.col("w") * p * (1 - p)).alias("haa"),
                          F.sum(F.col("w") * p * (1 - p) * F.col("x")).alias("hab"),
                          F.sum(F.col("w") * p * (1 - p) * F.col("x") * F.col("x")).alias("hbb")).first()
            det = g["haa"] * g["hbb"] - g["hab"] ** 2
            if det <= 0:
                raise ArithmeticError("the logistic fit has no unique maximum")
            step_a = (g["hbb"] * g["ga"] - g["hab"] * g["gb"]) / det
            step_b = (g["haa"] * g["gb"] - g["hab"] * g["ga"]) / det
            a, b = a + step_a, b + step_b
            if abs(step_a) <= tol * max(1.0, abs(a)) and abs(step_b) <= tol * max(1.0, abs(b)):
                break
        else:
            raise ArithmeticError(f"the logistic fit did not converge in {max_iter} steps")
        eta = F.lit(a) + F.lit(b) * F.col("x")
        nll = F.col("w") * (F.log1p(F.exp(-F.abs(eta))) + F.greatest(eta, F.lit(0.0)) - F.col("y") * eta)
        loss = cells.agg(F.sum(nll).alias("s")).first()["s"] / n
    return spark.createDataFrame([(n, base_rate, a, b, loss)],
                                 "n bigint, base_rate double, a double, b double, log_loss double")
