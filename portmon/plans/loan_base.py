"""Enriched loan base and the vintage and hazard marts built on it.

The base joins the loan-month panel (guarantees excluded) with per-loan
attributes: whether the loan appears in the issues table (denominator of
vintages), whether the client applied for credit in the six months before
signing (the "white" route), the first restructuring since 2021, and the
product category. Every lookup is reduced to one row per loan (or per
product) before it meets the panel, so joins never multiply panel rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portmon.functions import dates as dt
from portmon.functions import measures as m
from portmon.operators.intervals import events_by_month, match_window_events
from portmon.operators.joins import left_join_spreading_nulls, with_row_position
from portmon.operators.offsets import forward_sums

NEW_BUSINESS_FROM = "2021-01-01"
RESTRUCTURING_FROM = "2021-01-01"
ROUTE_MONTHS_BACK = 6

HAZARD_MEASURES = ["rol_1_1", "hazard_30_2", "hazard_60_3", "hazard_90_4"]


def hazard_buckets() -> list[tuple[str, int, F.Column]]:
    """(measure, months later, days-past-due bucket of the later row)."""
    dd = F.col("delinq_days")
    return [("rol_1_1", 1, (dd > 0) & (dd < 31)),
            ("hazard_30_2", 2, (dd > 30) & (dd < 61)),
            ("hazard_60_3", 3, (dd > 60) & (dd < 91)),
            ("hazard_90_4", 4, dd > 90)]


def not_guarantee() -> F.Column:
    """Product type known and not a guarantee (guarantees carry no credit line)."""
    return F.col("cred_type").isNotNull() & (F.col("cred_type") != m.GUARANTEE)


# -- dimension and per-loan lookups ---------------------------------------------

def resolve_product_categories(product_category: DataFrame) -> DataFrame:
    """One row per product: category of its last line in file order, its code,
    and whether the product's lines disagree."""
    return (product_category
            .groupBy("Product")
            .agg(F.max_by("Category", "line_no").alias("category"),
                 (F.count_distinct("Category") > 1).alias("conflicting"))
            .select("Product", "category", m.category_code(F.col("category")).alias("code"), "conflicting")
            .orderBy("Product"))


def category_lookup(portfolio: DataFrame, product_category: DataFrame) -> DataFrame:
    """Every product seen in the panel with its category and code (11 = none)."""
    products = portfolio.groupBy("product").agg(F.count(F.lit(1)).alias("rows"))
    dim = resolve_product_categories(product_category).select(F.col("Product").alias("_dim_product"), "category")
    return (products
            .join(dim, products["product"] == dim["_dim_product"], "left")
            .select("product", "category",
                    m.category_code(F.col("category"), m.MISSING_CATEGORY_CODE).alias("code"), "rows")
            .orderBy("product"))


def first_restructuring(restruct: DataFrame, since: str = RESTRUCTURING_FROM) -> DataFrame:
    """Per ledger id: month-end of the first restructuring since ``since``,
    number of distinct event months, and ``restruct`` = 1."""
    month_end = dt.month_end(dt.iso_date("default_in_dt"))
    return (restruct
            .select("id", month_end.alias("month_end"))
            .where(F.col("month_end") >= F.lit(since).cast("date"))
            .groupBy("id")
            .agg(F.min("month_end").alias("first_month_end"),
                 F.count_distinct("month_end").alias("events"))
            .select("id", "first_month_end", "events", F.lit(1).alias("restruct")))


def route_flags(portfolio: DataFrame, applications: DataFrame) -> DataFrame:
    """Per eligible loan: did the client apply in the six months up to signing.

    Eligible loans have an id and a known, non-guarantee product type. The
    window of a (client, signing date) runs from the first day of the signing
    month minus six months to that first day, both included; applications
    match on the exact taxpayer id. Exact repeated applications count once.
    """
    return loan_routes(portfolio, events_by_month(applications.dropDuplicates(), "inn", "req_date", "req_id"))


def loan_routes(portfolio: DataFrame, apps: DataFrame) -> DataFrame:
    """``route_flags`` from applications already counted by client and month."""
    windows = (portfolio.where(F.col("agr_cred_id").isNotNull() & not_guarantee())
               .select("agr_cred_id", "inn", dt.month_index(dt.iso_date("signed_dt")).alias("_start_mi"))
               .distinct())
    return match_window_events(windows, apps, "agr_cred_id", "inn", "_start_mi", ROUTE_MONTHS_BACK).select(
        "agr_cred_id", F.when(F.col("n_events") > 0, 1).otherwise(0).alias("route"),
        F.col("last_event").alias("latest_req_date"), F.col("n_events").cast("bigint").alias("apps"))


def issued_new_business(issues: DataFrame, since: str = NEW_BUSINESS_FROM) -> DataFrame:
    """Per issued loan signed since ``since`` (guarantees excluded): its amount
    at issue (overdue + due + undrawn). Repeated lines of one loan give one row
    with the largest amount."""
    return (issues
            .where((F.col("signed_dt") >= since) & not_guarantee() & F.col("agr_cred_id").isNotNull())
            .groupBy("agr_cred_id")
            .agg(F.max(m.drawn_and_undrawn()).alias("gen_summ"))
            .select(F.col("agr_cred_id").alias("clear_agr_cred"), "gen_summ"))


# -- the base -----------------------------------------------------------------

def loan_base(portfolio: DataFrame, issues: DataFrame, applications: DataFrame,
              restruct: DataFrame, product_category: DataFrame) -> DataFrame:
    """Loan-months (no guarantees) with route, restructuring, category and flags.

    Per-loan attributes are joined once on ``agr_cred_id`` (issues and route
    combined first; rows without a loan id are spread over partitions rather
    than pooled in one), the restructuring lookup on the ledger id and the
    category on the product - the latter two broadcast when small.
    """
    report = dt.iso_date("report_dt")
    signed = dt.iso_date("signed_dt")
    panel = (with_row_position(portfolio)
             .where(not_guarantee())
             .select(report.alias("report_dt"), "inn", "agr_cred_id", "delinq_days", "balance_at_report_dt",
                     "off_balance_at_report_dt", "cred_type", "unused_limit_rub", signed.alias("signed_dt"),
                     "cur_default", "issue_dt", "debt_ovr_rub", "debt_due_rub", "generation", "eks_src_id",
                     "product", F.trunc(signed, "MM").alias("signed_m"), "_row_position"))
    per_loan = (route_flags(portfolio, applications).select("agr_cred_id", "route")
                .join(issued_new_business(issues),
                      F.col("agr_cred_id") == F.col("clear_agr_cred"), "left"))
    restructured = first_restructuring(restruct).select("id", "restruct")
    categories = resolve_product_categories(product_category).select(F.col("Product").alias("_dim_product"), "category", "code")
    with_loan = left_join_spreading_nulls(panel, per_loan, "agr_cred_id", position="_row_position")
    base = (with_loan
            .join(restructured, with_loan["eks_src_id"] == restructured["id"], "left")
            .join(categories, with_loan["product"] == categories["_dim_product"], "left"))
    return base.select(
        "report_dt", "inn", "agr_cred_id", "delinq_days", "balance_at_report_dt", "off_balance_at_report_dt",
        "cred_type", "unused_limit_rub", "signed_dt", "cur_default", "issue_dt", "debt_ovr_rub", "debt_due_rub",
        "generation", "eks_src_id", "product", "signed_m", "clear_agr_cred", "gen_summ",
        F.coalesce(F.col("route"), F.lit(0)).alias("route"),
        "restruct",
        F.ceil(dt.months_between(F.col("report_dt"), F.col("signed_dt"))).alias("mob"),
        m.drawn_and_undrawn().alias("summ"),
        m.is_sole_trader().alias("IP"),
        "category",
        F.coalesce(F.col("code"), F.when(F.col("category").isNull(), F.lit(m.MISSING_CATEGORY_CODE)))
        .alias("category_code"),
        m.exposure().alias("balance"),
        m.dpd_flag(0).alias("dpd1"), m.dpd_flag(29).alias("dpd30"),
        m.dpd_flag(59).alias("dpd60"), m.dpd_flag(90).alias("dpd90"),
        dt.month_index("report_dt").alias("ym"))


VINTAGE_KEYS = ["generation", "mob", "IP", "restruct", "category", "route"]


def vintages(base: DataFrame, since: str = NEW_BUSINESS_FROM) -> DataFrame:
    """Vintage counts and sums of 1+/30+/60+/90+ dpd loan-months by generation,
    months on book, entity, restructuring, category code and route.

    ``gen_count``/``gen_summ`` count and sum the loan-months matched to the
    issues table: the vintage denominators.
    """
    aggs = [F.count("clear_agr_cred").cast("double").alias("gen_count"),
            F.sum("gen_summ").cast("double").alias("gen_summ")]
    for d in (1, 30, 60, 90):
        aggs.append(F.sum(F.col(f"dpd{d}")).cast("double").alias(f"npl_{d}_count"))
    for d in (1, 30, 60, 90):
        aggs.append(F.sum(F.when(F.col(f"dpd{d}") == 1, F.col("summ")).otherwise(0)).cast("double")
                    .alias(f"npl_{d}_summ"))
    return (base
            .where(F.col("signed_dt") >= F.lit(since).cast("date"))
            .groupBy("generation", "mob", "IP", "restruct", F.col("category_code").alias("category"), "route")
            .agg(*aggs)
            .orderBy(*VINTAGE_KEYS))


def hazard_numerators(base: DataFrame, group_keys: list[str]) -> DataFrame:
    """Healthy-loan denominators and their balances 1-4 months later in rising buckets.

    Denominator rows: ``cur_default = 0`` and ``delinq_days < 1``. For each,
    the balance of the same loan k months later with 1-30 (k=1), 31-60 (k=2),
    61-90 (k=3) or 90+ (k=4) days past due. Denominators are pre-aggregated
    per (loan, month, group keys), the later rows per (loan, month they answer
    for); one equi-join on (loan, month) links them. Every row, repeats
    included, is its own denominator and its own match.
    """
    dated = base.where(F.col("agr_cred_id").isNotNull() & F.col("ym").isNotNull())
    healthy = (dated
               .where((F.col("cur_default") == 0) & (F.col("delinq_days") < 1))
               .groupBy("agr_cred_id", "ym", *group_keys)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("balance").alias("_denom")))
    later = forward_sums(dated, "agr_cred_id", "ym", F.col("balance"), hazard_buckets())
    linked = healthy.join(later, on=["agr_cred_id", "ym"], how="left")
    return (linked
            .groupBy(*group_keys)
            .agg(F.sum("_denom").cast("double").alias("balance_denom"),
                 *[F.sum(F.col("_n") * F.col(name)).cast("double").alias(name) for name in HAZARD_MEASURES])
            .orderBy(*group_keys))


def hazard(base: DataFrame) -> DataFrame:
    """Roll and hazard numerators by date, entity, restructuring, category code and route."""
    keyed = base.select("agr_cred_id", "ym", "report_dt", "IP", "restruct",
                        F.col("category_code").alias("category"), "route", "cur_default", "delinq_days", "balance")
    return hazard_numerators(keyed, ["report_dt", "IP", "restruct", "category", "route"])


def portfolio_hazard_base(portfolio: DataFrame, *further: str) -> DataFrame:
    """Panel rows in the shape ``hazard_numerators`` needs, with ``further`` columns:
    id, valid report date, known non-guarantee type."""
    report = dt.iso_date("report_dt")
    return (portfolio
            .where(F.col("agr_cred_id").isNotNull() & report.isNotNull() & not_guarantee())
            .select("agr_cred_id", "report_dt", "cur_default", "delinq_days", *further,
                    m.exposure().alias("balance"), dt.month_index(report).alias("ym")))


def hazard_by_date(portfolio: DataFrame) -> DataFrame:
    """Portfolio-wide roll and hazard numerators per report date."""
    return hazard_numerators(portfolio_hazard_base(portfolio), ["report_dt"])


def hazard_by_segment(portfolio: DataFrame, applications: DataFrame, restruct: DataFrame,
                      product_category: DataFrame) -> DataFrame:
    """``hazard_by_date`` split by entity, restructuring, category code and application route."""
    restructured = first_restructuring(restruct).select("id", "restruct")
    categories = resolve_product_categories(product_category).select(F.col("Product").alias("_dim_product"), "category")
    rows = portfolio_hazard_base(portfolio, "inn", "eks_src_id", "product")
    keyed = (rows.join(route_flags(portfolio, applications).select("agr_cred_id", "route"), "agr_cred_id", "left")
             .join(restructured, F.col("eks_src_id") == F.col("id"), "left")
             .join(categories, F.col("product") == F.col("_dim_product"), "left")
             .select("agr_cred_id", "ym", "report_dt", m.is_sole_trader().alias("IP"), "restruct",
                     m.category_code(F.col("category"), m.MISSING_CATEGORY_CODE).alias("category"), "route",
                     "cur_default", "delinq_days", "balance"))
    return hazard_numerators(keyed, ["report_dt", "IP", "restruct", "category", "route"])


def _new_loan_rows(portfolio: DataFrame, since: str) -> DataFrame:
    """Rows of loans signed since ``since``, with months on book (ceil of months between report and signing date)."""
    report, signed = dt.iso_date("report_dt"), dt.iso_date("signed_dt")
    return (portfolio
            .where(not_guarantee() & (F.col("signed_dt") >= since) & report.isNotNull() & signed.isNotNull())
            .select("agr_cred_id", "generation", F.ceil(dt.months_between(report, signed)).cast("bigint").alias("mob"),
                    "delinq_days", m.drawn_and_undrawn().alias("summ")))


def vintage_ratios(portfolio: DataFrame, issues: DataFrame, since: str = NEW_BUSINESS_FROM) -> DataFrame:
    """Rows 30+ and 90+ days past due over rows of issued loans, by generation and months on book.

    Rows of loans missing from ``issues`` count in the numerators only, so a ratio may exceed 1.
    """
    # Counted per loan first: rows without a loan id become one row per curve point before the join.
    per_loan = (_new_loan_rows(portfolio, since).groupBy("generation", "mob", "agr_cred_id")
                .agg(F.count("*").alias("n"), F.count_if(F.col("delinq_days") > 29).alias("n30"),
                     F.count_if(F.col("delinq_days") > 90).alias("n90")))
    issued = issued_new_business(issues, since).select("clear_agr_cred")
    counts = (per_loan.join(issued, F.col("agr_cred_id") == F.col("clear_agr_cred"), "left")
              .groupBy("generation", "mob")
              .agg(F.coalesce(F.sum(F.when(F.col("clear_agr_cred").isNotNull(), F.col("n"))), F.lit(0)).alias("gen_count"),
                   F.sum("n30").alias("npl_30_count"), F.sum("n90").alias("npl_90_count")))
    return counts.select("*", F.try_divide("npl_30_count", "gen_count").alias("ratio_30"),
                         F.try_divide("npl_90_count", "gen_count").alias("ratio_90"))


def vintage_curves(portfolio: DataFrame, since: str = NEW_BUSINESS_FROM) -> DataFrame:
    """Counts and amounts 1+/30+/60+/90+ dpd of new loans by generation and months on book."""
    rows = _new_loan_rows(portfolio, since)
    thresholds = (1, 30, 60, 90)
    limits = {1: 0, 30: 29, 60: 59, 90: 90}
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.coalesce(F.col("delinq_days") > limits[t], F.lit(False))).alias(f"npl_{t}_count")
             for t in thresholds]
    aggs += [F.coalesce(F.sum(F.when(F.col("delinq_days") > limits[t], F.col("summ"))), F.lit(0))
             .cast("double").alias(f"npl_{t}_summ") for t in thresholds]
    return rows.groupBy("generation", "mob").agg(*aggs).orderBy("generation", "mob")

