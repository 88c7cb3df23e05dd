"""Named queries over a folder of input tables.

Every function here takes ``(spark, folder)``, opens the six monitoring
tables stored as ``<folder>/<name>.parquet`` and returns the lazy result
DataFrame of one job. They are the entry points a scheduler or notebook
calls; the logic lives in the ``plans``, ``quality`` and ``streaming``
modules, which take and return DataFrames.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from portmon.plans import analytics
from portmon.plans import challenger
from portmon.plans import clients
from portmon.plans import forecast
from portmon.plans import issues as issue_marts
from portmon.plans import loan_base as loan_marts
from portmon.plans import loan_history
from portmon.plans import population
from portmon.plans import portfolio as portfolio_marts
from portmon.plans import registry
from portmon.plans import views
from portmon.plans.panel_cube import shared_cube
from portmon.quality import rules as dq_rules
from portmon.quality import runner as dq_runner
from portmon.quality import summary as dq_summary
from portmon.session import new_run_dir, shared_dir
from portmon.sources import build_history, panel_store
from portmon.sources.snapshots import SnapshotStore
from portmon.sources.tables import applications_from_sql, load_inputs, table_path
from portmon.streaming import panel_streams

#: Delivery dates of the two builds of the panel.
PREVIOUS_BUILD, CURRENT_BUILD = date(2024, 10, 11), date(2025, 1, 14)


# -- portfolio marts ---------------------------------------------------------

def mart_npl(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of loan-months 1+ and 90+ days past due per report date."""
    return portfolio_marts.npl_shares(load_inputs(spark, folder).portfolio)


def mart_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Principal, interest and off-balance totals per report date."""
    return portfolio_marts.balances(load_inputs(spark, folder).portfolio)


def mart_products(spark: SparkSession, folder: str) -> DataFrame:
    """Loan-month count and principal per report date and product type."""
    return portfolio_marts.products(load_inputs(spark, folder).portfolio)


def mart_dr(spark: SparkSession, folder: str) -> DataFrame:
    """One-year default rate per report date, latest twelve dates excluded."""
    return portfolio_marts.default_rate(load_inputs(spark, folder).portfolio)


def mart_risk_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Average PD, LGD and expected loss per report date."""
    return portfolio_marts.risk_metrics(load_inputs(spark, folder).portfolio)


def mart_risk_products(spark: SparkSession, folder: str) -> DataFrame:
    """Average PD, LGD and expected loss per report date and product type."""
    return portfolio_marts.risk_by_product(load_inputs(spark, folder).portfolio)


def mart_dqa_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per-date aggregates of the current and previous panel builds side by side."""
    inputs = load_inputs(spark, folder)
    return portfolio_marts.build_comparison(inputs.portfolio, inputs.portfolio_prev)


# -- issue marts -------------------------------------------------------------

def mart_issues_products(spark: SparkSession, folder: str) -> DataFrame:
    """Issued loans per issue month and product type, from 2011 on."""
    return issue_marts.issues_products(load_inputs(spark, folder).issues)


def mart_issues_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Default share by issue month and months on book."""
    return issue_marts.issues_vintage(load_inputs(spark, folder).portfolio)


def mart_dqa_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality result of the issues table."""
    return issue_marts.issues_quality(load_inputs(spark, folder).issues)


# -- data-quality rules --------------------------------------------------------

def _rule_results(spark: SparkSession, folder: str, rules) -> DataFrame:
    return dq_runner.results(load_inputs(spark, folder).portfolio, rules)


def mart_dqa_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """All 58 portfolio rules: title, sentence with the value, value, colour, status."""
    return dq_runner.run_rules(load_inputs(spark, folder).portfolio, dq_rules.PORTFOLIO_RULES)


def dq_rules_delinquency_default(spark: SparkSession, folder: str) -> DataFrame:
    """Rules tying default flags to days past due, reasons and one-year default dates."""
    return _rule_results(spark, folder, dq_rules.rules_of_family(dq_rules.DELINQUENCY))


def dq_rules_pd_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Rules on PD ranges and PD/rating agreement with the default flag."""
    return _rule_results(spark, folder, dq_rules.rules_of_family(dq_rules.PD_RATING))


def dq_rules_lgd_realised(spark: SparkSession, folder: str) -> DataFrame:
    """Rules on realised LGD values and presence."""
    return _rule_results(spark, folder, dq_rules.rules_of_family(dq_rules.LGD_REALISED))


def dq_rules_lgd_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rules on model LGD presence and downturn versus long-run."""
    return _rule_results(spark, folder, dq_rules.rules_of_family(dq_rules.LGD_MODEL))


def dq_rules_ccf(spark: SparkSession, folder: str) -> DataFrame:
    """Rules on credit-conversion factors of lines and overdrafts."""
    return _rule_results(spark, folder, dq_rules.rules_of_family(dq_rules.CCF))


def dq_rules_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Rules counting missing values in key columns."""
    return _rule_results(spark, folder, dq_rules.rules_of_family(dq_rules.COMPLETENESS))


def dq_rules_dates_balances_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Rules on off-balance exposure, event dates, discount rate and cash flows."""
    return _rule_results(spark, folder, dq_rules.rules_of_family(dq_rules.DATES_BALANCES_CASH))


def dq_range_rules_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Intended two-sided forms of the seven range rules that never fire as written."""
    return _rule_results(spark, folder, dq_rules.CORRECTED_RANGE_RULES)


def dq_qt5_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Panel keys (report date, loan) occurring more than once."""
    return _rule_results(spark, folder, dq_rules.rules_by_ids("qt5"))


def dq_group_rules_lgd_ccf(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with more than twelve realised LGD or CCF values for one default date."""
    return _rule_results(spark, folder, dq_rules.rules_by_ids("qt8", "qt14"))


def dq_qt3_default_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Performing observations followed by a default within a year but flagged 0."""
    return _rule_results(spark, folder, dq_rules.rules_by_ids("qt3"))


def dq_qt58_flag_without_default(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged observations with a full following year and no default in it."""
    return _rule_results(spark, folder, dq_rules.rules_by_ids("qt58"))


def dq_lag_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules comparing each loan-month with the loan's previous row."""
    return _rule_results(spark, folder, dq_rules.rules_by_ids("qt54", "qt55", "qt59"))


def dq_freshness_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Months since the build date and since the latest report date."""
    return _rule_results(spark, folder, dq_rules.rules_by_ids("qt56", "qt57"))


def dq_rule_hits_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows breaking at least one row rule, with the rules they break."""
    return dq_runner.rule_hits(load_inputs(spark, folder).portfolio)


# -- loan base, vintages, hazard --------------------------------------------------

def _loan_base(spark: SparkSession, folder: str) -> DataFrame:
    i = load_inputs(spark, folder)
    return loan_marts.loan_base(i.portfolio, i.issues, i.applications, i.restruct, i.product_category)


def mart_loan_base(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched loan-month base: route, restructuring, category, exposure and dpd flags."""
    return _loan_base(spark, folder)


def mart_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Vintage counts and sums by generation, months on book and loan attributes."""
    return loan_marts.vintages(_loan_base(spark, folder))


def mart_hazard(spark: SparkSession, folder: str) -> DataFrame:
    """Roll and hazard numerators over healthy denominators by date and loan attributes."""
    return loan_marts.hazard(_loan_base(spark, folder))


def route_flag_per_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan: application in the six months up to signing, latest one, count."""
    i = load_inputs(spark, folder)
    return loan_marts.route_flags(i.portfolio, i.applications)


def first_restructuring_per_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger id: first restructuring month since 2021 and number of event months."""
    return loan_marts.first_restructuring(load_inputs(spark, folder).restruct)


def load_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension resolved to one category per product, with codes and conflicts."""
    return loan_marts.resolve_product_categories(load_inputs(spark, folder).product_category)


def loan_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel product with its category and code; unmapped products exposed."""
    i = load_inputs(spark, folder)
    return loan_marts.category_lookup(i.portfolio, i.product_category)


def hazard_rates_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio roll and hazard numerators per report date."""
    return loan_marts.hazard_by_date(load_inputs(spark, folder).portfolio)


def vintage_curve_by_generation(spark: SparkSession, folder: str) -> DataFrame:
    """New-loan vintage curves by generation and months on book."""
    return loan_marts.vintage_curves(load_inputs(spark, folder).portfolio)


# -- dashboard views -------------------------------------------------------------

def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Headline cards: latest value, change, colour and display scaling per series."""
    i = load_inputs(spark, folder)
    cube, previous = shared_cube(i.portfolio), shared_cube(i.portfolio_prev)
    return views.kpi_cards(portfolio_marts.balances(i.portfolio, cube), portfolio_marts.npl_shares(i.portfolio, cube),
                           portfolio_marts.default_rate(i.portfolio, cube=cube),
                           portfolio_marts.build_comparison(i.portfolio, i.portfolio_prev, cube, previous))


def product_share_by_date(spark: SparkSession, folder: str, measure: str = "cnt") -> DataFrame:
    """Product-type mix per date: count or principal and share of the date total."""
    return views.product_shares(portfolio_marts.products(load_inputs(spark, folder).portfolio), measure)


def product_mix_latest(spark: SparkSession, folder: str, measure: str = "cnt") -> DataFrame:
    """Product-type mix at the latest report date."""
    return views.product_mix_latest(portfolio_marts.products(load_inputs(spark, folder).portfolio), measure)


def build_compare_series(spark: SparkSession, folder: str) -> DataFrame:
    """Default share and observation count of current and previous builds, long form."""
    i = load_inputs(spark, folder)
    return views.comparison_series(portfolio_marts.build_comparison(i.portfolio, i.portfolio_prev))


def issue_vintage_slice(spark: SparkSession, folder: str, first_year: int = 2019,
                        last_year: int = 2024) -> DataFrame:
    """Issue-vintage default curves of a range of issue years."""
    return views.issue_vintage_years(issue_marts.issues_vintage(load_inputs(spark, folder).portfolio),
                                     first_year, last_year)


def issues_by_type_slice(spark: SparkSession, folder: str, cred_type: str = "РК",
                         measure: str = "cnt") -> DataFrame:
    """Issued-loan count or amount by issue month for one product type."""
    return views.issues_of_type(issue_marts.issues_products(load_inputs(spark, folder).issues), cred_type, measure)


def vintage_slice(spark: SparkSession, folder: str, **cut) -> DataFrame:
    """Interactive vintage curve (see ``plans.views.vintage_slice`` for the cut options)."""
    return views.vintage_slice(loan_marts.vintages(_loan_base(spark, folder)), **cut)


def hazard_slice(spark: SparkSession, folder: str, **cut) -> DataFrame:
    """Interactive hazard-rate curves by report date."""
    return views.hazard_slice(loan_marts.hazard(_loan_base(spark, folder)), **cut)


def roll_rate_slice(spark: SparkSession, folder: str, **cut) -> DataFrame:
    """Interactive 0 -> 1-30 days roll-rate curve by report date."""
    return views.roll_rate_slice(loan_marts.hazard(_loan_base(spark, folder)), **cut)


def dq_results_by_color(spark: SparkSession, folder: str, color: str = "all") -> DataFrame:
    """Panel and issue rule results of one colour, or all of them."""
    i = load_inputs(spark, folder)
    return dq_summary.results_by_color(i.portfolio, i.issues, color)


def dq_color_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of rules per traffic-light colour across both suites."""
    i = load_inputs(spark, folder)
    return dq_summary.color_counts(i.portfolio, i.issues)


# -- analytics -------------------------------------------------------------------

def panel_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with missing report months inside their observed span."""
    return analytics.month_gaps(load_inputs(spark, folder).portfolio)


def build_row_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys added, removed, changed and unchanged between builds per date."""
    i = load_inputs(spark, folder)
    return analytics.build_row_diff(i.portfolio, i.portfolio_prev)


def issues_panel_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Issued loans seen in the panel, and panel loans never issued, per issue month."""
    i = load_inputs(spark, folder)
    return analytics.issues_reconciliation(i.issues, i.portfolio)


def restructured_share_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loan-months and exposure of loans restructured since 2021."""
    i = load_inputs(spark, folder)
    return analytics.restructured_share(i.portfolio, i.restruct)


def top_client_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest clients by exposure at the latest date and their share."""
    return analytics.top_clients(load_inputs(spark, folder).portfolio)


def entity_mix_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sole traders versus companies per date."""
    return analytics.entity_mix(load_inputs(spark, folder).portfolio)


def delinquency_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-month movements between delinquency buckets per date."""
    return analytics.transition_pairs(load_inputs(spark, folder).portfolio)


def delinquency_bucket_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket distribution projected twelve months ahead."""
    return analytics.bucket_projection(load_inputs(spark, folder).portfolio)


def lifetime_pd_from_hazard(spark: SparkSession, folder: str) -> DataFrame:
    """Default hazard by months on book and cumulative lifetime PD."""
    return analytics.lifetime_pd(load_inputs(spark, folder).portfolio)


def cumulative_default_by_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative default share of each generation by months on book."""
    return analytics.cumulative_default(load_inputs(spark, folder).portfolio)


def pd_calibration_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Observed default rate against mean PD per rating and date."""
    return analytics.pd_calibration(load_inputs(spark, folder).portfolio)


def pd_powerstat_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and PowerStat of PIT PD per date."""
    return analytics.pd_powerstat(load_inputs(spark, folder).portfolio)


def expected_loss_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Expected loss and loss rate per date and product type."""
    return analytics.expected_loss(load_inputs(spark, folder).portfolio)


def hazard_rates_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Roll and hazard numerators per report date, entity, restructuring, category and route."""
    i = load_inputs(spark, folder)
    return loan_marts.hazard_by_segment(i.portfolio, i.applications, i.restruct, i.product_category)


def vintage_ratio_by_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Shares 30+ and 90+ days past due over issued loans, by generation and months on book."""
    i = load_inputs(spark, folder)
    return loan_marts.vintage_ratios(i.portfolio, i.issues)


def dq_rule_hits_by_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with rows that break row-level rules: rows, breaking rows and different rules broken."""
    return dq_runner.rule_hits_by_loan(load_inputs(spark, folder).portfolio)


def rebuild_default_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One-year default outcome of performing loan-months, from the loans' own later months."""
    return loan_history.realised_default_flags(load_inputs(spark, folder).portfolio)


def default_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Default episodes of every loan: first and last month, length, exposure, outcome."""
    return loan_history.default_episodes(load_inputs(spark, folder).portfolio)


def load_applications_sql(spark: SparkSession, folder: str, sql: str = "SELECT * FROM {applications}") -> DataFrame:
    """Client applications fetched with a SQL text over the tables (names in braces), each once."""
    return applications_from_sql(spark, sql, **vars(load_inputs(spark, folder)))


def lgd_backtest_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Realised against long-run LGD per date."""
    return analytics.lgd_backtest(load_inputs(spark, folder).portfolio)


def model_monitoring_traffic_light(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic lights of PD discriminatory power and LGD deviation."""
    return analytics.model_monitoring(load_inputs(spark, folder).portfolio)


def approx_distinct_clients_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct clients and loans per date."""
    return analytics.approx_distinct_clients(load_inputs(spark, folder).portfolio)


def approx_delinq_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate days-past-due percentiles of delinquent rows per date."""
    return analytics.approx_delinquency_quantiles(load_inputs(spark, folder).portfolio)


def approx_pd_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate PIT PD percentiles per date and product type."""
    return analytics.approx_pd_quantiles(load_inputs(spark, folder).portfolio)


def pd_logistic_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Two-parameter logistic recalibration of PIT PD to realised defaults."""
    return analytics.logistic_recalibration(load_inputs(spark, folder).portfolio)


def rating_stability_by_month(spark: SparkSession, folder: str, base: date = population.BASE_MONTH) -> DataFrame:
    """Population stability index of performing loans' ratings per month, against a base month."""
    return population.rating_stability(load_inputs(spark, folder).portfolio, base)


def pd_challenger_model(spark: SparkSession, folder: str) -> DataFrame:
    """Default probabilities of later performing loans from a model of earlier months, beside the published PD."""
    return challenger.challenger_pd(load_inputs(spark, folder).portfolio)


def client_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure, worst delinquency and default state of every client and month."""
    return clients.client_months(load_inputs(spark, folder).portfolio)


def application_conversion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Credit applications and those that led to a loan, per month of application."""
    i = load_inputs(spark, folder)
    return clients.application_conversion(i.applications, i.portfolio)


def vintage_default_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Default curves of generations, continued as older ones developed at the same age."""
    return forecast.default_forecast(load_inputs(spark, folder).portfolio)


def complete_issues_table(spark: SparkSession, folder: str) -> DataFrame:
    """Issued loans, completed by loans that the panel shows from their month of issue on."""
    i = load_inputs(spark, folder)
    return issue_marts.complete_issues(i.issues, panel_store.trusted_rows(i.portfolio))


# -- storage and orchestration -------------------------------------------------------

def _name_of(folder: str) -> str:
    """Tells apart what jobs over different folders keep."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def _store(spark: SparkSession, folder: str, root: str | None) -> SnapshotStore:
    """The snapshot store at ``root``; by default the one that all jobs over ``folder`` share."""
    return SnapshotStore(spark, root or f"{shared_dir(spark)}/portmon/snapshots/{_name_of(folder)}")


def snapshot_get_or_compute(spark: SparkSession, folder: str, mart: str = "mart_npl", update: bool = False,
                            as_of: str | None = None, store: str | None = None) -> DataFrame:
    """A mart from the snapshot store (computed and stored on a miss or update), with its date."""
    return registry.get_or_compute(load_inputs(spark, folder), _store(spark, folder, store), mart, update, as_of)


def refresh_all_marts(spark: SparkSession, folder: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Rebuild and store all thirteen marts; one status row per mart."""
    return registry.refresh_all(spark, load_inputs(spark, folder), _store(spark, folder, store),
                                as_of or date.today().isoformat())


def export_marts_json(spark: SparkSession, folder: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """Write every mart's latest snapshot as JSON lines; records written per mart."""
    out = new_run_dir(spark, "json")
    return registry.export_json(spark, load_inputs(spark, folder), _store(spark, folder, store), out, as_of)


def load_portfolio_panel(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Validate the panel's report dates, store valid rows by month, quarantine the rest.

    ``table`` names the catalog table; by default ``folder`` has one of its own.
    """
    table = table or f"loan_panel_{_name_of(folder)}"
    return panel_store.load_panel(load_inputs(spark, folder).portfolio, table, f"{shared_dir(spark)}/portmon/quarantine/{table}")


def publish_clean_panel(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """One trusted row per loan and report date, published as a table; the rest is quarantined."""
    table = table or f"clean_panel_{_name_of(folder)}"
    return panel_store.publish_clean_panel(load_inputs(spark, folder).portfolio, table, f"{shared_dir(spark)}/portmon/quarantine/{table}")


def panel_build_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """All versions of panel rows over the previous and the current build, with the dates between which they held."""
    i = load_inputs(spark, folder)
    table = table or f"panel_history_{_name_of(folder)}"
    for build, delivered in ((i.portfolio_prev, PREVIOUS_BUILD), (i.portfolio, CURRENT_BUILD)):
        build_history.add_build(build, table, delivered)
    return build_history.read_history(spark, table)


def dashboard_split_series(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The dashboard's charts by product type as one long table, also written as JSON lines (to ``out``)."""
    i = load_inputs(spark, folder)
    series = views.dashboard_series(portfolio_marts.products(i.portfolio), issue_marts.issues_products(i.issues))
    views.write_series_json(series, out or new_run_dir(spark, "series-json"))
    return series


# -- streams ---------------------------------------------------------------------------

def _table_stream(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, str]:
    """One table of ``folder``, a file or a folder of files, as a stream, and a fresh folder for the job's results and progress."""
    path = table_path(folder, table)
    # As a pattern, though one that only this name matches: Spark streams a single file by pattern only.
    return (panel_streams.read_landing(spark, f"{path[:-1]}[{path[-1]}]", table),
            new_run_dir(spark, f"stream-{table}"))


def stream_mart_npl(spark: SparkSession, folder: str) -> DataFrame:
    """Running past-due shares per report date, kept while panel rows arrive."""
    panel, run = _table_stream(spark, folder, "portfolio")
    return panel_streams.run_npl(panel, f"{run}/result", f"{run}/checkpoint")


def stream_mart_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Running balance totals per report date."""
    panel, run = _table_stream(spark, folder, "portfolio")
    return panel_streams.run_balances(panel, f"{run}/result", f"{run}/checkpoint")


def stream_dq_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts and colours of the row-level data-quality rules."""
    panel, run = _table_stream(spark, folder, "portfolio")
    return panel_streams.run_row_rules(panel, f"{run}/result", f"{run}/checkpoint")


def stream_portfolio_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving panel rows stored by month or quarantined, exactly once; rows by outcome."""
    panel, run = _table_stream(spark, folder, "portfolio")
    return panel_streams.run_ingest(panel, f"{run}/panel", f"{run}/quarantine", f"{run}/checkpoint")


def stream_application_route(spark: SparkSession, folder: str) -> DataFrame:
    """Application route of every loan, kept while client applications arrive."""
    applications, run = _table_stream(spark, folder, "applications")
    return panel_streams.run_application_route(applications, load_inputs(spark, folder).portfolio,
                                               f"{run}/result", f"{run}/checkpoint")
