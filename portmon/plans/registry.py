"""The thirteen published marts, and jobs that rebuild, store and export them."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from portmon.plans import issues as issue_marts
from portmon.plans import loan_base as loan_marts
from portmon.plans import portfolio as portfolio_marts
from portmon.quality import rules as dq_rules
from portmon.quality import runner as dq_runner
from portmon.plans.panel_cube import shared_cube
from portmon.session import job_tables, materialise
from portmon.sources.snapshots import SnapshotStore
from portmon.sources.tables import PanelInputs

log = logging.getLogger(__name__)


def _loan_base(i: PanelInputs) -> DataFrame:
    return loan_marts.loan_base(i.portfolio, i.issues, i.applications, i.restruct, i.product_category)


# Columns of the loan base that the vintage and hazard marts read.
SHARED_BASE_COLUMNS = ["agr_cred_id", "ym", "report_dt", "signed_dt", "generation", "mob", "IP", "restruct",
                       "category_code", "route", "clear_agr_cred", "gen_summ", "summ", "cur_default",
                       "delinq_days", "balance", "dpd1", "dpd30", "dpd60", "dpd90"]


def shared_loan_base(i: PanelInputs) -> DataFrame:
    """The loan base narrowed to what vintages and hazard need; for a large
    panel written once to the shared folder so both marts read it instead of
    each re-running the joins."""
    return materialise(_loan_base(i).select(*SHARED_BASE_COLUMNS), "loan-base")


class Shared:
    """Intermediates several marts read, each built once on first use:
    the panel cube (per-date marts) and the narrowed loan base (vintages and
    hazard). Safe to use from several threads."""

    def __init__(self, inputs: PanelInputs, reuse: bool = True):
        self.inputs = inputs
        self.reuse = reuse
        self._lock = threading.Lock()
        self._built: dict[str, DataFrame] = {}

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not self.reuse:
            return build()
        with self._lock:
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    def cube(self) -> DataFrame | None:
        return self._once("cube", lambda: shared_cube(self.inputs.portfolio)) if self.reuse else None

    def previous_cube(self) -> DataFrame | None:
        return self._once("previous_cube", lambda: shared_cube(self.inputs.portfolio_prev)) if self.reuse else None

    def loan_base(self) -> DataFrame:
        return self._once("loan_base", lambda: shared_loan_base(self.inputs))


# mart name -> how to compute it from the inputs (and the shared intermediates)
MARTS: dict[str, Callable[[PanelInputs, Shared], DataFrame]] = {
    "mart_risk_metrics": lambda i, s: portfolio_marts.risk_metrics(i.portfolio, s.cube()),
    "mart_risk_products": lambda i, s: portfolio_marts.risk_by_product(i.portfolio, s.cube()),
    "mart_balances": lambda i, s: portfolio_marts.balances(i.portfolio, s.cube()),
    "mart_products": lambda i, s: portfolio_marts.products(i.portfolio, s.cube()),
    "mart_issues_products": lambda i, s: issue_marts.issues_products(i.issues),
    "mart_issues_vintage": lambda i, s: issue_marts.issues_vintage(i.portfolio),
    "mart_npl": lambda i, s: portfolio_marts.npl_shares(i.portfolio, s.cube()),
    "mart_dr": lambda i, s: portfolio_marts.default_rate(i.portfolio, cube=s.cube()),
    "mart_dqa_portfolio": lambda i, s: dq_runner.run_rules(i.portfolio, dq_rules.PORTFOLIO_RULES),
    "mart_dqa_issues": lambda i, s: issue_marts.issues_quality(i.issues),
    "mart_dqa_comparison": lambda i, s: portfolio_marts.build_comparison(
        i.portfolio, i.portfolio_prev, s.cube(), s.previous_cube()),
    "mart_vintages": lambda i, s: loan_marts.vintages(s.loan_base()),
    "mart_hazard": lambda i, s: loan_marts.hazard(s.loan_base()),
}


def compute(inputs: PanelInputs, mart: str) -> DataFrame:
    """One mart on its own (no shared intermediates)."""
    return MARTS[mart](inputs, Shared(inputs, reuse=False))


def _side_by_side(job: Callable[[str], tuple], threads: int) -> list[tuple]:
    """Run a job for every mart in several threads that share the caller's context."""
    context = copy_context()
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        return list(pool.map(lambda mart: context.copy().run(job, mart), MARTS))


def refresh_all(spark: SparkSession, inputs: PanelInputs, store: SnapshotStore,
                as_of: date | str, parallel_jobs: int = 4) -> DataFrame:
    """Clear the store, rebuild every mart and store it under ``as_of``.

    Marts are submitted from ``parallel_jobs`` threads, so Spark runs several
    small jobs side by side instead of one after another. The per-date marts
    roll up one panel cube and vintages and hazard share one narrowed loan
    base, each built once. A failing mart is reported with ``ok = false`` and
    does not stop the others. Returns (mart, ok, rows) with rows counted from
    the stored data.
    """
    store.clear()
    shared = Shared(inputs)

    def rebuild(name: str) -> tuple[str, bool, int | None]:
        try:
            store.write(name, MARTS[name](inputs, shared), as_of)
            return name, True, store.read(name, date.fromisoformat(str(as_of))).count()
        except Exception:
            log.exception("%s could not be rebuilt", name)
            return name, False, None

    with job_tables(spark):
        status = _side_by_side(rebuild, parallel_jobs)
    return spark.createDataFrame(status, "mart string, ok boolean, rows bigint")


def get_or_compute(inputs: PanelInputs, store: SnapshotStore, mart: str, update: bool = False,
                   as_of: date | str | None = None) -> DataFrame:
    """A mart from the store, computed and stored when missing or on ``update``."""
    if mart not in MARTS:
        raise KeyError(f"unknown mart {mart!r}")
    with job_tables(store.spark):
        return store.get_or_compute(mart, lambda: compute(inputs, mart), update, as_of)


def export_json(spark: SparkSession, inputs: PanelInputs, store: SnapshotStore, out_dir: str,
                as_of: date | str | None = None, parallel_jobs: int = 4) -> DataFrame:
    """Write the latest snapshot of every mart as JSON lines under ``out_dir/<mart>``.

    Missing snapshots are computed first (sharing the panel cube and loan
    base). Dates are written as ``yyyy-MM-dd`` text and NULL as JSON null.
    Returns (mart, records) with records counted back from the written files.
    """
    shared = Shared(inputs)

    def export(name: str) -> tuple[str, int]:
        snap = store.get_or_compute(name, lambda: MARTS[name](inputs, shared), False, as_of)
        target = f"{out_dir.rstrip('/')}/{name}"
        (snap.drop("snapshot_date").write.mode("overwrite")
         .option("ignoreNullFields", "false")
         .option("dateFormat", "yyyy-MM-dd")
         .json(target))
        return name, spark.read.text(target).count()

    with job_tables(spark):
        counts = _side_by_side(export, parallel_jobs)
    return spark.createDataFrame(counts, "mart string, records bigint")
