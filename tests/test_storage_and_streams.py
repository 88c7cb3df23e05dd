"""Snapshots, refresh, export, loading and streaming: write, re-run, read back."""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from portmon import queries
from portmon.plans import analytics
from portmon.plans import portfolio as marts
from portmon.plans import registry
from portmon.plans.revisions import revision_history
from portmon.session import job_tables, materialise
from portmon.sources import build_history, panel_store, schemas
from portmon.sources.snapshots import SnapshotStore
from portmon.sources.tables import load_inputs, read_table, table_path
from portmon.streaming import panel_streams as streams
from tests.oracle import assert_same_rows
from portmon.oracles import oracle_sql_text, row_rules_sql


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="portmon-test-")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_snapshot_get_or_compute_and_update(spark, sf001):
    inputs = load_inputs(spark, sf001)
    store = SnapshotStore(spark, _scratch())
    first = registry.get_or_compute(inputs, store, "mart_npl", False, "2024-01-01")
    assert {r["snapshot_date"].isoformat() for r in first.collect()} == {"2024-01-01"}
    again = registry.get_or_compute(inputs, store, "mart_npl", False, "2024-02-01")
    assert {r["snapshot_date"].isoformat() for r in again.collect()} == {"2024-01-01"}
    updated = registry.get_or_compute(inputs, store, "mart_npl", True, "2024-02-01")
    assert {r["snapshot_date"].isoformat() for r in updated.collect()} == {"2024-02-01"}
    assert _rows(updated.drop("snapshot_date")) == _rows(marts.npl_shares(inputs.portfolio))


def test_refresh_clears_and_is_repeatable(spark, sf001):
    inputs = load_inputs(spark, sf001)
    store = SnapshotStore(spark, _scratch())
    registry.get_or_compute(inputs, store, "mart_npl", False, "2023-12-31")
    status = registry.refresh_all(spark, inputs, store, "2024-03-01").collect()
    assert len(status) == 13 and all(r["ok"] for r in status)
    assert store.latest_date("mart_npl").isoformat() == "2024-03-01"
    again = registry.refresh_all(spark, inputs, store, "2024-03-01").collect()
    assert sorted(status) == sorted(again)
    for r in status:
        assert r["rows"] == store.read(r["mart"], store.latest_date(r["mart"])).count()


def test_export_writes_one_object_per_row(spark, sf001):
    inputs = load_inputs(spark, sf001)
    store = SnapshotStore(spark, _scratch())
    out = _scratch()
    counts = {r["mart"]: r["records"] for r in registry.export_json(spark, inputs, store, out, "2024-03-01").collect()}
    assert len(counts) == 13
    assert counts["mart_npl"] == marts.npl_shares(inputs.portfolio).count()
    sample = spark.read.json(f"{out}/mart_npl").where(F.col("report_dt").isNull()).collect()
    assert len(sample) == 1  # the NULL report date group is written with a JSON null


def _table() -> str:
    return f"panel_{uuid.uuid4().hex}"


def test_load_panel_rerun_replaces(spark, odd):
    inputs, table, quarantine = load_inputs(spark, odd), _table(), f"{_scratch()}/q"
    first, second = ({r["outcome"]: r["rows"] for r in panel_store.load_panel(inputs.portfolio, table, quarantine).collect()}
                     for _ in range(2))
    assert first == second
    assert sum(first.values()) == inputs.portfolio.count()
    assert panel_store.read_panel(spark, table).count() == first["loaded"]
    assert spark.read.parquet(quarantine).count() == sum(v for k, v in first.items() if k != "loaded")


def test_load_query_replaces_what_it_stored(spark, odd):
    table = _table()
    first = _rows(queries.load_portfolio_panel(spark, odd, table))
    stored = _rows(panel_store.read_panel(spark, table))
    assert _rows(queries.load_portfolio_panel(spark, odd, table)) == first
    assert _rows(panel_store.read_panel(spark, table)) == stored


def test_upsert_month_is_idempotent(spark, sf001):
    inputs, table = load_inputs(spark, sf001), _table()
    panel_store.write_panel(inputs.portfolio_prev, table)
    other_files = {x for x in spark.table(table).inputFiles() if "2024-06-30" not in x}
    once = _rows(panel_store.upsert_month(spark, table, inputs.portfolio, "2024-06-30"))
    twice = _rows(panel_store.upsert_month(spark, table, inputs.portfolio, "2024-06-30"))
    assert once == twice
    assert {x for x in spark.table(table).inputFiles() if "2024-06-30" not in x} == other_files
    sql = """
    WITH t AS (SELECT report_dt, balance_at_report_dt FROM portfolio_prev WHERE report_dt IS DISTINCT FROM '2024-06-30'
               UNION ALL SELECT report_dt, balance_at_report_dt FROM portfolio WHERE report_dt = '2024-06-30')
    SELECT report_dt, count(*)::BIGINT AS rows, sum(balance_at_report_dt)::DOUBLE AS balance_sum FROM t GROUP BY report_dt
    """
    assert_same_rows(panel_store.month_totals(panel_store.read_panel(spark, table)), sql, sf001)


def test_delivery_without_rows_empties_the_month(spark, odd):
    inputs, table = load_inputs(spark, odd), _table()
    panel_store.write_panel(inputs.portfolio_prev, table)
    before = {r["report_dt"]: r["rows"] for r in panel_store.month_totals(panel_store.read_panel(spark, table)).collect()}
    assert before == {r["report_dt"]: r["rows"] for r in panel_store.month_totals(inputs.portfolio_prev).collect()}
    month = max(d for d in before if d and d.startswith("2023-") and len(d) == 10)
    after = {r["report_dt"]: r["rows"] for r in panel_store.upsert_month(spark, table, inputs.portfolio.limit(0), month).collect()}
    assert after == {d: n for d, n in before.items() if d != month}


def test_quarantine_keeps_earlier_deliveries(spark, odd):
    table, quarantine = _table(), f"{_scratch()}/q"
    panel = load_inputs(spark, odd).portfolio
    bad = panel.where(F.col("report_dt").isNull())
    good = panel.where(F.col("report_dt") == "2023-12-31")
    panel_store.load_panel(bad, table, quarantine)
    panel_store.load_panel(good, table, quarantine)
    assert spark.read.parquet(quarantine).count() == bad.count() > 0
    assert panel_store.read_panel(spark, table).count() == good.count()


def test_clean_panel_is_stable_and_complete(spark, odd):
    table, quarantine = _table(), f"{_scratch()}/q"
    panel = load_inputs(spark, odd).portfolio
    clean = _rows(panel_store.publish_clean_panel(panel, table, quarantine))
    aside = spark.read.parquet(quarantine)
    assert {r["reason"] for r in aside.collect()} == {"agr_cred_id_missing", "report_dt_missing", "report_dt_invalid", "rows_differ"}
    assert _rows(aside.select(*panel.columns).union(panel_store.read_panel(spark, table))) == _rows(panel.distinct())
    assert _rows(panel_store.publish_clean_panel(panel_store.read_panel(spark, table), table, quarantine)) == clean


def _moves(rows):
    """The steps of the plan that move rows between tasks."""
    return re.findall(r"Exchange (\w+)\(.*?, (\w+), \[plan_id", rows._jdf.queryExecution().executedPlan().toString())


def test_clean_panel_moves_its_rows_once(spark, odd, monkeypatch):
    monkeypatch.setattr(panel_store, "KEYED_ROWS", 1000)
    assert _moves(panel_store.trusted_rows(load_inputs(spark, odd).portfolio)) == [("rangepartitioning", "REPARTITION_BY_NUM")]


def test_build_is_moved_once_before_it_is_grouped(spark, odd, monkeypatch):
    stored = []
    monkeypatch.setattr(build_history, "replace_partitions", lambda rows, *_: stored.append(rows))
    build_history.add_build(load_inputs(spark, odd).portfolio, _table(), date(2025, 1, 14))
    assert _moves(stored[0]) == [("hashpartitioning", "REPARTITION_BY_COL")]


def test_build_difference_bounds_the_rows_of_a_task(spark, odd, monkeypatch):
    inputs = load_inputs(spark, odd)
    whole = _rows(analytics.build_row_diff(inputs.portfolio, inputs.portfolio_prev))
    monkeypatch.setattr(analytics, "DIFF_ROWS", 100, raising=False)
    divided = analytics.build_row_diff(inputs.portfolio, inputs.portfolio_prev)
    parts = -(-(inputs.portfolio.count() + inputs.portfolio_prev.count()) // 100)
    assert f"hashpartitioning(report_dt, agr_cred_id, {parts})" in re.sub(r"#\d+L?", "", divided._jdf.queryExecution().executedPlan().toString())
    assert _rows(divided) == whole


def test_panel_as_it_stood(spark, odd):
    inputs, table = load_inputs(spark, odd), _table()
    builds = {date(2024, 10, 11): inputs.portfolio_prev, date(2025, 1, 14): inputs.portfolio}
    for day, build in builds.items():
        build_history.add_build(build, table, day)
    stored = _rows(build_history.read_history(spark, table))
    for day, build in builds.items():
        assert _rows(build_history.as_of(spark, table, day)) == _rows(build.drop("TABLE_SIGNATURE").distinct())
        build_history.add_build(build, table, day)
        assert _rows(build_history.read_history(spark, table)) == stored
    assert build_history.as_of(spark, table, date(2024, 1, 1)).count() == 0


def test_jobs_that_store_results_remove_their_tables(spark, odd):
    kept = {}
    with job_tables(spark):
        table = materialise(spark.range(3), "test-job")
        assert table.count() == 3
        kept["path"] = table.inputFiles()[0].removeprefix("file:")
    assert not Path(kept["path"]).parent.exists()


def test_revisions_between_snapshots(spark):
    store = SnapshotStore(spark, _scratch())
    mart = lambda rows: spark.createDataFrame(rows, "report_dt string, npl1 double, npl91 double")
    earlier, later = date(2024, 10, 11), date(2025, 1, 14)
    store.write("mart_npl", mart([("2024-01-31", 0.1, None), (None, 0.2, 0.3)]), earlier)
    store.write("mart_npl", mart([("2024-01-31", 0.1, 0.5), ("2024-02-29", 0.4, 0.6)]), later)
    store.write("mart_dr", mart([]), earlier)
    store.write("mart_dr", mart([]), later)
    found = {tuple(r)[1:] for r in revision_history(store, earlier, later, ["mart_npl", "mart_dr"]).collect()}
    assert found == {("npl1", "2024-01-31", 0.1, 0.1), ("npl91", "2024-01-31", None, 0.5), ("npl1", None, 0.2, None),
                     ("npl91", None, 0.3, None), ("npl1", "2024-02-29", None, 0.4), ("npl91", "2024-02-29", None, 0.6)}


def test_mart_without_rows_is_stored_and_read(spark):
    store = SnapshotStore(spark, _scratch())
    store.write("mart_dr", spark.createDataFrame([], "report_dt date, dr double"), "2024-03-01")
    found = store.read("mart_dr", store.latest_date("mart_dr"))
    assert found.columns == ["report_dt", "dr", "snapshot_date"] and found.count() == 0
    store.clear()
    assert store.latest_date("mart_dr") is None


def test_refresh_read_and_export_share_one_store(spark, odd):
    root = _scratch()
    status = {r["mart"]: r["rows"] for r in queries.refresh_all_marts(spark, odd, "2024-03-01", root).collect()}
    read = queries.snapshot_get_or_compute(spark, odd, "mart_npl", as_of="2024-04-01", store=root)
    assert {str(r["snapshot_date"]) for r in read.collect()} == {"2024-03-01"}
    exported = {r["mart"]: r["records"] for r in queries.export_marts_json(spark, odd, "2024-04-01", root).collect()}
    assert exported == status
    assert str(SnapshotStore(spark, root).latest_date("mart_dr")) == "2024-03-01"


def _land(folder: str, table: str, landing: str, first: int, last: int, pieces: int = 6) -> None:
    data = pq.read_table(table_path(folder, table))
    size = -(-data.num_rows // pieces)
    Path(landing).mkdir(parents=True, exist_ok=True)
    stamp = time.time() - 1000
    for i in range(first, last):
        path = os.path.join(landing, f"piece-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        os.utime(path, (stamp + i, stamp + i))


def test_streaming_npl_survives_a_restart(spark, odd):
    run = _scratch()
    landing = f"{run}/landing"
    _land(odd, "portfolio", landing, 0, 3)
    streams.run_npl(streams.read_landing(spark, landing, files_per_batch=1), f"{run}/out", f"{run}/ck")
    _land(odd, "portfolio", landing, 3, 6)  # more files land while the job is stopped
    result = streams.run_npl(streams.read_landing(spark, landing, files_per_batch=1), f"{run}/out", f"{run}/ck")
    assert_same_rows(result, oracle_sql_text("mart_npl"), odd)


def test_streaming_balances_and_rules(spark, sf001):
    run = _scratch()
    landing = f"{run}/landing"
    _land(sf001, "portfolio", landing, 0, 6)
    assert_same_rows(streams.run_balances(streams.read_landing(spark, landing, files_per_batch=1), f"{run}/b", f"{run}/bck"),
                     oracle_sql_text("mart_balances"), sf001)
    assert_same_rows(streams.run_row_rules(streams.read_landing(spark, landing, files_per_batch=1), f"{run}/r", f"{run}/rck"), row_rules_sql(), sf001)


def test_streaming_ingest_exactly_once_across_restart(spark, sf001):
    run = _scratch()
    landing = f"{run}/landing"
    _land(sf001, "portfolio", landing, 0, 2)
    streams.run_ingest(streams.read_landing(spark, landing, files_per_batch=1), f"{run}/panel", f"{run}/q", f"{run}/ck")
    _land(sf001, "portfolio", landing, 2, 6)
    final = {r["outcome"]: r["rows"] for r in
             streams.run_ingest(streams.read_landing(spark, landing, files_per_batch=1), f"{run}/panel", f"{run}/q", f"{run}/ck").collect()}
    rerun = {r["outcome"]: r["rows"] for r in
             streams.run_ingest(streams.read_landing(spark, landing, files_per_batch=1), f"{run}/panel", f"{run}/q", f"{run}/ck").collect()}
    batch = {r["outcome"]: r["rows"] for r in queries.load_portfolio_panel(spark, sf001).collect()}
    assert final == batch == rerun


def test_streaming_application_route_matches_batch(spark, sf001):
    run = _scratch()
    landing = f"{run}/landing"
    _land(sf001, "applications", landing, 0, 6)
    portfolio = load_inputs(spark, sf001).portfolio
    got = streams.run_application_route(streams.read_landing(spark, landing, "applications", 1), portfolio, f"{run}/out", f"{run}/ck")
    assert_same_rows(got, oracle_sql_text("route_flag_per_loan"), sf001)


@pytest.mark.parametrize("job, sql", [("stream_mart_npl", "mart_npl"), ("stream_mart_balances", "mart_balances"),
                                      ("stream_application_route", "route_flag_per_loan")])
def test_whole_tables_as_streams(spark, odd, job, sql):
    assert_same_rows(getattr(queries, job)(spark, odd), oracle_sql_text(sql), odd)


def test_tables_of_several_files_as_streams(spark, odd):
    folder = _scratch()
    for table in schemas.TABLES:
        read_table(spark, table_path(odd, table), table).repartition(4).write.parquet(table_path(folder, table))
    assert_same_rows(queries.stream_mart_npl(spark, folder), oracle_sql_text("mart_npl"), odd)
    assert_same_rows(queries.stream_mart_balances(spark, folder), oracle_sql_text("mart_balances"), odd)
    assert_same_rows(queries.stream_dq_row_rules(spark, folder), row_rules_sql(), odd)
    assert_same_rows(queries.stream_application_route(spark, folder), oracle_sql_text("route_flag_per_loan"), odd)
    assert _rows(queries.stream_portfolio_ingest(spark, folder)) == _rows(queries.load_portfolio_panel(spark, odd, _table()))
