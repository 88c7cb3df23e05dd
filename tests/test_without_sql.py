"""Queries whose result has no plain SQL twin: checked against exact or
brute-force computations of the same definition."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from portmon import queries
from portmon.plans import analytics


def _portfolio(spark, folder):
    from portmon.sources.tables import load_inputs
    return load_inputs(spark, folder).portfolio


def test_approx_distinct_within_five_percent(spark, table_dir):
    approx = {r["report_dt"]: r for r in queries.approx_distinct_clients_by_date(spark, table_dir).collect()}
    exact = (_portfolio(spark, table_dir).groupBy("report_dt")
             .agg(F.count_distinct("inn").alias("c"), F.count_distinct("agr_cred_id").alias("l")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[r["report_dt"]]
        assert abs(got["clients"] - r["c"]) <= 0.05 * r["c"]
        assert abs(got["loans"] - r["l"]) <= 0.05 * r["l"]


def _within_rank(values, v, q):
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_approx_delinquency_quantiles_within_rank_error(spark, table_dir):
    rows = _portfolio(spark, table_dir).where(F.col("delinq_days") > 0).select("report_dt", "delinq_days").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["report_dt"]].append(r["delinq_days"])
    result = queries.approx_delinq_quantiles(spark, table_dir).collect()
    assert len(result) == len(groups)
    for r in result:
        vals = groups[r["report_dt"]]
        assert r["n"] == len(vals)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(vals, r[name], q), (r, name)


def test_approx_pd_quantiles_within_rank_error(spark, table_dir):
    rows = _portfolio(spark, table_dir).where(F.col("pd_pit").isNotNull()) \
        .select("report_dt", "cred_type", "pd_pit").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["report_dt"], r["cred_type"])].append(r["pd_pit"])
    result = queries.approx_pd_quantiles_by_type(spark, table_dir).collect()
    assert len(result) == len(groups)
    for r in result:
        vals = groups[(r["report_dt"], r["cred_type"])]
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _within_rank(vals, r[name], q)


def test_logistic_recalibration_is_the_likelihood_maximum(spark, table_dir):
    got = queries.pd_logistic_recalibration(spark, table_dir).first()
    rows = (_portfolio(spark, table_dir)
            .where((F.col("cur_default") == 0) & F.col("default_in_1y_flag").isin(0, 1)
                   & (F.col("pd_pit") > 0) & (F.col("pd_pit") < 1))
            .select("pd_pit", "default_in_1y_flag").collect())
    x = np.array([math.log(r[0] / (1 - r[0])) for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    assert got["n"] == len(rows)
    assert got["base_rate"] == pytest.approx(y.mean())
    a, b = 0.0, 0.0
    for _ in range(100):  # plain Newton iterations on the full sample
        p = 1 / (1 + np.exp(-(a + b * x)))
        w = p * (1 - p)
        g = np.array([np.sum(y - p), np.sum((y - p) * x)])
        h = np.array([[np.sum(w), np.sum(w * x)], [np.sum(w * x), np.sum(w * x * x)]])
        step = np.linalg.solve(h, g)
        a, b = a + step[0], b + step[1]
    assert got["a"] == pytest.approx(a, rel=1e-4, abs=1e-6)
    assert got["b"] == pytest.approx(b, rel=1e-4, abs=1e-6)
    eta = a + b * x
    loss = np.mean(np.log1p(np.exp(-np.abs(eta))) + np.maximum(eta, 0) - y * eta)
    assert got["log_loss"] == pytest.approx(loss, rel=1e-6)


def test_logistic_recalibration_null_without_defaults(spark):
    from tests.test_history_rules import _frame
    rows = [dict(report_dt="2023-01-31", agr_cred_id=i, eks_src_id=i, cur_default=0, default_in_1y_flag=0,
                 pd_pit=0.01 * (i + 1)) for i in range(5)]
    got = analytics.logistic_recalibration(_frame(spark, rows)).first()
    assert got["n"] == 5 and got["base_rate"] == 0.0
    assert got["a"] is None and got["b"] is None and got["log_loss"] is None


def test_bucket_projection_equals_matrix_power(spark, table_dir):
    pairs = queries.delinquency_transition_matrix(spark, table_dir).collect()
    states = list(analytics.STATES)
    counts = np.zeros((6, 6))
    for r in pairs:
        if r["from_bucket"] != "unknown" and r["to_bucket"] != "unknown":
            counts[states.index(r["from_bucket"]), states.index(r["to_bucket"])] += r["pairs"]
    p = np.zeros((6, 6))
    for i in range(6):
        total = counts[i].sum()
        if i == 5 or total == 0:
            p[i, i] = 1.0
        else:
            p[i] = counts[i] / total
    rows = analytics.dated_loan_rows(_portfolio(spark, table_dir)).select("_mi", "delinq_days").collect()
    last = max(r["_mi"] for r in rows)

    def bucket(dd):
        if dd is None:
            return None
        return "0" if dd <= 0 else "1-30" if dd <= 30 else "31-60" if dd <= 60 else "61-90" if dd <= 90 else "91+"
    latest = Counter(bucket(r["delinq_days"]) for r in rows if r["_mi"] == last)
    latest.pop(None, None)
    v = np.array([latest.get(s, 0) for s in states], dtype=float)
    v = v / v.sum()
    got = {(r["horizon"], r["state"]): r["share"] for r in queries.delinquency_bucket_projection(spark, table_dir).collect()}
    assert len(got) == 12 * 6
    for h in range(1, 13):
        v = v @ p
        for i, s in enumerate(states):
            assert got[(h, s)] == pytest.approx(v[i], abs=1e-12)
        assert sum(got[(h, s)] for s in states) == pytest.approx(1.0)


def test_colour_counts_cover_all_computed_rules(spark, table_dir):
    counts = {r["color"]: r["rules"] for r in queries.dq_color_counts(spark, table_dir).collect()}
    assert set(counts) == {"red", "yellow", "green"}
    results = queries.dq_results_by_color(spark, table_dir).collect()
    assert len(results) == 59
    assert sum(counts.values()) == len(results)
    red = queries.dq_results_by_color(spark, table_dir, "red").collect()
    assert len(red) == counts["red"] and all(r["color"] == "red" for r in red)


def test_hazard_mart_adds_up_to_portfolio_hazard(spark, table_dir):
    by_date = {r["report_dt"]: r for r in queries.hazard_rates_by_date(spark, table_dir).collect()}
    mart = (queries.mart_hazard(spark, table_dir)
            .groupBy(F.col("report_dt").cast("string").alias("report_dt"))
            .agg(*[F.sum(c).alias(c) for c in ("balance_denom", "rol_1_1", "hazard_30_2", "hazard_60_3",
                                                "hazard_90_4")]).collect())
    assert len(mart) == len(by_date)
    for r in mart:
        for c in ("balance_denom", "rol_1_1", "hazard_30_2", "hazard_60_3", "hazard_90_4"):
            expected = by_date[r["report_dt"]][c]
            assert (r[c] is None and expected is None) or r[c] == pytest.approx(expected)


def test_vintage_slice_counts_match_vintage_curves(spark, table_dir):
    curves = {(r["generation"], r["mob"]): r["npl_30_count"]
              for r in queries.vintage_curve_by_generation(spark, table_dir).collect()}
    sliced = queries.vintage_slice(spark, table_dir, ratio=False, dpd=30).where(F.col("mob").isNotNull()).collect()
    got = {(r["generation"], r["mob"]): r["value"] for r in sliced}
    assert got.keys() == curves.keys()
    for k, v in curves.items():
        assert got[k] == v


def test_kpi_single_date_series_has_no_delta(spark):
    from tests.test_history_rules import _frame
    from portmon.plans import portfolio as marts
    from portmon.plans import views
    rows = [dict(report_dt="2023-01-31", agr_cred_id=1, eks_src_id=1, cur_default=0, delinq_days=0,
                 default_in_1y_flag=0)]
    panel = _frame(spark, rows)
    cards = views.kpi_cards(marts.balances(panel), marts.npl_shares(panel), marts.default_rate(panel),
                            marts.build_comparison(panel, panel)).collect()
    assert {c["card"] for c in cards} == {"total_due_debt", "total_ovr_debt", "total_due_int", "total_ovr_int",
                                          "total_balance", "total_offbalance", "npl1", "npl91",
                                          "defaults_share_curr", "defaults_share_prev", "count_curr", "count_prev"}
    assert all(c["delta"] is None and c["color"] is None for c in cards)


def test_model_monitoring_uses_latest_powerstat(spark, table_dir):
    table = {r["model"]: r for r in queries.model_monitoring_traffic_light(spark, table_dir).collect()}
    power = [r for r in queries.pd_powerstat_by_date(spark, table_dir).collect() if r["powerstat"] is not None
             and r["report_dt"] is not None and len(r["report_dt"]) == 10]
    latest = max(power, key=lambda r: r["report_dt"])
    assert table["PD PIT"]["result"] == pytest.approx(latest["powerstat"])
    assert table["PD PIT"]["traffic_light"] in ("green", "yellow", "red")


def test_segments_of_the_hazard_equal_the_hazard_mart(spark, table_dir):
    rows = lambda df: sorted(map(str, df.withColumn("report_dt", F.col("report_dt").cast("string")).collect()))
    dated = queries.mart_hazard(spark, table_dir).where(F.col("report_dt").isNotNull())
    found = queries.hazard_rates_by_segment(spark, table_dir)
    assert rows(found.select(dated.columns)) == rows(dated)


def test_rule_hits_by_loan_sum_up_the_breaking_rows(spark, table_dir):
    hits, rows = defaultdict(list), Counter(r[0] for r in _portfolio(spark, table_dir).select("agr_cred_id").collect())
    for r in queries.dq_rule_hits_rows(spark, table_dir).select("agr_cred_id", "violated_rules").collect():
        hits[r[0]].append(r[1])
    expected = {(loan, rows[loan], len(rules), len({x for y in rules for x in y})) for loan, rules in hits.items()}
    assert {tuple(r) for r in queries.dq_rule_hits_by_loan(spark, table_dir).collect()} == expected
