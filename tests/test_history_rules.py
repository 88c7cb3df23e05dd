"""History rules on small hand-built panels, checked against brute force.

The panels include NULL ids, repeated rows, two rows on one date, a gap month,
an off-month-end date and a malformed date: the cases where a set-based
rewrite can drift from the pairwise definition.
"""

from __future__ import annotations

import calendar
import random
from datetime import date

import pytest

from portmon.quality import rules as R
from portmon.quality import runner
from portmon.sources import schemas

DATES = ["2023-01-31", "2023-02-28", "2023-03-31", "2023-04-30", "2023-05-31", "2023-06-30", "2023-07-31",
         "2023-08-31", "2023-09-30", "2023-10-31", "2023-11-30", "2023-12-31", "2024-01-31", "2024-02-29",
         "2024-03-15", "2024-03-31", "2024-06-31", None]


def _months_between(x: date, y: date) -> float:
    last_x = x.day == calendar.monthrange(x.year, x.month)[1]
    last_y = y.day == calendar.monthrange(y.year, y.month)[1]
    whole = 12 * (x.year - y.year) + (x.month - y.month)
    if x.day == y.day or (last_x and last_y):
        return float(whole)
    return round(whole + (x.day - y.day) / 31, 8)


def _parse(text):
    try:
        return date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def random_panel(seed: int, n: int = 160):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        loan = rnd.choice([1, 2, 3, None])
        dd = rnd.choice([0, 0, 10, 40, 95, None])
        rows.append(dict(
            report_dt=rnd.choice(DATES), agr_cred_id=loan, eks_src_id=rnd.choice([7, 8]),
            cur_default=rnd.choice([0, 0, 1, None]), default_in_1y_flag=rnd.choice([0, 1, None]),
            balance_at_report_dt=rnd.choice([None, 100, 200]), delinq_days=dd,
            cash_flow=rnd.choice([0.0, 5.0, None]), cash_flow_disc=rnd.choice([0.0, 4.0])))
    rows += rows[:10]  # exact repeats
    return rows


def _frame(spark, rows):
    full = [{name: r.get(name) for name in schemas.PORTFOLIO.names} for r in rows]
    from decimal import Decimal
    for r in full:
        if r["balance_at_report_dt"] is not None:
            r["balance_at_report_dt"] = Decimal(r["balance_at_report_dt"])
        if r["TABLE_SIGNATURE"] is None:
            r["TABLE_SIGNATURE"] = "build 2025-01-14"
    return spark.createDataFrame(full, schemas.PORTFOLIO)


def brute_force(rows):
    dated = [(r, _parse(r["report_dt"])) for r in rows]
    qt3 = 0
    groups = {}
    for a, ad in dated:
        for b, bd in dated:
            if a["agr_cred_id"] is None or a["agr_cred_id"] != b["agr_cred_id"] or ad is None or bd is None:
                continue
            gap = _months_between(bd, ad)
            if not (0 < gap <= 12):
                continue
            if a["cur_default"] == 0 and b["cur_default"] == 1 and a["default_in_1y_flag"] == 0:
                qt3 += 1
            if a["default_in_1y_flag"] == 1:
                groups.setdefault((a["agr_cred_id"], a["report_dt"]), []).append(b["cur_default"])
    qt58 = sum(1 for v in groups.values()
               if len([x for x in v if x is not None]) > 11 and max([x for x in v if x is not None], default=None) == 0)

    def key(r):
        order = [r["report_dt"], r["eks_src_id"], r["balance_at_report_dt"], r["delinq_days"], r["cash_flow"],
                 r["cash_flow_disc"]]
        return [(v is not None, v if v is not None else 0) for v in order]
    by_loan = {}
    for r in rows:
        by_loan.setdefault(r["agr_cred_id"], []).append(r)
    qt54 = qt55 = qt59 = 0
    for loan_rows in by_loan.values():
        loan_rows = sorted(loan_rows, key=key)
        for prev, cur in zip(loan_rows, loan_rows[1:]):
            same = cur["balance_at_report_dt"] is not None and cur["balance_at_report_dt"] == prev["balance_at_report_dt"]
            qt54 += bool(same and (cur["cash_flow"] or 0) > 0)
            qt55 += bool(same and (cur["cash_flow_disc"] or 0) > 0)
            d1, d0 = _parse(cur["report_dt"]), _parse(prev["report_dt"])
            if None not in (d1, d0, cur["delinq_days"], prev["delinq_days"]):
                qt59 += cur["delinq_days"] - prev["delinq_days"] > (d1 - d0).days
    keys = {}
    for r in rows:
        keys[(r["report_dt"], r["agr_cred_id"])] = keys.get((r["report_dt"], r["agr_cred_id"]), 0) + 1
    qt5 = sum(1 for c in keys.values() if c > 1)
    return {"qt3": qt3, "qt58": qt58, "qt54": qt54, "qt55": qt55, "qt59": qt59, "qt5": qt5}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_history_rules_match_brute_force(spark, seed):
    rows = random_panel(seed)
    df = _frame(spark, rows)
    got = {r["rule_id"]: r["value"] for r in
           runner.results(df, R.rules_by_ids("qt3", "qt58", "qt54", "qt55", "qt59", "qt5")).collect()}
    expected = brute_force(rows)
    assert got == {k: float(v) for k, v in expected.items()}


def test_flag_without_default_fires_on_a_full_clean_year(spark):
    rows = [dict(report_dt=f"2023-{m:02d}-{calendar.monthrange(2023, m)[1]:02d}", agr_cred_id=5, eks_src_id=1,
                 cur_default=0, default_in_1y_flag=0) for m in range(1, 13)]
    rows += [dict(report_dt="2024-01-31", agr_cred_id=5, eks_src_id=1, cur_default=0, default_in_1y_flag=0)]
    rows[0]["default_in_1y_flag"] = 1
    got = runner.results(_frame(spark, rows), R.rules_by_ids("qt58")).first()
    assert got["value"] == 1.0 and got["color"] == "red"


def test_missing_column_is_skipped_not_failed(spark):
    rows = [dict(report_dt="2023-01-31", agr_cred_id=1, eks_src_id=1, cur_default=0)]
    df = _frame(spark, rows).drop("pd_rwa")
    result = {r["rule_id"]: r for r in runner.run_rules(df, R.PORTFOLIO_RULES).collect()}
    assert result["qt43"]["status"] == "skipped" and result["qt43"]["value"] is None
    assert result["qt44"]["status"] == "skipped"
    assert result["qt1"]["status"] == "ok"


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_previous_row_scan_is_exact_across_partition_borders(spark, partitions):
    from portmon.quality.previous_row import previous_row_hits
    rows = random_panel(7, n=220)
    got = previous_row_hits(_frame(spark, rows), partitions).first().asDict()
    expected = brute_force(rows)
    assert got == {k: expected[k] for k in ("qt54", "qt55", "qt59")}


def test_previous_row_scan_splits_a_group_of_copies(spark):
    from portmon.quality.previous_row import previous_row_hits
    # 300 copies of one row plus two neighbours: every copy after the first repeats the balance.
    row = dict(report_dt="2023-05-31", agr_cred_id=None, eks_src_id=7, balance_at_report_dt=100,
               delinq_days=10, cash_flow=5.0, cash_flow_disc=0.0)
    rows = [dict(row, report_dt="2023-04-30", delinq_days=0)] + [row] * 300 + [dict(row, report_dt="2023-06-30")]
    got = previous_row_hits(_frame(spark, rows), 16).first().asDict()
    expected = brute_force(rows)
    assert got == {k: expected[k] for k in ("qt54", "qt55", "qt59")}
    assert got["qt54"] == 301
