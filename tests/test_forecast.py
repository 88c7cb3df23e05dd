"""Continued default curves against a plain calculation."""

from __future__ import annotations

from portmon import queries
from portmon.plans.analytics import cumulative_default
from portmon.sources.tables import load_inputs


def test_forecast_against_plain_rates(spark, table_dir):
    panel = load_inputs(spark, table_dir).portfolio
    curves = {(r["generation"], r["mob"]): r for r in cumulative_default(panel).collect()}
    latest = {r["generation"] for r in panel.where("report_dt = '2024-12-31' and agr_cred_id is not null and try_to_date(signed_dt) is not null")
              .select("generation").distinct().collect()}
    rate = {}
    for mob in {m for _, m in curves}:
        pairs = [(r, curves[g, mob - 1]) for (g, m), r in curves.items() if m == mob and (g, mob - 1) in curves]
        room = sum(a["loans"] - b["defaulted"] for a, b in pairs)
        if room:
            rate[mob] = sum(a["defaulted"] - b["defaulted"] for a, b in pairs) / room
    expected = {key: (True, r["cum_default_rate"]) for key, r in curves.items()}
    for generation in latest:
        mob = max((m for g, m in curves if g == generation), default=None)
        value = mob is not None and curves[generation, mob]["cum_default_rate"]
        while mob is not None and (mob := mob + 1) in rate:
            value = 1 - (1 - value) * (1 - rate[mob])
            expected[generation, mob] = (False, value)
    found = {(r["generation"], r["mob"]): (r["observed"], r["cum_default_rate"]) for r in queries.vintage_default_forecast(spark, table_dir).collect()}
    assert found.keys() == expected.keys() and sum(not x[0] for x in found.values()) > 0
    assert all(found[k][0] == x[0] and abs(found[k][1] - x[1]) < 1e-12 for k, x in expected.items())
