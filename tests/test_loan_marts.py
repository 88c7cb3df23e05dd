"""The loan base and its marts and slices against reference SQL in the plain join form."""

from __future__ import annotations

import pytest

from portmon import queries
from portmon.oracles import hazard_sql, loan_base_sql, vintages_sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [("mart_loan_base", loan_base_sql), ("mart_vintages", vintages_sql), ("mart_hazard", hazard_sql)])
def test_all_columns(spark, table_dir, job, sql):
    assert_same_rows(getattr(queries, job)(spark, table_dir), sql(), table_dir)


CUT = {"categories": [2, 3, 4, 11], "entity": "IP", "route": "gray", "restruct": "no", "start": "2020-06-30", "end": "2024-03-31"}
SAME_CUT = "category IN (2, 3, 4, 11) AND IP = 1 AND route = 0 AND restruct IS NULL AND report_dt BETWEEN DATE '2020-06-30' AND DATE '2024-03-31'"


@pytest.mark.parametrize("cut, condition", [({}, "true"), (CUT, SAME_CUT)])
def test_slices_of_the_hazard_mart(spark, sf001, cut, condition):
    rates = lambda columns: f"""SELECT report_dt, sum(balance_denom) AS balance_denom, {columns}
        FROM ({hazard_sql()}) WHERE {condition} GROUP BY report_dt"""
    share = lambda name: f"sum({name}) / nullif(sum(balance_denom), 0)"
    assert_same_rows(queries.hazard_slice(spark, sf001, **cut),
                     rates(f"{share('hazard_30_2')} AS hazard_30, {share('hazard_60_3')} AS hazard_60, {share('hazard_90_4')} AS hazard_90"), sf001)
    assert_same_rows(queries.roll_rate_slice(spark, sf001, **cut), rates(f"{share('rol_1_1')} AS roll_rate"), sf001)
