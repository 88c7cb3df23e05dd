"""Dashboard views on small hand-built marts."""

from __future__ import annotations

import json

from portmon.plans import views


def test_split_series_orders_one_line_per_split(spark):
    mart = spark.createDataFrame(
        [("2024-02-29", "РК", 3, 30.0), ("2024-01-31", "РК", 2, 20.0), ("2024-01-31", "ОВ", 1, 5.0),
         ("2024-02-29", None, 4, None)],
        "report_dt string, cred_type string, cnt bigint, sum double")
    rows = [tuple(r) for r in views.split_series(mart, "cred_type", "cnt").collect()]
    assert rows == [("2024-02-29", None, 4.0), ("2024-01-31", "ОВ", 1.0),
                    ("2024-01-31", "РК", 2.0), ("2024-02-29", "РК", 3.0)]


def test_series_as_json_with_a_line_without_type(spark, tmp_path):
    mart = spark.createDataFrame([("2024-01-31", "РК", 3, None), ("2024-01-31", None, 1, 10.0), (None, "ОВ", 2, 5.0)],
                                 "report_dt string, cred_type string, cnt bigint, sum double")
    issued = spark.createDataFrame([("2021-03-01 00:00:00", None, 2, 7.5)], "generation string, cred_type string, cnt bigint, sum double")
    series = views.dashboard_series(mart, issued)
    assert series.count() == 8
    views.write_series_json(series, f"{tmp_path}/out")
    lines = [json.loads(x["value"]) for x in spark.read.text(f"{tmp_path}/out").collect()]
    found = {(x["source"], x["measure"], x["report_dt"]): x["values"] for x in lines}
    assert found == {("portfolio", "cnt", "2024-01-31"): {"РК": 3.0, "empty": 1.0}, ("portfolio", "sum", "2024-01-31"): {"РК": None, "empty": 10.0},
                     ("portfolio", "cnt", None): {"ОВ": 2.0}, ("portfolio", "sum", None): {"ОВ": 5.0},
                     ("issues", "cnt", "2021-03-01 00:00:00"): {"empty": 2.0}, ("issues", "sum", "2021-03-01 00:00:00"): {"empty": 7.5}}


def test_issue_marts_on_report_axis(spark):
    mart = spark.createDataFrame([("2021-03-01 00:00:00", "РК", 2, 10.0)],
                                 "generation string, cred_type string, cnt bigint, sum double")
    row = views.issues_on_report_axis(mart).first()
    assert row["report_dt"] == row["generation"]


def test_product_shares_sum_to_one_and_skip_nulls(spark):
    mart = spark.createDataFrame(
        [("2024-01-31", "РК", 3, None), ("2024-01-31", "ОВ", 1, 10.0), ("2024-01-31", None, 0, 30.0),
         ("31.01.2024", "РК", 5, 1.0)],
        "report_dt string, cred_type string, cnt bigint, sum double")
    by_cnt = {r["cred_type"]: r["share"] for r in views.product_shares(mart, "cnt").collect()}
    assert by_cnt == {"РК": 0.75, "ОВ": 0.25, None: 0.0}
    by_sum = {r["cred_type"]: r["share"] for r in views.product_shares(mart, "sum").collect()}
    assert by_sum == {"РК": None, "ОВ": 0.25, None: 0.75}


def test_slices_filter_attributes(spark):
    vintages = spark.createDataFrame(
        [("2021-01-01", 1, 1, None, 3, 1, 10.0, 100.0, 2.0, 20.0),
         ("2021-01-01", 1, 0, 1, 3, 0, 10.0, 100.0, 5.0, 50.0),
         ("2021-02-01", 2, 1, None, 4, 1, 4.0, 40.0, 1.0, 10.0)],
        "generation string, mob long, IP int, restruct int, category int, route int, gen_count double, "
        "gen_summ double, npl_30_count double, npl_30_summ double")
    got = {(r["generation"], r["mob"]): r["value"] for r in
           views.vintage_slice(vintages, categories=[3], entity="IP", route="white", restruct="no").collect()}
    assert got == {("2021-01-01", 1): 0.2}
    summed = {(r["generation"], r["mob"]): r["value"] for r in
              views.vintage_slice(vintages, count_or_sum="sum", ratio=False).collect()}
    assert summed == {("2021-01-01", 1): 70.0, ("2021-02-01", 2): 10.0}


def test_model_monitoring_levels(spark):
    from tests.test_history_rules import _frame
    from portmon.plans.analytics import model_monitoring
    # Perfectly ordered PDs (PowerStat 1) and realised LGD 0.2 above the long-run model (red).
    rows = [dict(report_dt="2023-01-31", agr_cred_id=i, eks_src_id=i, cur_default=0,
                 default_in_1y_flag=1 if i >= 8 else 0, pd_pit=0.01 * (i + 1),
                 lgd_act=0.6, lgd_monitoring_longrun=0.4) for i in range(10)]
    table = {r["model"]: r for r in model_monitoring(_frame(spark, rows)).collect()}
    assert table["PD PIT"]["result"] == 1.0 and table["PD PIT"]["traffic_light"] == "green"
    assert round(table["LGD long-run"]["result"], 9) == 0.2
    assert table["LGD long-run"]["traffic_light"] == "red"
