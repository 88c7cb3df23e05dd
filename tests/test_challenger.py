"""The challenger model on months that it has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from portmon import queries
from portmon.plans.challenger import challenger_pd
from portmon.sources.tables import load_inputs


def test_better_than_a_constant_rate_later(spark, sf001):
    scored = queries.pd_challenger_model(spark, sf001)
    assert scored.filter("challenger_pd is null or challenger_pd not between 0 and 1").count() == 0
    panel = load_inputs(spark, sf001).portfolio
    first = scored.agg(F.min("report_dt")).first()[0]
    rate = panel.filter(F.col("cur_default") == 0).filter(F.col("report_dt") < first).agg(F.avg("default_in_1y_flag")).first()[0]
    y = F.col("default_in_1y_flag")
    loss = lambda p: F.avg(-y * F.log(p) - (1 - y) * F.log(1 - p))
    model, constant = scored.filter(y.isNotNull()).agg(loss(F.col("challenger_pd")), loss(F.lit(rate))).first()
    assert model < 0.95 * constant


def test_nothing_to_learn_from(spark, sf001):
    panel = load_inputs(spark, sf001).portfolio
    assert challenger_pd(panel.limit(0)).count() == 0
    late = challenger_pd(panel.filter("report_dt >= '2024-06-01' and report_dt < '2025'"))
    assert late.count() > 0 and late.filter("challenger_pd is not null").count() == 0
