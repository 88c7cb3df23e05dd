"""Row-level drill-down agrees with the rule counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from portmon import queries
from portmon.quality import rules as R
from portmon.quality import runner
from portmon.sources.tables import load_inputs


def test_drill_down_reproduces_every_row_rule_count(spark, table_dir):
    hits = queries.dq_rule_hits_rows(spark, table_dir)
    per_rule = {r["rule_id"]: r["n"] for r in
                hits.select(F.explode("violated_rules").alias("rule_id")).groupBy("rule_id")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    row_rules = [r for r in R.PORTFOLIO_RULES if r.kind == R.ROW]
    counts = {r["rule_id"]: r["value"] for r in
              runner.results(load_inputs(spark, table_dir).portfolio, row_rules).collect()}
    assert {k: float(v) for k, v in per_rule.items()} == {k: v for k, v in counts.items() if v > 0}
    assert set(hits.columns) >= set(load_inputs(spark, table_dir).portfolio.columns)
    assert hits.where(F.size("violated_rules") == 0).count() == 0
