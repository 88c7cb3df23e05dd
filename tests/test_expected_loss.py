"""Expected loss on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

from portmon.plans import analytics


def test_expected_loss_of_rated_and_unrated_rows(spark):
    rows = [("2024-01-31", "A", 0.1, 0.5, Decimal(100), Decimal(100)),
            ("2024-01-31", "A", None, 0.5, Decimal(50), None),
            ("2024-01-31", None, 0.1, None, Decimal(70), None),
            (None, "A", 0.2, 0.5, None, None)]
    panel = spark.createDataFrame(rows, "report_dt string, cred_type string, pd_pit double, lgd_monitoring_longrun double, "
                                        "balance_at_report_dt decimal(18,2), off_balance_at_report_dt decimal(18,2)")
    found = {(r[0], r[1]): tuple(r[2:]) for r in analytics.expected_loss(panel).collect()}
    assert found == {("2024-01-31", "A"): (250.0, 200.0, 10.0, 0.05),
                     ("2024-01-31", None): (70.0, 0.0, None, None),
                     (None, "A"): (0.0, 0.0, 0.0, None)}
