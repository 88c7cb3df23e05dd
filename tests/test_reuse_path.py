"""Large-input path: intermediates written once give the same results."""

from __future__ import annotations

from portmon import queries, session
from portmon.oracles import oracle_sql_text
from tests.oracle import assert_same_rows


def test_written_intermediates_give_the_same_results(spark, odd, monkeypatch):
    for name in ("dq_qt3_default_pairs", "dq_qt58_flag_without_default", "dq_qt5_duplicate_keys",
                 "pd_powerstat_by_date"):
        assert_same_rows(getattr(queries, name)(spark, odd), oracle_sql_text(name), odd)
    status = queries.refresh_all_marts(spark, odd, "2024-03-01").collect()
    assert len(status) == 13 and all(r["ok"] for r in status)
