"""Marts with a fixed result, checked against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from portmon import queries
from portmon.oracles import ORACLE_FILES, oracle_sql_text
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_query_matches_reference_sql(spark, table_dir, name):
    df = getattr(queries, name)(spark, table_dir)
    assert_same_rows(df, oracle_sql_text(name), table_dir)
