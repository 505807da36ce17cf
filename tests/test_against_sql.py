"""Check each SQL-expressible query against reference SQL on typical, edge-case and empty tables."""

import pytest

from logkiln.operators import expected_sql as operators_sql
from logkiln.operators import queries as operators
from logkiln.reports import expected_sql as reports_sql
from logkiln.reports import queries as reports
from tests.snapshots import assert_matches_sql

QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in ((operators, operators_sql), (reports, reports_sql))
    for name, query in vars(query_module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
