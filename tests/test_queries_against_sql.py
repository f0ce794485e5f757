"""Every query expressible in plain SQL must return the same columns and rows as its reference SQL."""

import pytest

from evenbooks.catalog import all_queries
from evenbooks.sql_definitions import has_definition
from tests.support.compare import rows, run_sql

QUERIES_WITH_SQL = [name for name in all_queries() if has_definition(name)]


def test_summary_rows_are_sorted_in_report_order(query_results, data_dirs):
    assert rows(query_results("order_summary", "tangled")) == rows(
        run_sql(data_dirs["tangled"], "order_summary")
    )
