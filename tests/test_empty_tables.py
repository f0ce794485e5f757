"""All queries succeed on empty input, except those that require feed files for specific dates."""

import pytest

from evenbooks.catalog import all_queries
from evenbooks.errors import MissingFeedError

QUERIES_REQUIRING_FILES = [
    "backfill_files_to_reports",
    "daily_close",
    "resume_stopped_backfill",
]
FIXED_ROW_COUNTS = {"write_counts": 1, "reset_tables": 7}


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "query", [name for name in all_queries() if name not in QUERIES_REQUIRING_FILES]
)
def test_query_runs_on_empty_tables(query_results, query, tables):
    assert query_results(query, tables).num_rows == FIXED_ROW_COUNTS.get(query, 0)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", QUERIES_REQUIRING_FILES)
def test_date_range_query_reports_missing_feed_files(query_results, query, tables):
    with pytest.raises(MissingFeedError, match="SCTEF_2025-10-31.csv"):
        query_results(query, tables)
