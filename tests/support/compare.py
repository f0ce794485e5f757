"""Helpers for comparing query results as multisets of rows."""

from collections import Counter, namedtuple

import duckdb
import pyarrow as pa

from evenbooks.sources.tables import TABLE_SCHEMAS
from evenbooks.sql_definitions import load_definition


def run_sql(
    data_dir: str, name: str, outer_query: str = "SELECT * FROM {}"
) -> pa.Table:
    """Run a SQL definition in DuckDB on the tables in ``data_dir``, optionally wrapped in ``outer_query``."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(
            conn.sql(outer_query.replace("{}", f"({load_definition(name)})"))
        )


def rows(result) -> list:
    """Collect the rows of a DataFrame or Arrow table as named tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


def to_multiset(result) -> Counter:
    """Count the occurrences of each row, rounding floats to 12 significant digits."""
    result_rows = result if isinstance(result, list) else rows(result)
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row)
        for row in result_rows
    )


def assert_same_rows(actual, expected) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}; missing: {list(expected_rows - actual_rows)[:3]}"


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
