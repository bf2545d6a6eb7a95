"""Helpers for comparing Spark results with reference SQL queries and expected rows computed in Python."""

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from offerlake.catalog import discover_queries
from offerlake.schemas import TABLES
from offerlake.specs import spec_sql


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_null_safe_sort_key,
    )


def table_rows(data_dir, table_name) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLES:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def _null_safe_sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert that `df` contains exactly the expected rows, ignoring row order and extra keys in `expected`."""
    columns = [
        name
        for name, dtype in sorted(df.dtypes, key=lambda column: column[1] == "double")
    ]
    actual_rows, expected_rows = (
        sorted(
            ([row[name] for name in columns] for row in rows), key=_null_safe_sort_key
        )
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        differences = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(*pair)
        }
        assert (
            not differences
        ), f"(got, wanted) = {differences} in {actual_row}; {len(actual_rows)} rows for {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def assert_matches_sql(spark, data_dir, query_name) -> None:
    df = discover_queries()[query_name](spark, str(data_dir))
    expected = run_sql(data_dir, spec_sql(query_name))
    assert not expected or df.columns == list(
        expected[0]
    ), f"{df.columns} for {list(expected[0])}"
    assert_same_rows(df, expected)
