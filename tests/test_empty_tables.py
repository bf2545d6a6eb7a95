"""Test that every query handles empty input tables and returns the schema that downstream consumers expect."""

import pytest

from offerlake.catalog import discover_queries
from offerlake.schemas import TABLES
from tests.builders import write_parquet
from tests.compare import collect_rows
from tests.result_columns import RESULT_COLUMNS


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_parquet(tables_dir / f"{name}.parquet", [], schema)
    return str(tables_dir)


@pytest.mark.parametrize("name", discover_queries())
def test_empty_input_returns_expected_schema_and_row_count(spark, empty_tables, name):
    result_df = discover_queries()[name](spark, empty_tables)
    assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
        RESULT_COLUMNS[name].split()
    )
    assert len(collect_rows(result_df)) == (1 if name == "validate_last_24h" else 0)
