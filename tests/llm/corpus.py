"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.llm import queries
from offerlake.specs import spec_sql
from tests.compare import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"


def table(spark, rows, schema_ddl=DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples via Arrow, so reading it does not require a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def random_words(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_query_matches_sql(spark, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(spec_sql(query_name)).to_arrow_table()
    df = getattr(queries, query_name)(spark, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected.to_pylist())
