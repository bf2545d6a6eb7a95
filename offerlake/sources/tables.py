"""Read Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.schemas import TIMESTAMP, TABLES, required_names


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Return the table path as a glob, the only form a streaming source accepts for both files and directories."""
    return f"{data_dir}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in `TABLES` from the file or directory `NAME.parquet` in `data_dir`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def require_timezone_aware(schema: StructType, time_col: str = "collected_at") -> None:
    """Raise ValueError unless the column is a timezone-aware timestamp. Naive timestamps and strings are rejected."""
    if schema[time_col].dataType != TIMESTAMP:
        raise ValueError(
            f"{time_col} must be a time with a zone, not {schema[time_col].dataType.simpleString()}"
        )


def read_landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files landed by a collector, failing if their collection timestamps are not timezone-aware.

    The check infers the schema from one file's footer, since a declared schema would silently assume UTC.
    """
    require_timezone_aware(spark.read.parquet(path).schema)
    return spark.read.schema(schema).parquet(path)


def enforce_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail the job on a null in a required column, since Spark's file formats ignore NOT NULL."""
    return df.withColumns(
        {
            name: F.expr(
                f"coalesce({name}, raise_error('null in required column {name}'))"
            )
            for name in required_names(schema)
        }
    )
