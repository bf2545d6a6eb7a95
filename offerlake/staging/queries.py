"""JSON export and load queries over the tables in a data directory. Output goes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.ranking import drop_copies
from offerlake.schemas import LINE_ID
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table
from offerlake.staging.json_lines import (
    load_batches,
    quarantine_lines,
    read_offers_json,
    write_offers_json,
)


def export_offers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged offers to JSON and read them back, adding each line's field count and raw price literal."""
    path = Scratch(spark).path("export")
    write_offers_json(
        read_table(spark, data_dir, "staged_offers").transform(drop_copies, LINE_ID),
        path,
    )
    return read_offers_json(spark, path).select(
        "offer.*",
        F.size(F.json_object_keys("line")).alias("field_count"),
        F.regexp_extract("line", '[{,]"price":([^,}]*)', 1).alias("price_json"),
    )


def load_offers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged line with its parsed offer or validation error, and quarantine the invalid lines."""
    scratch = Scratch(spark)
    parsed_df = scratch.keep(load_batches(read_table(spark, data_dir, "staged_lines")))
    quarantine_lines(parsed_df, scratch.path("quarantine"))
    return parsed_df.select(
        F.col("execution_id").alias("batch_id"), "line_no", "problem", "offer.*"
    )
