"""Parse the collector's JSON logs. Plain-text and truncated lines are common and never fail a job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json_text import parse_json_object
from offerlake.functions.times import parse_zoned_time
from offerlake.sources.editions import new_edition

# Log messages emitted by the collector.
RUN_STARTED = "run started"
PAGE_READ = "page read"
PAGE_EMPTY = "page empty"
WALL_SUSPECTED = "wall suspected"
FETCH_FAILED = "fetch failed"
RUN_COMPLETE = "run complete"

_TEXT_FIELDS = ("execution_id", "message", "severity", "source")
_NUMERIC_FIELDS = ("page", "found", "new", "inserted")


def parse_log_lines(logs_df: DataFrame) -> DataFrame:
    """Parse lines into typed fields. Lines that are not JSON objects get nulls, with their raw text in `unreadable`."""
    # Filters cannot be pushed below a generator, so the explode stops them from re-parsing each line.
    fields = F.explode(
        F.array(parse_json_object("line", ("time", *_TEXT_FIELDS, *_NUMERIC_FIELDS)))
    )
    return logs_df.withColumn("fields", fields).select(
        "entry_id",
        parse_zoned_time("fields.time").alias("time"),
        *[f"fields.{name}" for name in _TEXT_FIELDS],
        *[
            F.expr(f"try_cast(fields.{name} AS bigint) AS {name}")
            for name in _NUMERIC_FIELDS
        ],
        F.when(F.isnull("fields"), F.col("line")).alias("unreadable"),
    )


def filter_run_entries(parsed_df: DataFrame) -> DataFrame:
    """Return log entries that have an execution id and a valid timestamp. Duplicates are not removed."""
    return parsed_df.filter("execution_id IS NOT NULL AND time IS NOT NULL").drop(
        "unreadable"
    )


def quarantine_unreadable_lines(parsed_df: DataFrame, path: str) -> None:
    unreadable_df = parsed_df.filter("unreadable IS NOT NULL").selectExpr(
        "entry_id", "unreadable AS line"
    )
    with new_edition(parsed_df.sparkSession, path) as output_path:
        unreadable_df.distinct().write.parquet(output_path)
