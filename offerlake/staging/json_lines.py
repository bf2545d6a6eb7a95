"""Read and write offers as JSON Lines, preserving exact decimals, nulls and microsecond precision."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.columns import any_of
from offerlake.functions.json_text import (
    parse_json_object,
    mark_numbers,
    strip_number_marker,
    is_marked_number,
)
from offerlake.functions.text import has_text
from offerlake.functions.times import parse_zoned_time
from offerlake.operators.ranking import drop_copies
from offerlake.schemas import LINE_ID, MONEY, OFFER, required_names
from offerlake.sources.editions import new_edition, replacing_partitions

_MONEY_FIELDS = [field.name for field in OFFER if field.dataType == MONEY]
_MONEY_TEXT = r"\A[0-9]{1,16}(\.[0-9]{1,2})?\z"

# By default, Spark omits null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def json_fields() -> list[Column]:
    """Return the offer columns for JSON output. Money is cast to string, since most readers parse numbers as floats."""
    return [
        F.col(name).cast("string").alias(name) if name in _MONEY_FIELDS else F.col(name)
        for name in OFFER.names
    ]


def write_offers_json(offers_df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines with one `run=ID` partition per run. A rerun overwrites only its own partitions."""
    output_df = offers_df.select(
        *json_fields(), F.col("execution_id").alias("run")
    ).hint("rebalance", "run")
    with replacing_partitions(offers_df.sparkSession, path, "run") as output_path:
        output_df.write.partitionBy("run").options(**JSON_OPTIONS).json(output_path)


def parse_offer_lines(lines_df: DataFrame) -> DataFrame:
    """Parse and validate each `line` against the offer schema, skipping blank lines.

    Adds `problem` (malformed, missing_field, bad_value or null) and, for valid lines, the typed `offer`
    struct. Values are used as provided and never recomputed.
    """
    raw = {name: F.col(f"fields.{name}") for name in OFFER.names}
    values = {name: strip_number_marker(value) for name, value in raw.items()}
    validated = {
        name: F.when(values[name].rlike(_MONEY_TEXT), values[name].try_cast(MONEY))
        for name in _MONEY_FIELDS
    }
    validated["collected_at"] = parse_zoned_time(raw["collected_at"])
    validated["discount_percent"] = F.when(
        is_marked_number(raw["discount_percent"]),
        values["discount_percent"].try_cast("double"),
    )
    offer = F.struct(
        *[value.alias(name) for name, value in (values | validated).items()]
    )

    validation_error = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(
            any_of([raw[name].isNull() for name in required_names(OFFER)]),
            "missing_field",
        )
        .when(
            any_of(
                [
                    raw[name].isNotNull() & F.isnull(f"offer.{name}")
                    for name in validated
                ]
            ),
            "bad_value",
        )
    )
    return (
        lines_df.filter(has_text("line"))
        .withColumn("fields", parse_json_object(mark_numbers("line"), OFFER.names))
        .withColumn("offer", offer)
        .withColumn("problem", validation_error)
        .select(
            *lines_df.columns,
            "problem",
            F.when(F.isnull("problem"), F.col("offer")).alias("offer"),
        )
    )


def read_offers_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or directory tree, returning each `line` with its `problem` or parsed `offer`."""
    return parse_offer_lines(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).toDF("line")
    )


def load_batches(lines_df: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate staged lines. Only invalid lines keep their raw text."""
    parsed_df = parse_offer_lines(lines_df.select(*LINE_ID, "run_ts", "line"))
    return parsed_df.withColumn(
        "line", F.when(F.isnotnull("problem"), F.col("line"))
    ).transform(drop_copies, LINE_ID)


def quarantine_lines(parsed_df: DataFrame, path: str) -> None:
    """Write invalid lines to quarantine with their raw text and validation error."""
    invalid_df = parsed_df.filter("problem IS NOT NULL").select(
        *LINE_ID, "problem", "line"
    )
    with new_edition(parsed_df.sparkSession, path) as output_path:
        invalid_df.write.parquet(output_path)
