"""Daily data quality check that recently stored offers are discounted."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.money import mean_discount
from offerlake.functions.times import (
    MARKET_TIMEZONE,
    to_utc,
    timestamp_literal,
    local_time,
)


def validate_recent(
    history: DataFrame,
    as_of: datetime | None = None,
    hours: int = 24,
    zone: str = MARKET_TIMEZONE,
) -> DataFrame:
    """Return a one-row summary of rows first collected since `as_of` minus `hours`, with times local to `zone`.

    `passed` is true if every such row has a positive discount. For a stored history table, the filter on
    `collected_date` enables partition pruning.
    """
    as_of = as_of or datetime.now(UTC)
    cutoff = to_utc(as_of) - timedelta(hours=hours)
    recent = history.filter(F.col("collected_at") >= timestamp_literal(cutoff))
    if "collected_date" in history.columns:
        recent = recent.filter(F.col("collected_date") >= cutoff.date())
    return recent.agg(
        local_time(timestamp_literal(as_of), zone).alias("queried_at"),
        F.count("*").alias("row_count"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("execution_id").alias("runs"),
        F.count_distinct("source").alias("sources"),
        F.count_if(F.col("discount_percent") > 0).alias("discounted"),
        mean_discount().alias("mean_discount"),
        local_time(F.min("collected_at"), zone).alias("first_collected"),
        local_time(F.max("collected_at"), zone).alias("last_collected"),
    ).withColumn("passed", F.col("discounted") == F.col("row_count"))
