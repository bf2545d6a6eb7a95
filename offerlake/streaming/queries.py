"""Run the streaming jobs over the tables in a data directory, reading them in place.

Each job runs in a new scratch directory, and each function returns the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from offerlake.history.table import create_working_copy
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table, table_pattern
from offerlake.streaming.deadlines import RunDeadlines
from offerlake.streaming.ingest import ScheduledIngest
from offerlake.streaming.items import CurrentPrices, NewOffers, RecordLows
from offerlake.streaming.job import StreamJob
from offerlake.streaming.windows import (
    BadgeSessions,
    HourlyCategoryStats,
    RollingValidation,
)


def _run_to_completion(job: StreamJob, data_dir: str, table_name: str) -> DataFrame:
    job.catch_up(table_pattern(data_dir, table_name))
    return job.result()


def scheduled_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after the hourly job has merged every landed run of pages."""
    categories_df = read_table(spark, data_dir, "feed_categories")
    job = ScheduledIngest(
        spark,
        Scratch(spark).root,
        create_working_copy(spark, data_dir).path,
        categories_df,
    )
    return _run_to_completion(job, data_dir, "offer_pages")


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest price and whether it is still on promotion."""
    return _run_to_completion(
        CurrentPrices(spark, Scratch(spark).root), data_dir, "offer_sightings"
    )


def stream_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one announcement for each staged item price that is not in the history table."""
    job = NewOffers(
        spark, Scratch(spark).root, read_table(spark, data_dir, "price_history")
    )
    return _run_to_completion(job, data_dir, "staged_offers")


def stream_record_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each observation that sets a new all-time low price for its item."""
    job = RecordLows(
        spark, Scratch(spark).root, read_table(spark, data_dir, "price_history")
    )
    return _run_to_completion(job, data_dir, "offer_sightings")


def stream_hourly_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume and discount depth per category."""
    job = HourlyCategoryStats(spark, Scratch(spark).root)
    return _run_to_completion(job, data_dir, "offer_sightings")


def stream_rolling_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integrity checks for staged offers over a 24-hour window that slides hourly."""
    return _run_to_completion(
        RollingValidation(spark, Scratch(spark).root), data_dir, "staged_offers"
    )


def stream_badge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions during which each badge was shown on an item."""
    return _run_to_completion(
        BadgeSessions(spark, Scratch(spark).root), data_dir, "offer_sightings"
    )


def stream_run_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each started run as on time, overdue or unfinished."""
    return _run_to_completion(
        RunDeadlines(spark, Scratch(spark).root), data_dir, "collector_logs"
    )
