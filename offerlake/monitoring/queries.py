"""Entry points that run the health checks on the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offerlake.monitoring import drift, fetches, run_logs, selector_repair, walls
from offerlake.reports.queries import REPORT_TIME
from offerlake.sources.logs import (
    parse_log_lines,
    filter_run_entries,
    quarantine_unreadable_lines,
)
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table


def _read_collector_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log_lines(read_table(spark, data_dir, "collector_logs"))


def triage_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify failed fetches as transient or permanent, and flag pages to refetch."""
    return fetches.triage_fetch_failures(read_table(spark, data_dir, "fetch_attempts"))


def retry_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the collector's retry and rate-limit rules."""
    return fetches.retry_policy_audit(read_table(spark, data_dir, "fetch_attempts"))


def retry_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful fetches and their cost in fetch time for each attempt number."""
    return fetches.retry_value(read_table(spark, data_dir, "fetch_attempts"))


def run_log_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run from the logs. Lines that are not JSON objects are quarantined in a scratch directory."""
    scratch = Scratch(spark)
    parsed = scratch.keep(_read_collector_logs(spark, data_dir))
    quarantine_unreadable_lines(parsed, scratch.path("unreadable"))
    return run_logs.run_log_trace(filter_run_entries(parsed))


def reconcile_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's logged insert count with its row count in the price history."""
    history = read_table(spark, data_dir, "price_history")
    return run_logs.reconcile_run_counts(
        filter_run_entries(_read_collector_logs(spark, data_dir)), history
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods when a source was behind a login wall or unreachable, with recovery times."""
    return run_logs.source_outages(
        filter_run_entries(_read_collector_logs(spark, data_dir))
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report each source's last successful read and its longest gap without one."""
    return run_logs.source_freshness(
        filter_run_entries(_read_collector_logs(spark, data_dir)), as_of
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fill rates for the card fields and flag sharp drops."""
    return drift.selector_drift(read_table(spark, data_dir, "offer_cards"))


def propose_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose replacement selectors for missing card fields, using archived pages and known offers."""
    pages = read_table(spark, data_dir, "offer_pages")
    history = read_table(spark, data_dir, "price_history")
    return selector_repair.propose_selectors(pages, history)


def detect_unmarked_walls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suspected login wall pages that have no known marker, and propose a marker for each group."""
    return walls.detect_unmarked_walls(read_table(spark, data_dir, "offer_pages"))
