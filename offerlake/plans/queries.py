"""End-to-end jobs over a data directory. They run against a persisted working copy of its history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.history.table import HistoryTable, create_working_copy
from offerlake.plans.collect import ingest
from offerlake.plans.run_reports import SUMMARY
from offerlake.plans.upsert import upsert_batches
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table, table_path

SAMPLE_COLUMNS = (
    "dedupe_key",
    "item_id",
    "title",
    "price",
    "original_price",
    "discount_percent",
    "seller",
    "category_name",
    "promotion_type",
)


def _ingest(
    spark: SparkSession, data_dir: str, history: HistoryTable | None, **options
) -> DataFrame:
    pages_path = table_path(data_dir, "offer_pages")
    reports_path = Scratch(spark).path("reports")
    categories = read_table(spark, data_dir, "feed_categories")
    return ingest(spark, pages_path, history, reports_path, categories, **options)


def collect_and_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the promotions from all landed pages into the history and return its rows."""
    history = create_working_copy(spark, data_dir)
    _ingest(spark, data_dir, history, sample_size=0)
    return history.rows()


def collect_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's collected, filtered, inserted and duplicate offer counts, and a login wall flag."""
    return _ingest(
        spark, data_dir, create_working_copy(spark, data_dir), sample_size=0
    ).select("summary.*")


def collect_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's summary with its first five promotions, without reading or writing the history.

    A run with no promotions produces a single row with `sample_no` 0.
    """
    reports = _ingest(spark, data_dir, None, persist=False)
    return reports.select(
        "summary.*", F.posexplode_outer("sample").alias("index", "offer")
    ).selectExpr(
        "execution_id",
        "coalesce(index + 1, 0) AS sample_no",
        *SUMMARY.names[1:],
        *(f"offer.{name}" for name in SAMPLE_COLUMNS),
    )


def upsert_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every archived JSON batch that has no invalid lines, and return the updated history."""
    history = create_working_copy(spark, data_dir)
    upsert_batches(
        read_table(spark, data_dir, "staged_lines"),
        history,
        Scratch(spark).path("reports"),
    )
    return history.rows()
