"""Main ingestion job: merge promotions from landed pages into the history and write one report per run.

pages -> cards -> offers -> pagination cutoff -> first-seen deduplication -> promotion filter -> history
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.collection.extraction import DEFAULT_SELECTORS, Selectors
from offerlake.collection.normalization import (
    CURRENCY,
    MARKETPLACE,
    POSITIONED_OFFER_COLUMNS,
    assign_categories,
)
from offerlake.collection.page_classes import (
    BLOCKED_PAGE_MARKERS,
    classify_pages,
    inspect_pages,
)
from offerlake.collection.pagination import (
    select_pages_before_stop,
    assign_page_outcomes,
)
from offerlake.collection.runs import (
    DEFAULT_SAMPLE_SIZE,
    dedupe_first_seen,
    filter_promotions,
)
from offerlake.functions.cards import DEFAULT_ID_PATTERNS, IdPatterns
from offerlake.functions.money import is_promotion
from offerlake.history.merge import as_batch, count_known_offers
from offerlake.history.table import HistoryTable
from offerlake.plans.run_reports import TIMED_SUMMARY, write_run_reports
from offerlake.schemas import CARD_ID, CATEGORIES, PAGE_ID, PAGES
from offerlake.sources.pages import (
    DEFAULT_CATEGORIES,
    DEFAULT_MAX_PAGES,
    check_max_pages,
)
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_landed


@dataclass(frozen=True)
class CollectSettings:
    """Settings for reading landed runs. If `sources` is empty, all landed sources are included."""

    sources: Sequence[str] = ()
    max_pages: int = DEFAULT_MAX_PAGES
    selectors: Selectors = DEFAULT_SELECTORS
    wall_markers: Sequence[str] = BLOCKED_PAGE_MARKERS
    marketplace: str = MARKETPLACE
    currency: str = CURRENCY
    id_patterns: IdPatterns = DEFAULT_ID_PATTERNS

    def __post_init__(self) -> None:
        check_max_pages(self.max_pages)


DEFAULT_SETTINGS = CollectSettings()


class CollectResult(NamedTuple):
    """Promotions and run counters before the history merge. `counters` has one row per run."""

    promotions: DataFrame
    counters: DataFrame


def default_categories(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_CATEGORIES.items()), CATEGORIES)


def collect(
    pages: DataFrame, categories: DataFrame, settings: CollectSettings, scratch: Scratch
) -> CollectResult:
    """Extract promotions from the pages of complete runs. Page bodies are read and parsed only once."""
    if settings.sources:
        pages = pages.filter(F.col("source").isin(*settings.sources))
    cards = inspect_pages(
        pages.filter(F.col("page").between(1, settings.max_pages)),
        settings.selectors,
        settings.wall_markers,
        settings.marketplace,
        settings.currency,
        settings.id_patterns,
    )
    parsed_cards = scratch.keep(
        assign_categories(cards, categories, settings.id_patterns).select(
            *POSITIONED_OFFER_COLUMNS, "status", "marked", "is_offer"
        )
    )

    selected_pages = scratch.keep(
        select_pages_before_stop(parsed_cards, settings.max_pages, scratch)
    )
    offers = (
        parsed_cards.filter("is_offer")
        .select(POSITIONED_OFFER_COLUMNS)
        .join(selected_pages, PAGE_ID, "left_semi")
    )
    deduped_offers = scratch.keep(dedupe_first_seen(offers))

    page_outcomes = assign_page_outcomes(
        classify_pages(parsed_cards.filter("marked")),
        selected_pages,
        settings.max_pages,
    )
    discount_flags = deduped_offers.select(
        "execution_id", is_promotion().alias("discounted")
    )
    # List the runs with a separate narrow scan, so a run with only pages beyond `max_pages` is still reported.
    counters = (
        pages.select("execution_id", "run_ts")
        .unionByName(discount_flags, allowMissingColumns=True)
        .unionByName(
            page_outcomes.select("execution_id", "outcome"), allowMissingColumns=True
        )
        .groupBy("execution_id")
        .agg(
            F.min("run_ts").alias("run_ts"),
            F.count("discounted").alias("collected"),
            F.count_if("discounted").alias("promotions"),
            F.count_if(~F.col("discounted")).alias("filtered_out"),
            F.bool_or(F.col("outcome").eqNullSafe("walled")).alias("walled"),
        )
    )
    return CollectResult(filter_promotions(deduped_offers), counters)


def summarize_runs(result: CollectResult, history: DataFrame | None) -> DataFrame:
    """Return one summary row per run. `history` is the pre-merge history, or None for a dry run."""
    if history is None:
        null_long = F.lit(None).cast("long")
        counters = result.counters.withColumns(
            {"inserted": null_long, "duplicates": null_long}
        )
    else:
        merge_counts = count_known_offers(result.promotions, history, CARD_ID)
        counters = result.counters.join(merge_counts, "execution_id", "left")
    return counters.withColumn("persisted", F.isnotnull("inserted")).select(
        TIMED_SUMMARY.names
    )


def ingest(
    spark: SparkSession,
    pages_path: str,
    history: HistoryTable | None,
    reports_path: str,
    categories: DataFrame | None = None,
    settings: CollectSettings = DEFAULT_SETTINGS,
    persist: bool = True,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
) -> DataFrame:
    """Ingest a directory of landed pages and return one report per run.

    The history table and its current view are created if missing. If `persist` is False, the history is
    neither read nor written. The merge is atomic, so the job is safe to rerun after a failure at any point.
    """
    if persist and history is None:
        raise ValueError("a history table is needed unless persist is off")
    pages = read_landed(spark, pages_path, PAGES)
    if categories is None:
        categories = default_categories(spark)
    with Scratch(spark) as scratch:
        result, existing_rows = collect(pages, categories, settings, scratch), None
        if persist:
            history.create()
            existing_rows = history.known_rows(result.promotions)
        # Write the reports first: after the merge, a rerun could no longer tell which rows were inserted.
        reports = write_run_reports(
            summarize_runs(result, existing_rows),
            result.promotions,
            sample_size,
            reports_path,
        )
        if persist:
            history.merge(as_batch(result.promotions), existing_rows)
        return reports
