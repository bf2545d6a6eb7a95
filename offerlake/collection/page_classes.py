"""Classify pages as ok, failed, empty or walled, so a login wall is never silently treated as a success."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.collection.extraction import DEFAULT_SELECTORS, Selectors, read_cards
from offerlake.collection.normalization import CURRENCY, MARKETPLACE, normalize_cards
from offerlake.functions.cards import DEFAULT_ID_PATTERNS, IdPatterns
from offerlake.functions.columns import any_of
from offerlake.functions.http import succeeded
from offerlake.operators.ranking import drop_copies
from offerlake.schemas import CARD_ID, PAGE_ID

# Substrings of a final URL or HTML body that indicate the marketplace's login wall.
BLOCKED_PAGE_MARKERS = (
    "account-verification",
    "suspicious-traffic",
    "suspicious_traffic",
    "Para continuar, acesse sua conta",
)


def contains_marker(markers: Sequence[str] = BLOCKED_PAGE_MARKERS) -> Column:
    """Check whether a page's final URL or raw HTML contains any of the markers (case-sensitive)."""
    conditions = [
        F.col(col_name).contains(marker)
        for col_name in ("final_url", "html")
        for marker in markers
    ]
    return F.coalesce(any_of(conditions), F.lit(False))


def inspect_pages(
    pages: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
    markers: Sequence[str] = BLOCKED_PAGE_MARKERS,
    marketplace: str = MARKETPLACE,
    currency: str = CURRENCY,
    ids: IdPatterns = DEFAULT_ID_PATTERNS,
) -> DataFrame:
    """Extract everything downstream steps need from the HTML bodies in a single pass.

    Returns one typed row per distinct card, or per page without cards. `is_offer` is true for valid cards
    on successfully fetched pages, and `marked` is true for rows from pages with a login wall marker.
    """
    cards = read_cards(pages.withColumn("marked", contains_marker(markers)), selectors)
    return (
        normalize_cards(cards, marketplace, currency, ids)
        .withColumn("is_offer", succeeded() & F.col("reason").isNull())
        .transform(drop_copies, CARD_ID)
    )


def page_class() -> Column:
    """Classify a page by `status`, `offers` and `marked` as failed, ok, walled or empty, in order of precedence.

    Markers also occur on valid pages and error pages, so they only indicate a login wall when there are no offers.
    """
    return (
        F.when(~succeeded(), "failed")
        .when(F.col("offers") > 0, "ok")
        .when(F.col("marked"), "walled")
        .otherwise("empty")
    )


def classify_pages(inspected_df: DataFrame) -> DataFrame:
    """Return the class and valid offer count of each inspected page."""
    return (
        inspected_df.groupBy(*PAGE_ID, "source", "status", "marked")
        .agg(F.count_if("is_offer").alias("offers"))
        .select(*PAGE_ID, "source", page_class().alias("page_class"), "offers")
    )
