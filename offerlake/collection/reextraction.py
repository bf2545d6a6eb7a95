"""Reprocess archived pages after a site layout change."""

from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.collection.extraction import Selectors, prepare_pages_for_parsing
from offerlake.collection.normalization import normalize_offers, filter_valid_cards
from offerlake.functions.cards import seller_name
from offerlake.functions.columns import all_of, any_of
from offerlake.functions.http import succeeded
from offerlake.functions.markup import Selector, extract_card_fields_by_layout
from offerlake.functions.money import is_promotion, parse_price
from offerlake.operators.ranking import drop_copies
from offerlake.schemas import PAGE_ID
from offerlake.sources.editions import new_edition
from offerlake.sources.scratch import materialize

_COUNT_COLUMNS = ("offers", "promotions", "sellers")
_ESCAPED_CLASS = r"""(?i)class\s*=\s*("[^"&]*+|'[^'&]*+|[^\s>&]*+)&"""


def _may_differ(old: Selectors, new: Selectors) -> Column:
    """Build a cheap prefilter that avoids parsing most pages.

    Results can only differ if a page contains every class of a selector path that is unique to one selector
    set, or if it has an HTML entity in a class name.
    """
    pairs = zip(astuple(old), astuple(new), strict=True)
    changed_paths = {
        path
        for old_css, new_css in pairs
        for path in Selector(old_css).paths ^ Selector(new_css).paths
    }
    html = F.col("html")
    has_classes = any_of(
        all_of(html.contains(name) for _, classes in path for name in classes)
        for path in changed_paths
    )
    return has_classes | html.rlike(_ESCAPED_CLASS)


def _count_offers(offers_col: str) -> Column:
    def is_discounted(card: Column) -> Column:
        price = parse_price(card.price_fraction, card.price_cents)
        return is_promotion(
            price, parse_price(card.previous_fraction, card.previous_cents)
        )

    return F.struct(
        F.size(offers_col).alias("offers"),
        F.size(F.filter(offers_col, is_discounted)).alias("promotions"),
        F.size(
            F.filter(offers_col, lambda card: seller_name(card.seller).isNotNull())
        ).alias("sellers"),
    )


def reextract_changed_pages(
    pages: DataFrame,
    categories: DataFrame,
    old: Selectors,
    new: Selectors,
    offers_path: str,
) -> DataFrame:
    """Return fetched pages whose offer, promotion or seller counts differ between two selector sets.

    Offers extracted from those pages with the new selectors are published to `offers_path`. The comparison
    needs no shuffle, and only changed pages are processed downstream.
    """
    page_cols = [*PAGE_ID, "run_ts", "source", "collected_at"]
    cards_by_layout = extract_card_fields_by_layout(
        "html", old_cards=(old.card, old.fields()), cards=(new.card, new.fields())
    )
    changed_pages = materialize(
        prepare_pages_for_parsing(pages.filter(succeeded() & _may_differ(old, new)))
        .select(*page_cols, cards_by_layout.alias("found"))
        .select(*page_cols, "found.*")
        .withColumns(
            {"old": filter_valid_cards("old_cards"), "new": filter_valid_cards("cards")}
        )
        .select(
            *page_cols,
            "cards",
            _count_offers("old").alias("old"),
            _count_offers("new").alias("new"),
        )
        .filter("old != new")
        .transform(drop_copies, PAGE_ID)
    )
    cards = changed_pages.select(
        *page_cols, F.posexplode("cards").alias("card_index", "card")
    )
    offers = normalize_offers(
        cards.select(*page_cols, "card_index", "card.*"), categories
    )
    with new_edition(pages.sparkSession, offers_path) as version_path:
        offers.write.parquet(version_path)
    count_exprs = [
        f"bigint({side}.{name}) AS {side}_{name}"
        for name in _COUNT_COLUMNS
        for side in ("old", "new")
    ]
    return changed_pages.selectExpr(*PAGE_ID, *count_exprs)
