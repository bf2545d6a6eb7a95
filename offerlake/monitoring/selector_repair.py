"""Infer replacement selectors after a layout change.

Most items stay listed across layout changes, so the history provides expected values for their cards.
A replacement selector must extract those values from cards with a missing field, and must rarely match
cards where the current selector still works. The second condition prevents an undiscounted card's price
from being mistaken for its missing previous price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.collection.extraction import (
    DEFAULT_SELECTORS,
    Selectors,
    prepare_pages_for_parsing,
)
from offerlake.functions.cards import item_id, seller_name
from offerlake.functions.columns import matching_condition_names
from offerlake.functions.http import succeeded
from offerlake.functions.markup import extract_text_by_selector
from offerlake.functions.money import extract_digits
from offerlake.functions.text import normalize_case_and_whitespace
from offerlake.operators.ranking import first_per_group
from offerlake.operators.skew import lookup_join
from offerlake.schemas import CARD_ID, PAGE_ID
from offerlake.sources.scratch import materialize

_PRICE_PARTS = {
    "price": ("price_fraction", "price_cents"),
    "original_price": ("previous_fraction", "previous_cents"),
}
_FIELDS = [
    "title",
    "seller",
    *(part for parts in _PRICE_PARTS.values() for part in parts),
]


def _normalize_field(field: Column, text_col: str) -> Column:
    """Normalize a card's text for comparison with the field's historical values."""
    return (
        F.when(field == "title", normalize_case_and_whitespace(text_col))
        .when(field == "seller", normalize_case_and_whitespace(seller_name(text_col)))
        .otherwise(extract_digits(text_col))
    )


def _known_values(history: DataFrame) -> DataFrame:
    price_parts = [
        F.split(F.col(price_col).cast("string"), r"\.")[index].alias(name)
        for price_col, part_names in _PRICE_PARTS.items()
        for index, name in enumerate(part_names)
    ]
    normalized = history.select(
        "item_id",
        normalize_case_and_whitespace("title").alias("title"),
        normalize_case_and_whitespace("seller").alias("seller"),
        *price_parts,
    )
    return normalized.unpivot("item_id", _FIELDS, "field", "value").distinct()


def _extract_selector_matches(pages: DataFrame, selectors: Selectors) -> DataFrame:
    """Return one row per card and matching selector, with its `text`, the card's links and missing fields (`lost`).

    HTML is parsed where it is read. Duplicate pages are retained, so callers must exclude them from their totals.
    """
    extracted = extract_text_by_selector(
        "html", selectors.card, {field: getattr(selectors, field) for field in _FIELDS}
    )
    return (
        prepare_pages_for_parsing(pages.filter(succeeded()))
        .select(
            *PAGE_ID,
            "collected_at",
            F.posexplode(extracted).alias("card_index", "found"),
        )
        .select(
            *CARD_ID,
            "collected_at",
            F.expr(
                "concat_ws(' ', map_values(map_filter(found, (key, value) -> key LIKE 'href%'))) AS links"
            ),
            matching_condition_names(
                {field: F.col("found")[field].isNull() for field in _FIELDS}
            ).alias("lost"),
            F.expr(
                "map_filter(found, (key, value) -> key LIKE '.%' AND value IS NOT NULL) AS texts"
            ),
        )
        .select("*", F.explode("texts").alias("selector", "text"))
        .drop("texts")
    )


def _find_candidate_selectors(
    pages: DataFrame, selectors: Selectors, max_overlap: float
) -> DataFrame:
    """Find selectors that mostly match cards with a missing field. Only per-page counts are shuffled."""
    is_missing = F.array_contains("lost", F.col("field"))
    page_counts = pages.groupBy(PAGE_ID).agg(F.count("*").alias("copies"))
    return (
        _extract_selector_matches(pages, selectors)
        .groupBy(*PAGE_ID, "collected_at", "selector", "lost")
        .count()
        .join(page_counts, PAGE_ID)
        .groupBy("selector", "lost")
        .agg(
            F.expr("sum(count DIV copies) AS cards"),
            F.min("collected_at").alias("first"),
            F.max("collected_at").alias("last"),
        )
        .withColumn("field", F.explode(F.lit(_FIELDS)))
        .groupBy("field", "selector")
        .agg(
            F.sum(F.when(is_missing, F.col("cards"))).alias("recovered_cards"),
            F.sum(F.when(is_missing, 0).otherwise(F.col("cards"))).alias(
                "overlapping_cards"
            ),
            F.min(F.when(is_missing, F.col("first"))).alias("first_seen_at"),
            F.max(F.when(is_missing, F.col("last"))).alias("last_seen_at"),
        )
        .filter(F.col("overlapping_cards") <= max_overlap * F.col("recovered_cards"))
    )


def propose_selectors(
    pages: DataFrame,
    history: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
    min_confirmed: int = 3,
    max_overlap: float = 0.1,
) -> DataFrame:
    """Return the best replacement for each field whose selector stopped matching, with supporting counts.

    `recovered_cards` counts cards missing the field for which the proposed selector extracts a value.
    `confirmed_cards` counts those whose value matches the item's history, and `overlapping_cards` counts
    cards matched by both selectors. `extended_selector` supports both layouts and can be passed to
    `Selectors` under the field's name.
    """
    candidates = materialize(_find_candidate_selectors(pages, selectors, max_overlap))
    # Read text only for the candidate selectors, and only within the time range in which they matched.
    start, end = candidates.selectExpr(
        "unix_micros(min(first_seen_at))", "unix_micros(max(last_seen_at))"
    ).first()
    in_range = F.col("collected_at").between(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in (start, end))
    )
    matches = _extract_selector_matches(pages.filter(in_range), selectors)
    normalized_value = _normalize_field(F.col("field"), "text").alias("value")
    confirmed_candidates = (
        lookup_join(
            matches, candidates.select("selector", "field"), ["selector"], CARD_ID
        )
        .filter(F.array_contains("lost", F.col("field")))
        .select(
            *CARD_ID,
            "field",
            "selector",
            item_id("links").alias("item_id"),
            normalized_value,
        )
        .distinct()
        .groupBy("field", "selector", "item_id", "value")
        .count()
        .join(_known_values(history), ["item_id", "field", "value"], "left_semi")
        .groupBy("field", "selector")
        .agg(F.sum("count").alias("confirmed_cards"))
        .filter(F.col("confirmed_cards") >= min_confirmed)
        .join(candidates, ["field", "selector"])
    )
    current_selectors = F.create_map(
        *[
            F.lit(text)
            for field in _FIELDS
            for text in (field, getattr(selectors, field))
        ]
    )
    rank_order = [F.desc("confirmed_cards"), F.length("selector"), "selector"]
    return first_per_group(confirmed_candidates, ["field"], rank_order).select(
        "field",
        F.col("selector").alias("proposed_selector"),
        F.concat_ws(", ", current_selectors[F.col("field")], "selector").alias(
            "extended_selector"
        ),
        "recovered_cards",
        "confirmed_cards",
        "overlapping_cards",
        "first_seen_at",
        "last_seen_at",
    )
