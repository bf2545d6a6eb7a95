"""Normalize raw cards into typed, validated offers. Every stage is a projection except the category lookup."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions import cards as card_rules
from offerlake.functions import money
from offerlake.functions.cards import DEFAULT_ID_PATTERNS, IdPatterns
from offerlake.functions.columns import ColumnOrName
from offerlake.functions.text import empty_to_null, has_text, stripped
from offerlake.operators.ranking import drop_copies
from offerlake.operators.skew import lookup_join
from offerlake.schemas import CARD_ID, OFFER
from offerlake.sources.editions import current_edition, new_edition
from offerlake.sources.tables import require_timezone_aware

# Provenance defaults, and the fallback category for feeds with no category in their URL.
MARKETPLACE = "mercado_livre"
CURRENCY = "BRL"
GENERAL_CATEGORY = "GERAL"
GENERAL_CATEGORY_NAME = "Ofertas (geral)"

# Offer columns plus the offer's position within its run.
POSITIONED_OFFER_COLUMNS = [
    *CARD_ID,
    "run_ts",
    *(name for name in OFFER.names if name != "execution_id"),
]


def reject_reason(
    title: ColumnOrName = "title",
    url: ColumnOrName = "url",
    price_fraction: ColumnOrName = "price_fraction",
    ids: IdPatterns = DEFAULT_ID_PATTERNS,
) -> Column:
    """Return the reason a raw card fails validation, or null if it is valid."""
    return (
        F.when(~has_text(title), "no_title")
        .when(empty_to_null(url).isNull(), "no_url")
        .when(card_rules.item_id(url, ids).isNull(), "no_item_id")
        .when(money.parse_price(price_fraction, F.lit("")).isNull(), "no_price")
    )


def filter_valid_cards(
    cards: ColumnOrName, ids: IdPatterns = DEFAULT_ID_PATTERNS
) -> Column:
    """Filter a page's array of raw cards to those that pass validation."""
    return F.filter(
        cards,
        lambda card: reject_reason(
            card.title, card.url, card.price_fraction, ids
        ).isNull(),
    )


def validate_offers(
    cards: DataFrame, ids: IdPatterns = DEFAULT_ID_PATTERNS
) -> DataFrame:
    """Add `reason`, which is null for valid cards. Raise if collection timestamps are timezone-naive."""
    require_timezone_aware(cards.schema)
    return cards.withColumn("reason", reject_reason(ids=ids))


def normalize_prices(cards: DataFrame) -> DataFrame:
    return cards.withColumns(
        {
            "price": money.parse_price("price_fraction", "price_cents"),
            "original_price": money.parse_price("previous_fraction", "previous_cents"),
        }
    )


def derive_discounts(offers: DataFrame) -> DataFrame:
    return offers.withColumn("discount_percent", money.discount_percent())


def add_dedupe_keys(offers: DataFrame) -> DataFrame:
    return offers.withColumn("dedupe_key", money.dedupe_key())


def clean_fields(cards: DataFrame, ids: IdPatterns = DEFAULT_ID_PATTERNS) -> DataFrame:
    """Derive the item id, title, seller, image URL and promotion type from the raw card fields."""
    return cards.withColumns(
        {
            "item_id": card_rules.item_id("url", ids),
            "title": stripped("title"),
            "seller": card_rules.seller_name("seller"),
            "image_url": card_rules.image_url("image_data_src", "image_src"),
            "promotion_type": card_rules.promotion_type("highlight", "countdown"),
        }
    )


def stamp_provenance(
    cards: DataFrame, marketplace: str = MARKETPLACE, currency: str = CURRENCY
) -> DataFrame:
    return cards.withColumns(
        {"marketplace": F.lit(marketplace), "currency": F.lit(currency)}
    )


def assign_categories(
    cards: DataFrame, categories: DataFrame, ids: IdPatterns = DEFAULT_ID_PATTERNS
) -> DataFrame:
    """Add each card's feed category. Categories missing from the lookup table use their id as the name."""
    keyed_df = cards.withColumn("category", card_rules.feed_category("source", ids))
    joined_df = lookup_join(
        keyed_df,
        categories.select("category", "category_name"),
        ["category"],
        CARD_ID,
        "left",
    )
    return joined_df.withColumns(
        {
            "category": F.coalesce("category", F.lit(GENERAL_CATEGORY)),
            "category_name": F.coalesce(
                "category_name", "category", F.lit(GENERAL_CATEGORY_NAME)
            ),
        }
    )


def normalize_cards(
    cards: DataFrame,
    marketplace: str = MARKETPLACE,
    currency: str = CURRENCY,
    ids: IdPatterns = DEFAULT_ID_PATTERNS,
) -> DataFrame:
    """Add `reason` and all offer fields that need no lookup to every card, including invalid ones."""
    return (
        validate_offers(cards, ids)
        .transform(normalize_prices)
        .transform(clean_fields, ids)
        .transform(stamp_provenance, marketplace, currency)
        .transform(derive_discounts)
        .transform(add_dedupe_keys)
    )


def normalize_offers(
    cards: DataFrame,
    categories: DataFrame,
    marketplace: str = MARKETPLACE,
    currency: str = CURRENCY,
    ids: IdPatterns = DEFAULT_ID_PATTERNS,
) -> DataFrame:
    """Return one offer per distinct valid card, whether or not it is discounted."""
    valid_df = normalize_cards(
        drop_copies(cards, CARD_ID), marketplace, currency, ids
    ).filter("reason IS NULL")
    return assign_categories(valid_df, categories, ids).select(POSITIONED_OFFER_COLUMNS)


def quarantine_cards(
    cards: DataFrame, path: str, ids: IdPatterns = DEFAULT_ID_PATTERNS
) -> DataFrame:
    """Publish an output version with `store=valid` and `store=quarantine` partitions, and return the latter.

    Rejected cards keep all their raw fields so they can be reprocessed once the failure is diagnosed.
    """
    spark = cards.sparkSession
    validated_df = validate_offers(drop_copies(cards, CARD_ID), ids)
    partition_value = F.when(F.isnull("reason"), "valid").otherwise("quarantine")
    with new_edition(spark, path) as version_path:
        validated_df.withColumn("store", partition_value).write.partitionBy(
            "store"
        ).parquet(version_path)
    stored_df = spark.read.schema(
        f"{validated_df.schema.toDDL()}, store string"
    ).parquet(current_edition(spark, path))
    return stored_df.filter("store = 'quarantine'").drop("store")
