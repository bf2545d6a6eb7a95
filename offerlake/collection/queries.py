"""Named queries that run individual collection steps over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.collection import (
    extraction,
    normalization,
    page_classes,
    pagination,
    runs,
)
from offerlake.collection.reextraction import reextract_changed_pages
from offerlake.functions.money import is_promotion
from offerlake.operators.ranking import drop_copies
from offerlake.schemas import CARD_FIELDS, CARD_ID, CARDS, PAGE_ID
from offerlake.sources import pages
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_landed, read_table, table_path

# CSS classes renamed in the site's second layout, mapped from old name to new name.
SECOND_LAYOUT = {
    "poly-component__seller": "loja-v2",
    "andes-money-amount--previous": "antes-v2",
    "poly-price__current": "agora-v2",
}


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five pages of the default feeds, with each HTML body's size in bytes."""
    return (
        pages.scan_pages(spark, table_path(data_dir, "offer_pages"))
        .withColumn("html_bytes", F.octet_length("html").cast("long"))
        .select(
            *PAGE_ID,
            "source",
            "run_ts",
            "collected_at",
            "status",
            "final_url",
            "html_bytes"
        )
        .transform(drop_copies, PAGE_ID)
    )


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row of raw strings per offer card from all landed pages."""
    html_df = read_table(spark, data_dir, "offer_pages").select(*PAGE_ID, "html")
    return extraction.extract_cards(html_df).select(*CARD_ID, *CARD_FIELDS)


def parse_card_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exact prices and compute the discount for every card, including invalid ones."""
    return (
        read_table(spark, data_dir, "offer_cards")
        .transform(normalization.normalize_prices)
        .transform(drop_copies, CARD_ID)
        .transform(normalization.derive_discounts)
        .select(
            *CARD_ID,
            "price",
            "original_price",
            is_promotion().alias("is_promotion"),
            "discount_percent"
        )
    )


def clean_card_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned item id, title, seller, image URL and promotion type of every card."""
    cleaned_df = normalization.clean_fields(
        read_table(spark, data_dir, "offer_cards").transform(drop_copies, CARD_ID)
    )
    return cleaned_df.select(
        *CARD_ID, "item_id", "title", "seller", "image_url", "promotion_type"
    )


def normalize_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every valid card to a typed offer with category, provenance, discount and deduplication key."""
    cards = read_landed(spark, table_path(data_dir, "offer_cards"), CARDS)
    return normalization.normalize_offers(
        cards, read_table(spark, data_dir, "feed_categories")
    )


def quarantine_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid cards and read them back with their rejection reasons."""
    rejected_df = normalization.quarantine_cards(
        read_table(spark, data_dir, "offer_cards"), Scratch(spark).path("cards")
    )
    return rejected_df.select(
        *CARD_ID, "reason", "source", "title", "url", "price_fraction"
    )


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed page as ok, empty, walled or failed."""
    return page_classes.classify_pages(
        page_classes.inspect_pages(read_table(spark, data_dir, "offer_pages"))
    )


def cut_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed page would have been used by its run, and the reason if not."""
    return pagination.cut_pagination(
        page_classes.inspect_pages(read_table(spark, data_dir, "offer_pages"))
    )


def reextract_changed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages whose extraction counts change when the second layout's CSS classes are also matched."""
    return reextract_changed_pages(
        read_table(spark, data_dir, "offer_pages"),
        read_table(spark, data_dir, "feed_categories"),
        old=extraction.DEFAULT_SELECTORS,
        new=extraction.DEFAULT_SELECTORS.accepting(SECOND_LAYOUT),
        offers_path=Scratch(spark).path("offers"),
    )


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's offers, discounted or not, with duplicates from later pages removed."""
    return runs.collected_offers(read_table(spark, data_dir, "offer_sightings"))


def run_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's staging batch from its offer observations."""
    return runs.run_promotions(read_table(spark, data_dir, "offer_sightings"))


def hidden_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return promotions excluded from the history table by deduplication within a run."""
    return runs.hidden_promotions(read_table(spark, data_dir, "offer_sightings"))


def sample_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five promotions of every run for manual spot checks."""
    return runs.sample_run(run_promotions(spark, data_dir))


def page_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers on each page and how many are new to the run."""
    return runs.page_yield(read_table(spark, data_dir, "offer_sightings"))
