"""Deduplicate each run's offers across pages and sources, and filter them to promotions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.collection.normalization import (
    POSITIONED_OFFER_COLUMNS,
    add_dedupe_keys,
    derive_discounts,
)
from offerlake.functions.money import is_promotion
from offerlake.operators.ranking import drop_copies, top_per_group
from offerlake.schemas import CARD_ID, PAGE_ID

DEFAULT_SAMPLE_SIZE = 5

# Columns that determine which observations a run stages.
_DEDUPE_INPUT_COLUMNS = [*CARD_ID, "marketplace", "item_id", "price", "original_price"]


def dedupe_first_seen(offers: DataFrame) -> DataFrame:
    """Keep the offers from the first page where each key appears in a run, including duplicates on that page.

    Spark also applies the rank filter before the shuffle, so an item listed on every page does not cause skew.
    """
    window = Window.partitionBy("execution_id", "dedupe_key").orderBy(
        "source_index", "page"
    )
    return (
        offers.withColumn("_rank", F.rank().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def filter_promotions(offers: DataFrame) -> DataFrame:
    return offers.filter(is_promotion())


def collected_offers(observations: DataFrame) -> DataFrame:
    """Return each run's deduplicated offers with their keys, whether or not they are discounted."""
    # Duplicates share a key, so the shuffle in `dedupe_first_seen` has already co-located them. Putting the key
    # first lets a later group-by on that key reuse the deduplication sort.
    dedupe_cols = ["dedupe_key", *CARD_ID]
    deduped_df = drop_copies(
        dedupe_first_seen(add_dedupe_keys(observations)), dedupe_cols
    )
    return derive_discounts(deduped_df).select(POSITIONED_OFFER_COLUMNS)


def run_promotions(observations: DataFrame) -> DataFrame:
    """Build each run's staging batch.

    Deduplication runs first, so an undiscounted observation suppresses a discounted one on a later page.
    Undiscounted rows have no other effect, so their text and timestamp columns are nulled to reduce shuffle size.
    """
    masked_cols = {
        name: F.when(is_promotion(), F.col(name))
        for name in observations.columns
        if name not in _DEDUPE_INPUT_COLUMNS
    }
    return filter_promotions(collected_offers(observations.withColumns(masked_cols)))


def sample_run(promotions: DataFrame, size: int = DEFAULT_SAMPLE_SIZE) -> DataFrame:
    """Return the first `size` promotions of each run in collection order, numbered by `sample_no`."""
    order_cols = ["source_index", "page", "card_index"]
    return top_per_group(promotions, ["execution_id"], order_cols, size, "sample_no")


def page_yield(observations: DataFrame) -> DataFrame:
    """Count the offers on each page and how many are new to the run."""
    all_offers = add_dedupe_keys(observations).select(*CARD_ID, "dedupe_key").distinct()
    new_offers = dedupe_first_seen(all_offers).withColumn("is_new", F.lit(True))
    return (
        all_offers.unionByName(new_offers, allowMissingColumns=True)
        .groupBy(PAGE_ID)
        .agg(
            (F.count("*") - F.count("is_new")).alias("found"),
            F.count("is_new").alias("new"),
        )
    )


def hidden_promotions(observations: DataFrame) -> DataFrame:
    """Find promotions that were not staged because an earlier page in the run listed the price without a discount.

    Returns one row per run and key, with the page that suppressed the promotion and its first discounted card.
    """
    first_page = F.min(F.struct("source_index", "page"))
    first_promotion = F.min(
        F.when(
            is_promotion(),
            F.struct("source_index", "page", "card_index", "original_price"),
        )
    )
    return (
        add_dedupe_keys(observations)
        .groupBy("execution_id", "dedupe_key", "item_id", "price")
        .agg(first_page.alias("hider"), first_promotion.alias("hidden"))
        .selectExpr(
            "*",
            "hidden.*",
            "hider.source_index AS hiding_source_index",
            "hider.page AS hiding_page",
        )
        .filter("hider < struct(source_index, page)")
        .transform(derive_discounts)
        .drop("hider", "hidden")
    )
