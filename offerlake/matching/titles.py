"""Matching listings to catalogue entries with an exact set-similarity join on title words.

The join uses prefix filtering: with words sorted by ascending frequency, two sufficiently similar titles must
share two words in their prefixes. These word pairs serve as signatures, and only titles that share a signature
are compared. Titles are deduplicated first, so a title used by many items is compared once.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.cards import LISTING_PREFIX
from offerlake.functions.text import words
from offerlake.history.current import current_offers
from offerlake.operators.measures import row_count
from offerlake.operators.skew import block_join, salted_join, with_group_aggregates
from offerlake.schemas import MONEY
from offerlake.sources.scratch import materialize

# Titles with more words than this would generate too many pairs, so they use single-word signatures instead.
LONG_TITLE_THRESHOLD = 30

_WORD_PAIRS = "flatten(transform(lead, (word, i) -> transform(slice(lead, 1, i), other -> xxhash64(other, word))))"


def _sort_words_by_frequency(items: DataFrame) -> DataFrame:
    """Return each distinct listing or catalogue title with its `words` sorted by ascending frequency."""
    title_keys = ["title_id", "is_listing"]
    title_words = items.select(*title_keys, F.explode("words").alias("word")).distinct()
    return (
        with_group_aggregates(title_words, ["word"], title_keys, frequency=row_count())
        .groupBy(title_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "word")))["word"].alias(
                "words"
            )
        )
    )


def _explode_signatures(titles: DataFrame, threshold: Decimal) -> DataFrame:
    n_words = F.size("words")
    max_unmatched = (n_words - F.ceil(n_words * threshold)).cast("int")

    def include_if(condition: Column, signatures: Column) -> Column:
        return F.when(condition, signatures).otherwise(F.array())

    # A title also needs single-word signatures if it can match on one shared word or can match a long title.
    word_signatures = F.transform(
        F.slice("words", 1, max_unmatched + 1), lambda word: F.xxhash64(word)
    )
    signatures = F.concat(
        include_if(n_words <= LONG_TITLE_THRESHOLD, F.expr(_WORD_PAIRS)),
        include_if(
            (n_words * threshold <= 1) | (n_words > LONG_TITLE_THRESHOLD * threshold),
            word_signatures,
        ),
    )
    with_prefix = titles.withColumn("lead", F.slice("words", 1, max_unmatched + 2))
    return with_prefix.select(
        F.explode(signatures).alias("signature"), "title_id", "words"
    )


def _find_similar_titles(titles: DataFrame, threshold: Decimal) -> DataFrame:
    listings = _explode_signatures(titles.filter("is_listing"), threshold).toDF(
        "signature", "listing_title", "listed"
    )
    catalogue = _explode_signatures(titles.filter("NOT is_listing"), threshold).toDF(
        "signature", "catalogue_title", "catalogued"
    )
    intersection_size = F.size(F.array_intersect("listed", "catalogued"))
    union_size = F.size("listed") + F.size("catalogued") - intersection_size
    sizes = F.size("listed"), F.size("catalogued")
    return (
        block_join(listings, catalogue, "signature", "listing_title", "catalogue_title")
        .filter(
            (F.least(*sizes) >= F.greatest(*sizes) * threshold)
            & (intersection_size >= union_size * threshold)
        )
        .select(
            "listing_title",
            "catalogue_title",
            (intersection_size / union_size).alias("similarity"),
        )
        .distinct()
    )


def match_listings_to_catalogue(
    history: DataFrame, threshold: Decimal = Decimal("0.7")
) -> DataFrame:
    """Return all (listing, catalogue item) pairs whose current titles have Jaccard similarity >= `threshold`."""
    items = materialize(
        current_offers(history)
        .select(
            "item_id",
            "price",
            F.sort_array(F.array_distinct(words("title"))).alias("words"),
        )
        .withColumn("title_id", F.unhex(F.sha2(F.array_join("words", " "), 256)))
        .withColumn("is_listing", F.col("item_id").startswith(LISTING_PREFIX))
    )
    similar_titles = materialize(
        _find_similar_titles(materialize(_sort_words_by_frequency(items)), threshold)
    )
    listings = items.filter("is_listing").selectExpr(
        "item_id AS listing_id", "title_id AS listing_title", "price"
    )
    catalogue = items.filter("NOT is_listing").selectExpr(
        "item_id AS catalogue_id",
        "title_id AS catalogue_title",
        "price AS catalogue_price",
    )
    matched = salted_join(listings, similar_titles, ["listing_title"], ["listing_id"])
    price_gap = (F.col("price") - F.col("catalogue_price")).cast(MONEY)
    return salted_join(
        catalogue, matched, ["catalogue_title"], ["catalogue_id"]
    ).select("listing_id", "catalogue_id", "similarity", price_gap.alias("price_gap"))
