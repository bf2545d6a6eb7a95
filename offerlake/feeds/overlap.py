"""Find source pairs with overlapping items using an exact set-similarity join with prefix filtering.

In a self-join on all items, a single sponsored item could pair every source with every other source.
However, two sources that meet the threshold must share a rare (prefix) item, because their most frequent
(suffix) items alone are too few. Candidate pairs are therefore generated from rare items only, and frequent
items are then looked up for those candidates. A source's full item set is never collected in one place.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.measures import row_count
from offerlake.operators.skew import block_join, salted_join, with_group_aggregates
from offerlake.sources.scratch import materialize

_PAIR_KEYS = ["small", "large"]


def _find_shared_items(sightings: DataFrame, threshold: Decimal) -> DataFrame:
    """Return one row per `feed` (a struct of size and source) and item it shares with another feed.

    `as_small` and `as_large` flag whether the item is in the feed's prefix when the feed is the smaller or larger
    side of a pair, i.e. whether there are enough equally or more frequent items to reach the required overlap.
    """
    source_items = sightings.select("source", "item_id").distinct()
    with_frequency = materialize(
        with_group_aggregates(source_items, ["item_id"], ["source"], reach=row_count())
    )
    source_window = Window.partitionBy("source")
    size = F.sum("count").over(source_window)
    suffix_size = F.sum("count").over(source_window.orderBy(F.desc("reach")))
    prefix_flags = (
        with_frequency.groupBy("source", "reach")
        .count()
        .select(
            "source",
            "reach",
            F.struct(size.alias("items"), "source").alias("feed"),
            (suffix_size * (1 + threshold) >= size * 2 * threshold).alias("as_small"),
            (suffix_size >= size * threshold).alias("as_large"),
        )
    )
    flagged_items = salted_join(
        with_frequency.filter("reach > 1"),
        prefix_flags,
        ["source", "reach"],
        ["item_id"],
    )
    return materialize(flagged_items.select("feed", "item_id", "as_small", "as_large"))


def feed_overlap(
    sightings: DataFrame, threshold: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return source pairs whose item sets have a Jaccard similarity of at least `threshold`."""
    feed_items = _find_shared_items(sightings, threshold)
    smaller, larger = (
        feed_items.filter(f"as_{side}").selectExpr("item_id", f"feed AS {side}")
        for side in _PAIR_KEYS
    )
    candidate_pairs = (
        block_join(smaller, larger, "item_id", *_PAIR_KEYS)
        .filter(
            (F.col("small") < F.col("large"))
            & (F.col("small.items") >= F.col("large.items") * threshold)
        )
        .groupBy(_PAIR_KEYS)
        .agg(F.count("*").alias("shared_items"))
    )

    # Add matches the prefix join skipped: items in the smaller source's suffix, or only in the larger source's suffix.
    directed_pairs = candidate_pairs.selectExpr(
        *_PAIR_KEYS, "stack(2, small, large, large, small) AS (feed, partner)"
    )
    suffix_matches = (
        salted_join(
            feed_items.filter("NOT as_small"), directed_pairs, ["feed"], ["item_id"]
        )
        .join(
            feed_items.selectExpr(
                "feed AS partner", "item_id", "as_small AS rare_there"
            ),
            ["partner", "item_id"],
        )
        .filter("feed = small OR NOT as_large AND rare_there")
        .selectExpr(*_PAIR_KEYS, "1L AS shared_items")
    )

    intersection_size = F.col("shared_items")
    union_size = F.col("a.items") + F.col("b.items") - intersection_size
    return (
        candidate_pairs.unionByName(suffix_matches)
        .groupBy(_PAIR_KEYS)
        .agg(F.sum(intersection_size).alias("shared_items"))
        .selectExpr(
            "IF(small.source < large.source, small, large) AS a",
            "IF(small.source < large.source, large, small) AS b",
            "shared_items",
        )
        .filter(intersection_size >= union_size * threshold)
        .select(
            "a.source",
            "b.source",
            "a.items",
            "b.items",
            intersection_size,
            intersection_size / union_size,
        )
        .toDF("source_a", "source_b", "items_a", "items_b", "shared_items", "overlap")
    )
