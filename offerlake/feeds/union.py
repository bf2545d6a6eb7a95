"""Union separately ingested offer feeds into one table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.measures import min_measure
from offerlake.operators.skew import with_group_aggregates_unsalted


def union_sources(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union feeds, given in order of precedence, by column name, filling missing columns with null.

    `feed_index` is the feed's position in `feeds`, and `shadowed` flags offers that also exist in an earlier feed.
    Rows from the first feed can never be shadowed, so they pass through without a shuffle.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            feed.withColumn("feed_index", F.lit(index))
            for index, feed in enumerate(feeds)
        ],
    )
    offer_keys = ["marketplace", "item_id", "price"]
    with_first_index = with_group_aggregates_unsalted(
        unioned, offer_keys, first=min_measure("feed_index")
    )
    later_feeds = with_first_index.filter("feed_index > 0").withColumn(
        "shadowed", F.col("first") < F.col("feed_index")
    )
    return (
        unioned.filter("feed_index = 0")
        .withColumn("shadowed", F.lit(False))
        .unionByName(later_feeds.drop("first"))
    )
