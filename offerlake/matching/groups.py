"""Transitive grouping of items by shared titles and images, across any number of relistings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import empty_to_null, normalize_case_and_whitespace
from offerlake.operators.components import connected_components
from offerlake.operators.measures import min_measure, row_count
from offerlake.operators.skew import with_group_aggregates
from offerlake.sources.scratch import Scratch


def product_groups(history: DataFrame) -> DataFrame:
    """Return each item's group, identified by its smallest item id, with the group's size and lowest price.

    Items that share a title or image are linked to the smallest item id among them rather than pairwise, so
    a placeholder image on a million items produces only a million edges.
    """
    match_keys = (
        history.select(
            "item_id",
            normalize_case_and_whitespace("title").alias("title"),
            empty_to_null("image_url").alias("picture"),
        )
        .unpivot("item_id", ["title", "picture"], "kind", "trait")
        .distinct()
    )
    edges = with_group_aggregates(
        match_keys, ["kind", "trait"], ["item_id"], first=min_measure("item_id")
    )
    components = connected_components(
        edges.select("item_id", "first"), Scratch(history.sparkSession).until_exit()
    )
    items = (
        history.groupBy("item_id")
        .agg(F.min("price").alias("price"))
        .join(components.withColumnRenamed("node", "item_id"), "item_id", "left")
        .withColumn("group_id", F.coalesce("root", "item_id"))
    )
    measures = {"group_size": row_count(), "group_lowest_price": min_measure("price")}
    return with_group_aggregates(items, ["group_id"], ["item_id"], **measures).select(
        "item_id", "group_id", *measures
    )
