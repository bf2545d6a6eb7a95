"""Fetch budget optimization: pagination depth and source selection."""

from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.money import is_promotion
from offerlake.operators.skew import salted_join
from offerlake.schemas import PAGE_ID
from offerlake.sources.pages import MAX_PAGES_LIMIT
from offerlake.sources.scratch import Scratch

# Number of top candidate sources evaluated in each pass over the items.
SHORTLIST_SIZE = 64


def page_depth_value(
    sightings: DataFrame, max_depth: int = MAX_PAGES_LIMIT
) -> DataFrame:
    """Count the pages fetched and distinct promotions found per category and `max_pages` setting."""
    fetched_pages = (
        sightings.select("category", *PAGE_ID)
        .distinct()
        .selectExpr("category", "page", "true AS is_page")
    )
    promotions = (
        sightings.where(is_promotion())
        .groupBy("category", "item_id", "price")
        .agg(F.min("page").alias("page"))
        .selectExpr("category", "page", "false AS is_page")
    )
    return (
        fetched_pages.unionByName(promotions)
        .groupBy("category", "page")
        .agg(
            F.count_if("is_page").alias("pages"),
            F.count_if(~F.col("is_page")).alias("promotions"),
        )
        .withColumn("max_pages", F.explode(F.sequence(F.lit(1), F.lit(max_depth))))
        .groupBy("category", "max_pages")
        .agg(
            F.expr("sum(IF(page <= max_pages, pages, 0)) AS pages"),
            F.expr("sum(IF(page <= max_pages, promotions, 0)) AS promotions"),
            F.expr(
                "try_divide(sum(IF(page <= max_pages, promotions, 0)), sum(promotions)) AS coverage"
            ),
        )
    )


class Gain(NamedTuple):
    source: str
    items: int

    def beats(self, other: "Gain") -> bool:
        return (-self.items, self.source) < (-other.items, other.source)


def _get_top_sources(coverage: DataFrame, k: int) -> list[Gain]:
    totals = coverage.groupBy("source").agg(F.sum("items").alias("items"))
    return [Gain(*row) for row in totals.orderBy(F.desc("items"), "source").take(k)]


def _pick_from_shortlist(
    uncovered: DataFrame, max_picks: int, shortlist: int, scratch: Scratch
) -> list[Gain]:
    """Greedily select from the top sources, stopping once a source outside the shortlist could rank higher.

    Marginal gains never increase, so the best excluded source is an upper bound for all excluded sources.
    Items are pre-aggregated to one count per combination of shortlisted sources, and each pick scans only those counts.
    """
    top_sources = _get_top_sources(uncovered, shortlist + 1)
    candidates = top_sources[:shortlist]
    excluded = top_sources[shortlist:]
    combination_counts = scratch.keep(
        uncovered.where(F.col("source").isin([gain.source for gain in candidates]))
        .groupBy("item_id")
        .agg(F.sort_array(F.collect_list("source")).alias("sources"))
        .groupBy("sources")
        .agg(F.count("*").alias("items"))
    )
    picks = candidates[:1]
    while 0 < len(picks) < max_picks:
        remaining = combination_counts.where(
            ~F.arrays_overlap("sources", F.lit([pick.source for pick in picks]))
        )
        best = _get_top_sources(
            remaining.select(F.explode("sources").alias("source"), "items"), 1
        )
        if not best or any(gain.beats(best[0]) for gain in excluded):
            break
        picks += best
    return picks


def select_feeds(
    sightings: DataFrame, budget: int = 10, shortlist: int = SHORTLIST_SIZE
) -> DataFrame:
    """Select up to `budget` sources by greedy maximum coverage: each adds the most uncovered promoted items."""
    picks: list[Gain] = []
    with Scratch(sightings.sparkSession) as scratch:
        promoted = sightings.where(is_promotion()).selectExpr(
            "source", "item_id", "1 AS items"
        )
        uncovered = scratch.keep(promoted.distinct())
        total_items = uncovered.select("item_id").distinct().count()
        while sum(pick.items for pick in picks) < total_items and len(picks) < budget:
            if picks:
                covered = uncovered.where(
                    F.col("source").isin([pick.source for pick in picks])
                ).select("item_id")
                uncovered = scratch.keep(
                    salted_join(
                        uncovered, covered, ["item_id"], ["source"], "left_anti"
                    )
                )
            picks += _pick_from_shortlist(
                uncovered, budget - len(picks), shortlist, scratch
            )

    selected = pd.DataFrame(picks, columns=["source", "added_items"]).astype(
        {"added_items": "int64"}
    )
    selected.insert(0, "pick_no", selected.index + 1)
    selected["covered_items"] = selected["added_items"].cumsum()
    selected["coverage"] = selected["covered_items"] / total_items
    schema = "pick_no int, source string, added_items bigint, covered_items bigint, coverage double"
    return sightings.sparkSession.createDataFrame(
        pa.Table.from_pandas(selected), schema
    )
