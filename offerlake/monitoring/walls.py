"""Detect login walls that have no known marker.

These pages are classified as empty, like the end of a listing, but can be identified by a redirect or an
input field that is rare on pages with offers. Suspect pages are grouped by normalized text, and each
group is assigned the phrase or redirect path that best distinguishes it from normal pages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.collection.extraction import (
    DEFAULT_SELECTORS,
    Selectors,
    prepare_pages_for_parsing,
)
from offerlake.collection.normalization import filter_valid_cards
from offerlake.collection.page_classes import (
    BLOCKED_PAGE_MARKERS,
    contains_marker,
    page_class,
)
from offerlake.functions.http import succeeded
from offerlake.functions.text import normalize_case_and_whitespace, stripped
from offerlake.operators.ranking import drop_copies, first_per_group
from offerlake.operators.skew import lookup_join, salted_join, ensure_min_partitions
from offerlake.schemas import PAGE_ID
from offerlake.sources.scratch import materialize

_MARKUP = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^<>]*+>"
_INPUT_NAME = r"""(?i)<input\b[^<>]*?\sname\s*=\s*["']?([^\s"'<>]+)"""
_DYNAMIC_TOKEN = r"\b(?=\w*?\d)\w++"


def _url_path(url_col: str) -> Column:
    return F.regexp_extract(url_col, "^[^/]*//[^/?#]*([^?#]*)", 1)


def _redirect_path() -> Column:
    return F.nullif(_url_path("final_url"), _url_path("source"))


def _extract_phrases() -> Column:
    return F.array_distinct(
        F.array_compact(
            F.transform(F.split(F.coalesce("html", F.lit("")), _MARKUP), stripped)
        )
    )


def _classify_pages(
    pages: DataFrame, selectors: Selectors, markers: Sequence[str]
) -> DataFrame:
    """Classify and deduplicate fetched pages, adding login wall signals (`signs`) and, for empty pages, `phrases`."""
    html = F.coalesce("html", F.lit(""))
    input_names = F.regexp_extract_all(html, F.lit(_INPUT_NAME))
    input_signals = F.transform(
        input_names, lambda name: F.concat(F.lit("asks for "), name)
    )
    return (
        prepare_pages_for_parsing(pages.filter(succeeded()))
        .withColumn("offers", F.size(filter_valid_cards(selectors.cards())))
        .withColumns({"marked": contains_marker(markers), "redirect": _redirect_path()})
        .withColumn(
            "signs",
            F.array_append(input_signals, F.concat(F.lit("redirects to "), "redirect")),
        )
        .withColumns(
            {
                "page_class": page_class(),
                "signs": F.array_distinct(F.array_compact("signs")),
            }
        )
        .withColumn(
            "phrases", F.when(F.col("page_class") == "empty", _extract_phrases())
        )
        .select(
            *PAGE_ID,
            "source",
            "collected_at",
            "page_class",
            "redirect",
            "phrases",
            "signs"
        )
        .transform(drop_copies, PAGE_ID)
    )


def _find_suspect_pages(classified_pages: DataFrame) -> DataFrame:
    """Find empty pages with a signal that occurs mostly on pages without offers."""
    signals = classified_pages.select(
        *PAGE_ID, "page_class", F.explode("signs").alias("sign")
    )
    wall_signals = (
        signals.groupBy("sign")
        .agg(F.expr("avg(int(page_class = 'ok')) AS ok_share"))
        .filter("ok_share < 0.1")
        .select("sign")
    )
    matches = salted_join(
        signals.filter("page_class = 'empty'"), wall_signals, ["sign"], PAGE_ID
    )
    return matches.groupBy(PAGE_ID).agg(F.min("sign").alias("sign"))


def _count_false_positives(
    pages: DataFrame, candidates: DataFrame, normal_pages: DataFrame
) -> DataFrame:
    """Count the `normal_pages` containing each candidate marker. This second scan shuffles phrases only as hashes."""
    phrase = F.explode(
        F.array_compact(F.array_append(_extract_phrases(), _redirect_path()))
    ).alias("phrase")
    page_phrases = ensure_min_partitions(pages.filter(succeeded())).select(
        *PAGE_ID, phrase
    )
    phrase_hashes = page_phrases.select(
        *PAGE_ID, F.xxhash64("phrase").alias("marker_id")
    )
    return (
        lookup_join(
            phrase_hashes,
            candidates.select("marker_id").distinct(),
            ["marker_id"],
            PAGE_ID,
            "left_semi",
        )
        .distinct()
        .join(normal_pages, PAGE_ID, "left_semi")
        .groupBy("marker_id")
        .agg(F.count("*").alias("harmless_pages"))
    )


def detect_unmarked_walls(
    pages: DataFrame,
    selectors: Selectors = DEFAULT_SELECTORS,
    markers: Sequence[str] = BLOCKED_PAGE_MARKERS,
) -> DataFrame:
    """Group suspected login walls by normalized text, returning occurrence statistics and a `proposed_marker`.

    `marker_pages` counts the group's pages that contain the marker as a whole phrase or redirect path.
    `harmless_pages` counts false positives: matching pages that have offers or are legitimately empty.
    The marker is null if the wall has neither a phrase nor a redirect.
    """
    classified_pages = materialize(_classify_pages(pages, selectors, markers))
    normalized_text = F.regexp_replace(
        normalize_case_and_whitespace(F.concat_ws(" ", "redirect", "phrases")),
        _DYNAMIC_TOKEN,
        "#",
    )
    suspect_pages = materialize(
        classified_pages.filter("page_class = 'empty'")
        .join(_find_suspect_pages(classified_pages), PAGE_ID)
        .withColumn("wall_id", F.md5(F.coalesce(normalized_text, "sign")))
    )
    walls = suspect_pages.groupBy("wall_id").agg(
        F.min("sign").alias("evidence"),
        F.min(F.array_join("phrases", " ")).alias("example_text"),
        F.count("*").alias("pages"),
        F.count_distinct("execution_id").alias("runs"),
        F.count_distinct("source").alias("sources"),
        F.min("collected_at").alias("first_seen_at"),
        F.max("collected_at").alias("last_seen_at"),
    )
    phrase = F.explode(F.array_compact(F.array_append("phrases", F.col("redirect"))))
    marker_counts = (
        suspect_pages.select("wall_id", phrase.alias("proposed_marker"))
        .groupBy(
            "wall_id",
            "proposed_marker",
            F.xxhash64("proposed_marker").alias("marker_id"),
        )
        .agg(F.count("*").alias("marker_pages"))
    )
    normal_pages = classified_pages.filter("page_class != 'walled'").join(
        suspect_pages, PAGE_ID, "left_anti"
    )
    marker_stats = salted_join(
        marker_counts,
        _count_false_positives(pages, marker_counts, normal_pages),
        ["marker_id"],
        ["wall_id"],
        "left",
    )
    candidates = marker_stats.drop("marker_id").fillna({"harmless_pages": 0})
    rank_order = [
        "harmless_pages",
        F.desc("marker_pages"),
        F.length("proposed_marker").desc(),
        "proposed_marker",
    ]
    return walls.join(
        first_per_group(candidates, ["wall_id"], rank_order), "wall_id", "left"
    )
