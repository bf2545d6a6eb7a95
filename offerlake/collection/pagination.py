"""Replay the pagination stop conditions to determine which archived pages a run would have used.

The collector reads its sources in order and stops each at the first page that is missing, has no offers,
or has only keys already seen in the run. Keys on pages after a stop do not count as seen, so one source's
stop page can affect the next one's, and the rule cannot be expressed as a single window function.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.collection.page_classes import classify_pages
from offerlake.operators.measures import min_measure
from offerlake.operators.skew import lookup_join, salted_join, with_group_aggregates
from offerlake.schemas import PAGE_ID
from offerlake.sources.pages import DEFAULT_MAX_PAGES, check_max_pages
from offerlake.sources.scratch import Scratch

# Runs with at most this many offers are replayed within a single row; larger runs use the distributed algorithm.
FOLD_LIMIT = 5_000

_RUN_KEYS = ["execution_id"]
_VISIT_KEYS = ["execution_id", "source_index"]

_FOLD_EXPR = """
    aggregate(
        pages,
        struct(
            CAST(array() AS array<string>) AS seen,
            CAST(array() AS array<struct<source_index: int, page: int, new_keys: bigint>>) AS kept
        ),
        (run, next) -> IF(
            (next.page = 1 OR exists(run.kept, p -> p.source_index = next.source_index AND p.page = next.page - 1))
                AND size(array_except(next.keys, run.seen)) > 0,
            struct(
                array_union(run.seen, next.keys) AS seen,
                array_append(run.kept, struct(
                    next.source_index AS source_index,
                    next.page AS page,
                    bigint(size(array_except(next.keys, run.seen))) AS new_keys
                )) AS kept
            ),
            run
        ),
        run -> run.kept
    )
"""


def _fold_runs(page_keys: DataFrame) -> DataFrame:
    """Replay each run page by page within a single row. The caller must check that the runs are small enough."""
    return (
        page_keys.repartition(*_RUN_KEYS)
        .groupBy(PAGE_ID)
        .agg(F.collect_set("dedupe_key").alias("keys"))
        .groupBy(_RUN_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("source_index", "page", "keys"))
            ).alias("pages")
        )
        .select(*_RUN_KEYS, F.inline(F.expr(_FOLD_EXPR)))
    )


def _scan_sources(source_keys: DataFrame, max_pages: int) -> DataFrame:
    """Recompute all source depths in parallel, assuming earlier sources stop at their current `depth`."""
    seen_in = F.when(F.col("page") <= F.col("depth"), F.col("source_index"))
    first_seen_df = with_group_aggregates(
        source_keys,
        [*_RUN_KEYS, "dedupe_key"],
        ["source_index"],
        first=min_measure(seen_in),
    )
    is_new = F.coalesce(F.col("first") >= F.col("source_index"), F.lit(True))
    new_key_counts = F.array(
        *[
            F.count_if(is_new & (F.col("page") == page))
            for page in range(1, max_pages + 2)
        ]
    )
    return (
        first_seen_df.groupBy(*_VISIT_KEYS, F.col("depth").alias("assumed"))
        .agg(new_key_counts.alias("gains"))
        .withColumn("depth", F.array_position("gains", 0) - 1)
    )


def _resolve_stops_iteratively(
    page_keys: DataFrame, max_pages: int, scratch: Scratch
) -> DataFrame:
    """Find the stop pages for runs of any size by iterating until the source depths converge.

    The first source converges after one iteration, and each further iteration resolves at least the next one.
    In practice few sources depend on each other, so two to four iterations are enough.
    """
    source_keys = scratch.keep(
        page_keys.groupBy(*_VISIT_KEYS, "dedupe_key").agg(F.min("page").alias("page"))
    )
    pending_df = source_keys.withColumn("depth", F.lit(max_pages))
    converged_dfs = []
    while True:
        visits = scratch.keep(_scan_sources(pending_df, max_pages))
        changed_runs = visits.filter("depth != assumed").select(_RUN_KEYS).distinct()
        converged_dfs.append(
            salted_join(visits, changed_runs, _RUN_KEYS, ["source_index"], "left_anti")
        )
        if changed_runs.isEmpty():
            break
        depths = salted_join(
            visits, changed_runs, _RUN_KEYS, ["source_index"], "left_semi"
        ).select(*_VISIT_KEYS, "depth")
        pending_df = salted_join(source_keys, depths, _VISIT_KEYS, ["dedupe_key"])
    return (
        reduce(DataFrame.unionByName, converged_dfs)
        .select(
            *_VISIT_KEYS, F.posexplode(F.slice("gains", 1, F.col("depth").cast("int")))
        )
        .select(
            *_VISIT_KEYS,
            (F.col("pos") + 1).alias("page"),
            F.col("col").alias("new_keys"),
        )
    )


def select_pages_before_stop(
    inspected_df: DataFrame,
    max_pages: int,
    scratch: Scratch,
    fold_limit: int = FOLD_LIMIT,
) -> DataFrame:
    """Return the pages before each source's stop page, with the number of new keys each adds to its run."""
    in_range = F.col("page").between(1, check_max_pages(max_pages))
    page_keys = inspected_df.filter(F.col("is_offer") & in_range).select(
        *PAGE_ID, "dedupe_key"
    )
    large_runs = (
        page_keys.groupBy(_RUN_KEYS)
        .count()
        .filter(F.col("count") > fold_limit)
        .select(_RUN_KEYS)
    )
    if large_runs.isEmpty():
        return _fold_runs(page_keys)
    large_runs = scratch.keep(large_runs)
    small_df, large_df = (
        lookup_join(page_keys, large_runs, _RUN_KEYS, page_keys.columns, how)
        for how in ("anti", "semi")
    )
    return _fold_runs(small_df).unionByName(
        _resolve_stops_iteratively(large_df, max_pages, scratch)
    )


def assign_page_outcomes(
    classified_pages: DataFrame, selected_pages: DataFrame, max_pages: int
) -> DataFrame:
    """Label each classified page as kept, after the stop or out of range, or with the reason pagination stopped."""
    # The collected list is bounded by `max_pages` entries per source.
    new_keys_by_page = F.map_from_entries(F.collect_list(F.struct("page", "new_keys")))
    visits = selected_pages.groupBy(_VISIT_KEYS).agg(
        new_keys_by_page.alias("gains"), F.max("page").alias("depth")
    )
    page = F.col("page")
    stop_page = F.coalesce("depth", F.lit(0)) + 1
    outcome = (
        F.when(~page.between(1, max_pages), "out_of_range")
        .when(page < stop_page, "kept")
        .when(page > stop_page, "after_stop")
        .when(F.col("page_class") == "ok", "nothing_new")
        .otherwise(F.col("page_class"))
    )
    new_key_count = F.coalesce(F.try_element_at("gains", page), F.lit(0))
    return classified_pages.join(visits, _VISIT_KEYS, "left").select(
        *PAGE_ID, outcome.alias("outcome"), new_key_count.alias("new_keys")
    )


def cut_pagination(
    inspected_df: DataFrame,
    max_pages: int = DEFAULT_MAX_PAGES,
    fold_limit: int = FOLD_LIMIT,
) -> DataFrame:
    """Return the outcome of every inspected page under the collector's stop conditions."""
    scratch = Scratch(inspected_df.sparkSession).until_exit()
    projected_df = scratch.keep(
        inspected_df.select(
            *PAGE_ID, "source", "status", "marked", "is_offer", "dedupe_key"
        )
    )
    return assign_page_outcomes(
        classify_pages(projected_df),
        select_pages_before_stop(projected_df, max_pages, scratch, fold_limit),
        max_pages,
    )
