"""Tests for the physical plan properties that let jobs scale to large tables."""

import re
from pathlib import Path

import pytest

from offerlake.catalog import discover_queries
from offerlake.history.merge import merge_history
from offerlake.history.table import HistoryTable
from offerlake.reports.validation import validate_recent
from offerlake.schemas import HISTORY, STAGED_OFFERS
from offerlake.sources.scratch import Scratch
from offerlake.sources.tables import read_table
from tests.builders import at, make_df, offer


@pytest.fixture
def plan_of(spark, data_dir, setting, capsys):
    """Return a helper that captures the plan of a DataFrame or named query, with AQE off to show reused exchanges."""
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.maxMetadataStringLength", 2000)

    def explain_query(query):
        (
            discover_queries()[query](spark, data_dir)
            if isinstance(query, str)
            else query
        ).explain()
        return capsys.readouterr().out

    return explain_query


def test_page_filters_are_pushed_down_and_html_is_not_shuffled(plan_of):
    plan = plan_of("scan_pages")
    assert re.search(r"PushedFilters: \[.*In\(source.*LessThanOrEqual\(page,5\)", plan)
    assert "html#" not in plan.partition("Exchange")[0]


@pytest.mark.parametrize("name", ["extract_cards", "classify_pages"])
def test_html_is_parsed_once_in_arrow_batches(plan_of, name):
    assert re.findall(r"\w+EvalPython", plan_of(name)) == ["ArrowEvalPython"]


def test_log_lines_are_parsed_once(plan_of):
    assert plan_of("reconcile_run_counts").count("from_json(") == 1


def test_normalization_uses_one_shuffle_and_no_python_udfs(plan_of):
    plan = plan_of("normalize_offers")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["current_promotions", "run_promotions", "sample_run", "dedupe_latest"]
)
def test_partial_window_group_limit_precedes_every_shuffle(plan_of, name):
    exchange_children = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan_of(name))
    assert exchange_children and all(
        re.search("WindowGroupLimit.*Partial", node) for node in exchange_children
    )


@pytest.mark.parametrize(
    "name", ["price_spells", "returning_prices", "daily_price_bars"]
)
def test_timelines_scan_three_columns_once(plan_of, name):
    scans = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert scans == [
        "struct<collected_at:timestamp,item_id:string,price:decimal(18,2)>"
    ]


def test_reports_prune_unused_columns_through_current_offers(plan_of):
    plan = plan_of("top_sellers")
    assert "TakeOrderedAndProject" in plan
    assert "title" not in plan and "url" not in plan


def test_history_audit_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of("audit_history")


def test_small_batch_is_broadcast_to_avoid_shuffling_history(spark, data_dir, plan_of):
    merged_df = merge_history(
        read_table(spark, data_dir, "price_history"),
        make_df(spark, [offer()], STAGED_OFFERS),
    )
    assert {"LeftSemi", "LeftAnti"} <= set(
        re.findall(r"BroadcastHashJoin .*?(Left\w+), BuildRight", plan_of(merged_df))
    )


def test_validation_prunes_partitions(spark, tmp_path, plan_of):
    history = HistoryTable(spark, str(tmp_path))
    history.create(make_df(spark, [offer()], HISTORY))
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2025-03-02",
        plan_of(validate_recent(history.read(), at(48))),
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("run_promotions", 1), ("triage_fetch_failures", 2), ("retry_policy_audit", 2)],
)
def test_queries_have_no_redundant_shuffles(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


def shuffled_columns(df) -> set[str]:
    columns = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return columns


@pytest.mark.parametrize("name", ["propose_selectors", "detect_unmarked_walls"])
def test_page_content_is_not_shuffled_or_materialized_with_many_input_splits(
    spark, awkward_dir, setting, monkeypatch, name
):
    setting("spark.sql.adaptive.enabled", False)
    setting(
        "spark.sql.files.maxPartitionBytes",
        Path(awkward_dir, "offer_pages.parquet").stat().st_size // 100,
    )
    written_columns, original_keep = set(), Scratch.keep

    def record_columns_and_keep(scratch, df):
        written_columns.update(df.columns, shuffled_columns(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", record_columns_and_keep)
    written_columns |= shuffled_columns(discover_queries()[name](spark, awkward_dir))
    assert "page" in written_columns and not written_columns & {
        "html",
        "found",
        "texts",
        "text",
        "phrase",
    }
