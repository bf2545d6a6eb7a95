"""End-to-end tests for the main ingestion job, from landing files to the history table and reports."""

import json

import pytest

from offerlake.functions.cards import IdPatterns
from offerlake.history.table import HistoryTable
from offerlake.plans.collect import CollectSettings, ingest
from offerlake.schemas import PAGES
from tests.builders import SOURCE, WALL_HTML, card, write_parquet, page
from tests.compare import collect_sorted_tuples

A, B, C = card("MLB1"), card("MLB2"), card("MLB3")
COUNTERS = (
    "execution_id",
    "collected",
    "promotions",
    "inserted",
    "duplicates",
    "persisted",
    "walled",
)


@pytest.fixture
def run_job(spark, tmp_path):
    def run(pages, **options):
        landing_dir = write_parquet(
            tmp_path / "landing" / "pages.parquet", pages, PAGES
        )
        history = HistoryTable(spark, str(tmp_path / "history"))
        return ingest(spark, landing_dir, history, str(tmp_path / "reports"), **options)

    return run


def test_counters_respect_collection_order(spark, run_job, tmp_path):
    runs = {
        "1 repeat on a page": [page(A + A)],
        "2 hidden promotion": [page(card("MLB1", original=None)), page(A + B, 2)],
        "3 nothing new": [
            page(A),
            page(A, 2),
            page(B, 3),
            page(B, 1, 1),
            page(C, 2, 1),
        ],
        "4 failed page": [
            page(A),
            page(WALL_HTML, 2, status=403),
            page(card("MLB9"), 3),
        ],
        "5 one walled source": [page(WALL_HTML), page(A, 1, 1)],
        "6 wall past a stop": [page(""), page(WALL_HTML, 2)],
        "7 only deep pages": [page(A, 6)],
    }
    reports_df = run_job(
        [row | {"execution_id": name} for name, pages in runs.items() for row in pages]
    )
    assert collect_sorted_tuples(reports_df.select("summary.*"), *COUNTERS) == [
        ("1 repeat on a page", 2, 2, 2, 0, True, False),
        ("2 hidden promotion", 2, 1, 1, 0, True, False),
        ("3 nothing new", 3, 3, 1, 2, True, False),
        ("4 failed page", 1, 1, 0, 1, True, False),
        ("5 one walled source", 1, 1, 0, 1, True, True),
        ("6 wall past a stop", 0, 0, None, None, False, False),
        ("7 only deep pages", 0, 0, None, None, False, False),
    ]
    assert collect_sorted_tuples(spark.table("current_promotions"), "item_id") == [
        ("MLB1",),
        ("MLB2",),
        ("MLB3",),
    ]


def test_rerun_inserts_no_rows_and_writes_no_new_version(spark, run_job, tmp_path):
    run_job([page(A + B)])
    manifest_before = HistoryTable(spark, str(tmp_path / "history")).manifest
    assert collect_sorted_tuples(
        run_job([page(A + B)]), "summary.inserted", "summary.duplicates"
    ) == [(0, 2)]
    assert HistoryTable(spark, str(tmp_path / "history")).manifest == manifest_before


def test_crash_after_merge_preserves_report_counts(
    spark, run_job, tmp_path, monkeypatch
):
    original_merge = HistoryTable.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise InterruptedError

    monkeypatch.setattr(HistoryTable, "merge", merge_then_crash)
    with pytest.raises(InterruptedError):
        run_job([page(A + B)])
    assert collect_sorted_tuples(
        spark.read.json(str(tmp_path / "reports")), "summary.inserted"
    ) == [(2,)]


def test_supports_custom_marketplace_and_id_patterns(spark, run_job):
    settings = CollectSettings(
        marketplace="outra", id_patterns=IdPatterns([r"/p/(SKU\d+)"], r"/dept/(\w+)")
    )
    run_job(
        [page(card("SKU7") + A, source="https://other.example/dept/toys")],
        settings=settings,
    )
    assert collect_sorted_tuples(
        spark.table("current_promotions"), "dedupe_key", "category"
    ) == [("outra_SKU7_100.00", "toys")]


def test_dry_run_writes_report_but_not_history(run_job, tmp_path):
    pages = [
        page(B + A + C),
        page(card("MLB4"), 2),
        page(card("MLB5"), 1, 1, source="https://other.example"),
    ]
    run_job(
        pages,
        persist=False,
        sample_size=2,
        settings=CollectSettings(sources=[SOURCE], max_pages=1),
    )
    report = json.loads(
        "".join(path.read_text() for path in tmp_path.glob("reports/*/*.json"))
    )
    assert report["summary"] == {
        "execution_id": "r1",
        "collected": 3,
        "promotions": 3,
        "filtered_out": 0,
        "inserted": None,
        "duplicates": None,
        "persisted": False,
        "walled": False,
    }
    sample = [(offer["item_id"], offer["price"]) for offer in report["sample"]]
    assert sample == [("MLB2", "100.00"), ("MLB1", "100.00")]
    assert not (tmp_path / "history").exists()


@pytest.mark.parametrize("max_pages", [0, 11])
def test_rejects_out_of_range_max_pages(max_pages):
    with pytest.raises(ValueError, match="max_pages"):
        CollectSettings(max_pages=max_pages)
