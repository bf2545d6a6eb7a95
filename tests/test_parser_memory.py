"""Test that parser memory usage stays bounded as the page count grows. All markup is synthetic."""

import gc
import tracemalloc

import pyarrow as pa
import pytest

from offerlake.catalog import discover_queries
from offerlake.collection.extraction import extract_cards
from offerlake.functions import markup
from offerlake.schemas import PAGES, TABLES
from tests.builders import card, make_df, write_parquet, offer, page
from tests.compare import collect_sorted_tuples

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MEGABYTE = 1 << 20


def test_unique_tags_are_freed_without_garbage_collection():
    parser = markup._CardParser(
        markup.Selector(".poly-card"), lambda element: [("url", "href")]
    )

    def measure_peak_bytes(num_pages):
        pages = pa.array([card(f"MLB{number:01000}") for number in range(num_pages)])
        gc.disable()
        tracemalloc.start()
        try:
            assert (
                sum(map(len, parser.read(pages, pa.struct([("url", pa.string())]))))
                == num_pages
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
            gc.enable()

    small_input_peak = measure_peak_bytes(500)
    large_input_peak = measure_peak_bytes(5_000)
    assert large_input_peak < 1.5 * small_input_peak


def test_chunking_and_batching_preserve_page_contents_and_alignment(spark, monkeypatch):
    monkeypatch.setattr(markup, "STRETCH_BYTES", 1_000)
    bodies = [card(f"MLB{number}") * (number % 4) or None for number in range(200)]
    bodies[2] = f"{card('MLB2')}<!--{'x' * 5 * MEGABYTE}-->{card('MLB2')}"
    cards_df = extract_cards(
        make_df(
            spark, [page(html, number) for number, html in enumerate(bodies)], PAGES
        )
    )
    expected = [
        (number, index, f"Item MLB{number}")
        for number in range(200)
        for index in range(number % 4)
    ]
    assert (
        sorted(collect_sorted_tuples(cards_df, "page", "card_index", "title"))
        == expected
    )


def test_session_arrow_batch_size_is_not_overridden(spark):
    spark.conf.set(BATCH_SETTING, "16m")
    try:
        extract_cards(make_df(spark, [page(card())], PAGES))
        assert spark.conf.get(BATCH_SETTING) == "16m"
    finally:
        spark.conf.unset(BATCH_SETTING)


@pytest.fixture
def in_small_batches(spark, monkeypatch, tmp_path):
    """Provide a helper that runs a query on 8 MB of pages per core and returns (rows, page count).

    The parser is patched to fail on input batches larger than 6 MB.
    """
    original_read = markup._CardParser.read

    def read_with_batch_limit(parser, pages, *args):
        if pages.nbytes > 6 * MEGABYTE:
            raise MemoryError(f"a batch of {pages.nbytes} bytes")
        return original_read(parser, pages, *args)

    monkeypatch.setattr(markup._CardParser, "read", read_with_batch_limit)
    spark.conf.unset(BATCH_SETTING)
    items = [
        f"MLB{1_000_000 + number}"
        for number in range(8 * spark.sparkContext.defaultParallelism)
    ]
    bodies = [
        card(item).replace("poly-component__seller", "loja-v2")
        + f"<!--{'x' * MEGABYTE}-->"
        for item in items
    ]
    rows_by_table = {
        "offer_pages": [
            page(html, source_index=index) for index, html in enumerate(bodies)
        ],
        "price_history": [offer(item) for item in items],
        "feed_categories": [],
    }
    for name in rows_by_table:
        write_parquet(tmp_path / f"{name}.parquet", rows_by_table[name], TABLES[name])
    return lambda query, *columns: (
        collect_sorted_tuples(
            discover_queries()[query](spark, str(tmp_path)), *columns
        ),
        len(items),
    )


def test_cut_pagination_uses_small_batches(in_small_batches):
    rows, num_pages = in_small_batches("cut_pagination", "outcome", "new_keys")
    assert rows == [("kept", 1)] * num_pages


def test_dry_run_uses_small_batches(in_small_batches):
    rows, num_pages = in_small_batches("collect_dry_run", "sample_no", "promotions")
    assert rows == [(number, num_pages) for number in range(1, 6)]


def test_persisted_run_uses_small_batches(in_small_batches):
    rows, num_pages = in_small_batches(
        "collect_run_summary", "collected", "inserted", "duplicates"
    )
    assert rows == [(num_pages, 0, num_pages)]


def test_block_page_detection_uses_small_batches(in_small_batches):
    rows, _ = in_small_batches("detect_unmarked_walls", "wall_id")
    assert rows == []


def test_card_extraction_uses_small_batches(in_small_batches):
    rows, num_pages = in_small_batches("extract_cards", "card_index", "price_fraction")
    assert rows == [(0, "100")] * num_pages


def test_selector_inference_uses_small_batches(in_small_batches):
    rows, num_pages = in_small_batches(
        "propose_selectors", "field", "proposed_selector", "confirmed_cards"
    )
    assert rows == [("seller", ".loja-v2", num_pages)]


def test_reextraction_uses_small_batches(in_small_batches):
    rows, num_pages = in_small_batches(
        "reextract_changed_layout", "old_sellers", "new_sellers"
    )
    assert rows == [(0, 1)] * num_pages


@pytest.fixture
def in_large_batches(spark, monkeypatch, tmp_path):
    """Provide a helper that runs a query on one 8 MB batch of cards per core and returns (rows, item IDs).

    The parser is patched to fail if it buffers more than 5 MB of parsed cards.
    """
    original_read = markup._CardParser.read

    def read_with_memory_limit(parser, pages, *args):
        baseline_bytes = pa.total_allocated_bytes()
        for chunk in original_read(parser, pages, *args):
            if (
                buffered_bytes := pa.total_allocated_bytes() - baseline_bytes
            ) > 5 * MEGABYTE:
                raise MemoryError(f"{buffered_bytes} bytes of cards")
            yield chunk

    monkeypatch.setattr(markup._CardParser, "read", read_with_memory_limit)
    items = [
        f"MLB{1_000_000 + number}"
        for number in range(32 * spark.sparkContext.defaultParallelism)
    ]
    bodies = [card(item).replace("Item ", "x" * (MEGABYTE // 4)) for item in items]
    rows_by_table = {
        "offer_pages": [
            page(html, source_index=index) for index, html in enumerate(bodies)
        ],
        "price_history": [offer(item) for item in items[:3]],
        "feed_categories": [],
    }
    for name in rows_by_table:
        write_parquet(tmp_path / f"{name}.parquet", rows_by_table[name], TABLES[name])
    spark.conf.set(BATCH_SETTING, "64m")
    yield lambda query, *columns: (
        collect_sorted_tuples(
            discover_queries()[query](spark, str(tmp_path)), *columns
        ),
        items,
    )
    spark.conf.unset(BATCH_SETTING)


def test_dry_run_uses_bounded_memory_on_large_batch(in_large_batches):
    rows, items = in_large_batches(
        "collect_dry_run", "sample_no", "item_id", "promotions"
    )
    assert rows == [
        (number, item, len(items)) for number, item in enumerate(items[:5], 1)
    ]


def test_persisted_run_uses_bounded_memory_on_large_batch(in_large_batches):
    rows, items = in_large_batches(
        "collect_run_summary", "collected", "inserted", "duplicates"
    )
    assert rows == [(len(items), len(items) - 3, 3)]


def test_card_extraction_uses_bounded_memory_on_large_batch(in_large_batches):
    rows, items = in_large_batches("extract_cards", "source_index", "title")
    assert sorted(
        (index, title.count("x"), title.lstrip("x")) for index, title in rows
    ) == [(index, MEGABYTE // 4, item) for index, item in enumerate(items)]
