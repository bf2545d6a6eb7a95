"""Compare queries that cannot be expressed in SQL against brute-force reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from offerlake.collection import queries as collection
from offerlake.collection.page_classes import inspect_pages
from offerlake.collection.pagination import cut_pagination
from offerlake.feeds.budget import SHORTLIST_SIZE, select_feeds
from offerlake.history import queries as history
from offerlake.plans import queries as plans
from offerlake.pricing import queries as pricing
from offerlake.schemas import CARDS, CATEGORIES
from offerlake.sources.tables import read_table
from offerlake.specs import spec_sql
from offerlake.staging.queries import load_offers_json
from tests import brute_force
from tests.builders import write_parquet
from tests.compare import assert_same_rows, run_sql, table_rows


def normalize_offers_with_sql(cards, tables, work_dir):
    write_parquet(work_dir / "offer_cards.parquet", cards, CARDS)
    write_parquet(
        work_dir / "feed_categories.parquet",
        table_rows(tables, "feed_categories"),
        CATEGORIES,
    )
    return run_sql(work_dir, spec_sql("normalize_offers"))


@pytest.fixture(scope="module")
def cards(tables):
    return brute_force.extracted_cards(table_rows(tables, "offer_pages"))


@pytest.fixture(scope="module")
def offers(cards, tables, tmp_path_factory):
    return normalize_offers_with_sql(cards, tables, tmp_path_factory.mktemp("cards"))


@pytest.fixture(scope="module")
def judged(tables, offers):
    return brute_force.classify_pages(
        table_rows(tables, "offer_pages"), offers, max_pages=5
    )


@pytest.fixture(scope="module")
def stored(tables):
    return table_rows(tables, "price_history")


def test_extract_cards(spark, tables, cards):
    assert_same_rows(collection.extract_cards(spark, tables), cards)


def test_load_offers_json(spark, tables):
    assert_same_rows(
        load_offers_json(spark, tables),
        brute_force.validate_lines(table_rows(tables, "staged_lines")),
    )


def test_upsert_json_batches(spark, tables, stored):
    lines = brute_force.validate_lines(table_rows(tables, "staged_lines"))
    rejected_batch_ids = {line["batch_id"] for line in lines if line["problem"]}
    accepted_lines = [
        line for line in lines if line["batch_id"] not in rejected_batch_ids
    ]
    assert_same_rows(
        plans.upsert_json_batches(spark, tables),
        brute_force.merge_batch(stored, accepted_lines),
    )


def test_merge_recent_window(spark, tables, stored):
    expected = brute_force.merge_batch_within_window(
        stored, table_rows(tables, "staged_offers")
    )
    assert_same_rows(history.merge_recent_window(spark, tables), expected)


def test_merge_change_feed(spark, tables, stored):
    expected = brute_force.change_feed(stored, table_rows(tables, "staged_offers"))
    assert_same_rows(history.merge_change_feed(spark, tables), expected)


@pytest.mark.parametrize("shortlist", [SHORTLIST_SIZE, 2])
def test_select_feeds(spark, tables, shortlist):
    query = "SELECT source, list(item_id) AS items FROM offer_sightings WHERE original_price > price GROUP BY 1"
    items_by_source = {
        row["source"]: set(row["items"]) for row in run_sql(tables, query)
    }
    all_items, covered, expected = set().union(*items_by_source.values()), set(), []
    while covered != all_items and len(expected) < 10:
        negated_gain, source = min(
            (-len(items - covered), source) for source, items in items_by_source.items()
        )
        covered |= items_by_source[source]
        totals = {
            "covered_items": len(covered),
            "coverage": len(covered) / len(all_items),
        }
        expected.append(
            {
                "pick_no": len(expected) + 1,
                "source": source,
                "added_items": -negated_gain,
            }
            | totals
        )
    assert_same_rows(
        select_feeds(read_table(spark, tables, "offer_sightings"), shortlist=shortlist),
        expected,
    )


def test_repeat_price_index(spark, tables):
    rows_by_category, expected = defaultdict(list), []
    for row in run_sql(tables, spec_sql("daily_prices")):
        rows_by_category[row["category"]].append(row)
    for category, rows in rows_by_category.items():
        days, day_codes = np.unique([row["day"] for row in rows], return_inverse=True)
        items, item_codes = np.unique(
            [row["item_id"] for row in rows], return_inverse=True
        )
        design_matrix = np.hstack(
            [np.eye(len(days))[day_codes], np.eye(len(items))[item_codes]]
        )
        effects = np.linalg.lstsq(
            design_matrix, np.log([float(row["price"]) for row in rows])
        )[0]
        connected_days = [0]
        for _ in days:
            connected_days = day_codes[
                np.isin(item_codes, item_codes[np.isin(day_codes, connected_days)])
            ]
        for i, day in enumerate(days):
            index = (
                100 * np.exp(effects[i] - effects[0]) if i in connected_days else None
            )
            expected.append(
                {
                    "category": category,
                    "day": day,
                    "items": sum(day_codes == i),
                    "price_index": index,
                }
            )
    assert_same_rows(pricing.repeat_price_index(spark, tables), expected)


def test_seller_takeover_rank(spark, tables):
    takeovers = run_sql(
        tables,
        """SELECT lag(seller) OVER (PARTITION BY item_id ORDER BY collected_at) AS loser, seller AS winner
           FROM (SELECT DISTINCT ON (item_id, collected_at) * FROM offer_sightings
                 WHERE seller IS NOT NULL ORDER BY price, seller)
           QUALIFY loser <> winner""",
    )
    wins, losses = (
        Counter(row[column] for row in takeovers) for column in ("winner", "loser")
    )
    scores = brute_force.pagerank(
        Counter((row["loser"], row["winner"]) for row in takeovers)
    )
    expected = [
        {
            "seller": name,
            "wins": wins[name],
            "losses": losses[name],
            "score": scores[name],
        }
        for name in scores
    ]
    assert_same_rows(pricing.seller_takeover_rank(spark, tables), expected)
