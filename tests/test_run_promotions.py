"""Test that undiscounted sightings suppress later promotions without their text columns being shuffled."""

import random

from offerlake.collection.runs import (
    collected_offers,
    filter_promotions,
    run_promotions,
)
from offerlake.schemas import SIGHTINGS
from tests.builders import make_df, offer
from tests.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.shuffles import sum_shuffle_metric


def test_undiscounted_sighting_text_is_not_shuffled(spark, setting):
    setting("spark.sql.adaptive.enabled", False)
    randbytes = random.Random(1).randbytes

    def measure_shuffle_bytes(title_bytes):
        rows = [
            offer(
                f"MLB{n}",
                original=None,
                card_index=n,
                title=randbytes(title_bytes).hex(),
            )
            for n in range(100)
        ]
        return sum_shuffle_metric(
            run_promotions(make_df(spark, rows, SIGHTINGS)), "shuffleBytesWritten"
        )

    assert measure_shuffle_bytes(1000) == measure_shuffle_bytes(1)


def test_run_promotions_matches_filtered_collected_offers_on_edge_cases(spark):
    suppressed_rows = [
        offer(original=None),
        offer(page=2),
        offer("MLB2", original=100, card_index=1),
        offer("MLB2", page=3),
    ]
    same_page_rows = [
        offer("MLB3", original=50, card_index=2),
        offer("MLB3", card_index=3, title="", seller=None),
    ]
    null_key_rows = [
        offer(None, original=None, card_index=4),
        offer("MLB4", marketplace=None, page=4),
    ]
    null_run_rows = [offer(None, name=None)]
    sightings_df = make_df(
        spark,
        2 * (suppressed_rows + same_page_rows + null_key_rows + null_run_rows),
        SIGHTINGS,
    )
    promotions_df = run_promotions(sightings_df)
    assert_same_rows(
        promotions_df, collect_rows(filter_promotions(collected_offers(sightings_df)))
    )
    assert collect_sorted_tuples(promotions_df, "item_id", "card_index") == [
        (None, 0),
        ("MLB3", 3),
    ]
