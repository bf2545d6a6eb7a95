"""Tests for model quality on held-out data and for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from offerlake.models import queries
from offerlake.models.categories import classify_items
from offerlake.models.fair_price import estimate_fair_price
from offerlake.models.price_drop import predict_price_drop
from offerlake.models.seller_segments import segment_sellers
from offerlake.schemas import HISTORY, ITEM_LABELS, SIGHTINGS
from offerlake.sources.tables import read_table
from offerlake.specs import spec_sql
from tests.builders import at, make_df, money, offer
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_tuples

LAST_PRICES = f"""
    WITH seen AS ({spec_sql("observations")}), latest AS (
        SELECT item_id, arg_max(price, collected_at) AS last_price FROM seen
        WHERE collected_at >= '2025-03-15' AND collected_at < '2025-03-22' GROUP BY 1
    )
    SELECT *, EXISTS (FROM seen WHERE item_id = latest.item_id AND price < last_price
                      AND collected_at >= '2025-03-22' AND collected_at < '2025-03-29') AS drops
    FROM latest
"""
PRICED_ITEMS = f"""
    SELECT item_id, category, price, is_new FROM ({spec_sql("current_promotions")})
    JOIN (SELECT item_id, min(collected_at) >= '2025-02-08' AS is_new FROM price_history GROUP BY 1) USING (item_id)
    WHERE price > 0
"""
PROFILES = """
    SELECT seller, avg(coalesce(discount_percent, 0)) AS mean_discount, count(promotion_type) / count(*) AS badge_share,
           count(*) / count(DISTINCT item_id) AS prices_per_item
    FROM price_history WHERE seller IS NOT NULL GROUP BY 1
"""


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize(
    ("query", "estimates", "statement"),
    [
        (
            queries.classify_item_category,
            ["predicted_category", "confidence"],
            f"SELECT item_id, category AS feed_category FROM ({spec_sql('current_promotions')})",
        ),
        (queries.predict_price_drop, ["drop_probability"], LAST_PRICES),
        (queries.estimate_fair_price, ["fair_price"], f"{PRICED_ITEMS} AND is_new"),
        (queries.segment_sellers, ["segment"], PROFILES),
    ],
    ids=["categories", "drops", "fair prices", "segments"],
)
def test_non_prediction_columns_match_reference_sql(
    spark, tables, query, estimates, statement
):
    result_df = query(spark, tables)
    assert_same_rows(
        result_df.dropna(subset=estimates).drop(*estimates), run_sql(tables, statement)
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_category_accuracy_on_held_out_items(spark, data_root, scale, accuracy):
    input_dir = str(data_root / scale)
    held_out_df = read_table(spark, input_dir, "item_labels").where(
        "held_out AND checked_category IS NOT NULL"
    )
    evaluation_df = queries.classify_item_category(spark, input_dir).join(
        held_out_df, "item_id"
    )
    assert (
        evaluation_df.selectExpr(
            "avg(int(predicted_category = checked_category))"
        ).first()[0]
        >= accuracy
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    titles = {"MLB1": "Fone azul", "MLB2": "Geladeira", "MLB3": "FONE AZUL", "MLB4": ""}
    history_df = make_df(
        spark, [offer(item, title=title) for item, title in titles.items()], HISTORY
    )

    def predict(*labels):
        rows = [dict(zip(ITEM_LABELS.names, label, strict=True)) for label in labels]
        predictions_df = classify_items(history_df, make_df(spark, rows, ITEM_LABELS))
        return dict(
            collect_sorted_tuples(predictions_df, "item_id", "predicted_category")
        )

    assert (
        predict(
            ("MLB1", "phones", False), ("MLB2", "home", False), ("MLB3", "toys", True)
        )["MLB3"]
        == "phones"
    )
    assert set(predict(("MLB4", "phones", False)).values()) == {"phones"}
    assert set(predict(("MLB3", "toys", True)).values()) == {None}


def test_price_drop_model_meets_auc_and_calibration_thresholds(spark, large):
    outcomes_pdf = pd.DataFrame(run_sql(large, LAST_PRICES))
    evaluation_pdf = pd.DataFrame(
        collect_rows(queries.predict_price_drop(spark, large))
    ).merge(outcomes_pdf, on="item_id")
    drops = evaluation_pdf["drops"]
    ranks = evaluation_pdf["drop_probability"].rank()
    roc_auc = (ranks[drops].mean() - (drops.sum() + 1) / 2) / (~drops).sum()
    assert roc_auc >= 0.6
    assert abs(evaluation_pdf["drop_probability"].mean() - drops.mean()) <= 0.1


def test_sightings_after_cutoff_do_not_leak_into_predictions(spark, data_dir):
    sightings_df = read_table(spark, data_dir, "offer_sightings")
    cutoff = queries.FORECAST_TIME
    expected_df = predict_price_drop(
        sightings_df.where(F.col("collected_at") < cutoff), cutoff
    )
    assert_same_rows(
        predict_price_drop(sightings_df, cutoff), collect_rows(expected_df)
    )


def test_drop_probability_defaults_to_half_without_training_data(spark):
    predictions_df = predict_price_drop(
        make_df(spark, [offer(price=0)], SIGHTINGS), at(1)
    )
    assert collect_sorted_tuples(predictions_df, "*") == [("MLB1", money(0), 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_fair_price_model_outperforms_category_median_baseline(spark, data_root, scale):
    input_dir = str(data_root / scale)
    train_pdf = pd.DataFrame(
        run_sql(input_dir, f"{PRICED_ITEMS} AND NOT is_new")
    ).astype({"price": float})
    test_pdf = pd.DataFrame(
        collect_rows(queries.estimate_fair_price(spark, input_dir))
    ).astype({"price": float})
    medians = (
        test_pdf["category"]
        .map(train_pdf.groupby("category")["price"].median())
        .fillna(train_pdf["price"].median())
    )
    model_error, baseline_error = (
        np.log(predicted / test_pdf["price"]).abs().median()
        for predicted in (test_pdf["fair_price"], medians)
    )
    assert model_error <= 0.6 * baseline_error


def test_new_item_prices_do_not_leak_into_training(spark):
    def estimate(*rows):
        return collect_sorted_tuples(
            estimate_fair_price(make_df(spark, rows, HISTORY), at(1)), "fair_price"
        )

    train_rows = [
        offer("MLB1", 10, title="Capa"),
        offer("MLB2", 1000, title="Notebook"),
    ]
    cheap_offer, expensive_offer = (
        offer("MLB3", price, hours=1, title="Notebook") for price in (1, 5000)
    )
    assert (
        estimate(*train_rows, cheap_offer)
        == estimate(*train_rows, expensive_offer)
        > [(100,)]
    )
    assert estimate(train_rows[0], expensive_offer) == [(pytest.approx(10),)]
    assert estimate(expensive_offer) == [(None,)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_seller_clustering_converges_with_low_inertia(spark, data_root, scale):
    sellers_pdf = pd.DataFrame(
        collect_rows(queries.segment_sellers(spark, str(data_root / scale)))
    )
    features = sellers_pdf.drop(columns=["seller", "segment"])
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(sellers_pdf["segment"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == sellers_pdf["segment"]).mean() >= 0.98
    assert (
        squared_distances[sellers_pdf.index, sellers_pdf["segment"]].sum()
        <= 0.6 * scaled_features.size
    )


@pytest.mark.parametrize("sellers", [[None], ["Loja"], ["Loja", "Outra"]])
def test_segmentation_handles_fewer_sellers_than_clusters(spark, sellers):
    history_df = make_df(
        spark,
        [offer(f"MLB{n}", seller=seller) for n, seller in enumerate(sellers)],
        HISTORY,
    )
    assert collect_sorted_tuples(segment_sellers(history_df), "seller", "segment") == [
        (name, 0) for name in sellers if name
    ]


def test_fair_price_uses_single_occurrence_token_regardless_of_training_size(spark):
    def estimate(num_items):
        common_token_rows = [
            offer(f"MLB{n}", 10 + n % 2, title="Capa") for n in range(num_items - 1)
        ]
        rare_token_rows = [
            offer("MLB900", 1000, title="Notebook"),
            offer("MLB901", hours=1, title="Notebook"),
        ]
        return (
            estimate_fair_price(
                make_df(spark, common_token_rows + rare_token_rows, HISTORY), at(1)
            )
            .first()
            .fair_price
        )

    assert 100 < estimate(101) == pytest.approx(estimate(100), rel=0.05)


def test_classifier_retains_rare_tokens_in_large_vocabulary(spark):
    titles = [
        " ".join(f"w{token_id}" for token_id in range(start, start + 1000))
        for start in range(0, 270_000, 1000)
    ] * 2
    rows = [
        offer(f"MLB{n}", title=title)
        for n, title in enumerate([*titles, "rare", "rare"])
    ]
    categories = ["home"] * 270 + ["toys"] * 270 + ["toys"]
    labels = [
        {"item_id": f"MLB{n}", "checked_category": category, "held_out": False}
        for n, category in enumerate(categories)
    ]
    prediction_df = classify_items(
        make_df(spark, rows, HISTORY), make_df(spark, labels, ITEM_LABELS)
    ).where("item_id = 'MLB541'")
    assert collect_sorted_tuples(prediction_df, "predicted_category", "confidence") == [
        ("toys", pytest.approx(11 / 12, abs=0.01))
    ]


def test_price_drop_training_includes_two_month_old_sightings(spark):
    old_rows = [
        offer("MLB1", 100 - day, name=f"r{day}", hours=24 * day) for day in range(10)
    ]
    recent_rows = [offer("MLB2", name="recent", hours=24 * 59)]
    predictions_df = predict_price_drop(
        make_df(spark, old_rows + recent_rows, SIGHTINGS), at(24 * 60)
    )
    assert predictions_df.first().drop_probability != 0.5
