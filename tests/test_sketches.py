"""Tests that sketch-based estimates stay within their stated error bounds."""

from pathlib import Path

from offerlake.operators.frequent import frequent_values
from offerlake.sketches import queries
from offerlake.sketches.known_keys import probe_bloom_filter, write_bloom_filter
from offerlake.sketches.reach import item_reach, write_daily_sketches
from tests.compare import assert_same_rows, collect_rows, run_sql, collect_sorted_tuples


def test_item_reach_is_within_error_bounds(spark, tables):
    exact_rows = run_sql(
        tables,
        """WITH seen AS (SELECT DISTINCT category, collected_at::DATE AS day, item_id FROM offer_sightings)
           SELECT d.category, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT item_id)
           FROM (SELECT DISTINCT category, day FROM seen) d
           JOIN seen s ON s.category = d.category AND s.day BETWEEN d.day - 6 AND d.day
           GROUP BY ALL ORDER BY ALL""",
    )
    for estimated, row in zip(
        collect_sorted_tuples(queries.approx_item_reach(spark, tables), "*"),
        exact_rows,
        strict=True,
    ):
        expected = tuple(row.values())
        assert estimated[:2] == expected[:2]
        assert all(
            abs(estimated[i] - expected[i]) <= max(2, 0.05 * expected[i])
            for i in (2, 3)
        )


def test_sketches_have_bounded_size_and_merge_across_writes(spark, tmp_path):
    for start_id in (0, 100_000):
        items = spark.range(start_id, start_id + 200_000)
        sightings = items.selectExpr(
            "'c' AS category",
            "timestamp_seconds(0) AS collected_at",
            "string(id) AS item_id",
        )
        write_daily_sketches(sightings, str(tmp_path))
    ((daily_reach, weekly_reach),) = collect_sorted_tuples(
        item_reach(spark, str(tmp_path)), "items_day", "items_week"
    )
    assert daily_reach == weekly_reach and abs(daily_reach - 300_000) < 9_000
    assert (
        max(
            len(row["items"]) for row in collect_rows(spark.read.parquet(str(tmp_path)))
        )
        < 17_000
    )


def test_discount_quantiles_are_exact_for_two_decimals(spark, tables):
    sorted_discounts = "list_sort(list(discount_percent))"
    quantiles = ", ".join(
        f"{sorted_discounts}[({p} * count(*) + 99) // 100] AS p{p}"
        for p in (10, 50, 90, 99)
    )
    query = f"""SELECT category_name, count(*) AS promotions, {quantiles}
                FROM price_history WHERE discount_percent IS NOT NULL GROUP BY 1"""
    assert_same_rows(
        queries.approx_discount_quantiles(spark, tables), run_sql(tables, query)
    )


def assert_frequent(frequent_df, exact_counts, row_count):
    estimates = {
        (dimension, value): n
        for dimension, value, n in collect_sorted_tuples(frequent_df, "*")
    }
    assert estimates.keys() >= {
        key for key, n in exact_counts.items() if n >= 0.001 * row_count
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.0005 * row_count >= abs(estimate - exact_counts[key])
        )


def test_frequent_items_are_within_error_bounds(spark, tables):
    query = "SELECT name, value, count(*) AS n FROM (UNPIVOT offer_sightings ON item_id, seller) GROUP BY ALL"
    exact_counts = {
        (row["name"], row["value"]): row["n"] for row in run_sql(tables, query)
    }
    row_count = sum(n for (name, _), n in exact_counts.items() if name == "item_id")
    assert_frequent(
        queries.approx_frequent_items(spark, tables), exact_counts, row_count
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 600_000, numPartitions=6).selectExpr(
        "string(IF(id % 3 = 0, -int(sqrt(id) / 2), id)) AS v"
    )
    exact_counts = {
        ("v", value): n
        for value, n in collect_sorted_tuples(
            df.groupBy("v").count().filter("count > 1"), "*"
        )
    }
    assert_frequent(frequent_values(df, ["v"]), exact_counts, 600_000)


def test_known_keys_have_no_false_negatives_and_few_false_positives(spark, tables):
    query = "SELECT DISTINCT dedupe_key, dedupe_key IN (SELECT dedupe_key FROM price_history) FROM staged_offers"
    is_known = dict(row.values() for row in run_sql(tables, query))
    probe_results = collect_sorted_tuples(queries.approx_known_keys(spark, tables), "*")
    assert [key for key, _ in probe_results] == sorted(is_known)
    assert all(maybe_known for key, maybe_known in probe_results if is_known[key])
    false_positive_flags = [
        maybe_known for key, maybe_known in probe_results if not is_known[key]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_bloom_filter_at_capacity_stays_within_size_and_error_bounds(spark, tmp_path):
    keys = spark.range(600_000).selectExpr("id", "concat('key_', id) AS dedupe_key")
    path = str(tmp_path / "filter")
    write_bloom_filter(keys.filter("id < 500000"), path)
    assert sum(file.stat().st_size for file in Path(path).iterdir()) <= 4 * 500_000
    assert (
        probe_bloom_filter(keys.filter("id < 500000"), path)
        .filter("NOT maybe_known")
        .isEmpty()
    )
    assert (
        probe_bloom_filter(keys.filter("id >= 500000"), path)
        .filter("maybe_known")
        .count()
        < 1_200
    )
