"""Table-driven tests for the price, discount, card field and timestamp functions."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlake.functions import cards, money, text, times
from tests.brute_force import rounded_discount
from tests.compare import collect_rows


def assert_function_cases(spark, function, cases):
    """Check a column function against test cases of the form `(*arguments, expected)`."""
    *arguments, expected = zip(*cases, strict=True)
    df = spark.createDataFrame(
        pa.table({f"argument{n}": values for n, values in enumerate(arguments)})
    )
    columns = [
        F.col(name).cast("decimal(18,2)" if "decimal" in dtype else dtype)
        for name, dtype in df.dtypes
    ]
    assert (
        tuple(
            row["result"]
            for row in collect_rows(df.select(function(*columns).alias("result")))
        )
        == expected
    )


def test_parse_price_ignores_non_digit_characters(spark):
    cases = [
        ("999", "90", Decimal("999.90")),
        ("1.855", None, Decimal("1855.00")),
        ("150", "", Decimal("150.00")),
        ("12.345.678", "05", Decimal("12345678.05")),
        ("10", "5", Decimal("10.50")),
        ("10", "999", Decimal("10.99")),
        ("-5", None, Decimal("5.00")),
        ("1.299,90", None, Decimal("129990.00")),
        ("0", None, Decimal(0)),
        ("0" * 50 + "9" * 16, "99", Decimal("9" * 16 + ".99")),
        ("1" * 17, "00", None),
        ("1" * 60, "00", None),
        ("R$", "90", None),
        ("", "90", None),
        (None, "90", None),
    ]
    assert_function_cases(spark, money.parse_price, cases)


def test_discount_percent_uses_binary_float_rounding(spark):
    cases = [
        ("999.90", "1299.90", 23.08),
        ("194.65", "200", 2.67),
        ("179.75", "200", 10.12),
        ("99.99", "200", 50.01),
        ("999.99", "1000", 0.0),
        ("0", "10", 100.0),
        ("100", "100", None),
        ("100", "90", None),
        ("0", "0", None),
    ]
    assert_function_cases(
        spark,
        money.discount_percent,
        [(Decimal(a), Decimal(b), percent) for a, b, percent in cases],
    )


def test_discount_percent_matches_python_on_rounding_ties_and_large_prices(spark):
    pairs = [(Decimal(cents) / 100, Decimal(200)) for cents in range(20_000)]
    randrange = random.Random(1).randrange
    pairs += [
        (price * (scale := randrange(1, 10**13)), original * scale)
        for price, original in pairs[::7]
    ]
    assert_function_cases(
        spark,
        money.discount_percent,
        [(*pair, rounded_discount(*pair)) for pair in pairs],
    )


def test_ratios_round_half_up(spark):
    assert_function_cases(
        spark,
        money.ratio_to_one_decimal,
        [(1005, 100, 10.1), (100499, 10000, 10.0), (0, 3, 0.0), (1, 0, None)],
    )


def test_item_id_prefers_catalogue_id_over_listing_id(spark):
    cases = [
        ("/p/MLB111111", "MLB111111"),
        ("/MLB-2222222-x", "MLB-2222222"),
        ("/p/MLB550?deal=MLB779362", "MLB550"),
        ("/MLB-4049279695-x?t=MLB-9999999", "MLB-4049279695"),
        ("/MLB-123456?r=/p/MLB7", "MLB7"),
        ("/MLB-12345", None),
        ("/p/mlb1", None),
        (None, None),
    ]
    assert_function_cases(spark, cards.item_id, cases)


def test_seller_name_strips_por_prefix_once(spark):
    cases = [
        ("POR Loja", "Loja"),
        ("\xa0por  por x ", "por x"),
        ("Porto", "Porto"),
        ("Por ", "Por"),
        (" ", None),
    ]
    assert_function_cases(spark, cards.seller_name, cases)


def test_image_url_does_not_fall_back_when_data_src_is_placeholder(spark):
    cases = [
        ("a", "b", "a"),
        ("", "b", "b"),
        ("data:x", "b", None),
        (None, "data:x", None),
        (None, "", None),
    ]
    assert_function_cases(spark, cards.image_url, cases)


def test_promotion_type_ignores_non_promotional_badges(spark):
    cases = [
        ("OFERTA DO DIA", "Oferta relâmpago", "OFERTA DO DIA"),
        (None, "Oferta relâmpago", "OFERTA RELÂMPAGO"),
        ("MAIS VENDIDO", " super\xa0 oferta\n", "SUPER OFERTA"),
        ("MAIS VENDIDO", None, None),
    ]
    assert_function_cases(spark, cards.promotion_type, cases)


def test_normalizes_unicode_case_and_whitespace(spark):
    cases = [(" Loja\u2003 JOSE\u0301", "loja jos\xe9"), ("\xa0", None), (None, None)]
    assert_function_cases(
        spark,
        lambda name: text.normalize_case_and_whitespace(text.normalize_unicode(name)),
        cases,
    )


def test_parse_zoned_time_requires_time_zone_and_valid_datetime(spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    cases = [
        ("2025-03-01T12:00:00Z", noon),
        ("2025-03-01T12:00Z", noon),
        ("2025-03-01T09:00:00.000001-03:00", noon.replace(microsecond=1)),
        ("2025-03-01T17:30:00,5+0530", noon.replace(microsecond=500_000)),
        ("2025-03-01T12:00:00", None),
        ("2025-02-30T12:00:00Z", None),
        ("2025-03-01T25:00:00Z", None),
        ("2025-03-01", None),
    ]
    assert_function_cases(spark, times.parse_zoned_time, cases)


def test_datetime_functions_ignore_session_time_zone(spark):
    # DST starts on this date in the session time zone, so local time jumps from 02:00 to 03:00.
    timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    assert_function_cases(spark, times.utc_date, [(timestamp, date(2025, 3, 9))])
    assert_function_cases(spark, times.local_date, [(timestamp, date(2025, 3, 8))])
    assert_function_cases(
        spark,
        times.local_time,
        [(timestamp.replace(hour=5), datetime(2025, 3, 9, 2, 30))],
    )
    assert_function_cases(
        spark,
        lambda col: times.shift_timestamp(col, times.DAY),
        [(timestamp, timestamp.replace(day=10))],
    )


def test_to_utc_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.to_utc(datetime(2025, 3, 1))
