"""Column expressions for exact prices, discounts and history keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.columns import ColumnOrName, as_column
from offerlake.schemas import MONEY


def extract_digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def parse_price(integer_part: ColumnOrName, cents: ColumnOrName) -> Column:
    """Parse a price from its displayed parts, such as `1.299` and `9` for 1299.90.

    Non-digits are ignored. The result is null if the integer part has no digits or overflows the `MONEY` type.
    """
    padded_cents = F.rpad(F.coalesce(extract_digits(cents), F.lit("")), 2, "0")
    amount = F.concat(extract_digits(integer_part), F.lit("."), padded_cents).try_cast(
        MONEY
    )
    return F.when(as_column(integer_part).rlike("[0-9]"), amount)


def is_promotion(
    price: ColumnOrName = "price", original: ColumnOrName = "original_price"
) -> Column:
    """Check whether the original price is present and greater than the price. Never null."""
    return F.coalesce(as_column(original) > as_column(price), F.lit(False))


def percent_below(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the unrounded percentage by which `value` is below `base`, or null if `base` is zero."""
    return F.try_divide((as_column(base) - as_column(value)) * 100, base).cast("double")


def discount_percent(
    price: ColumnOrName = "price", original: ColumnOrName = "original_price"
) -> Column:
    """Return the discount percentage rounded to two decimals, or null if the offer is not a promotion.

    Stored discounts round the double's exact binary value, so a drop from 200.00 to 194.65 gives 2.67. `format_number`
    matches this, whereas `round` and `bround` use the decimal representation 2.675 and give 2.68.
    """
    rounded = F.format_number(percent_below(price, original), 2).cast("double")
    return F.when(is_promotion(price, original), rounded)


def dedupe_key() -> Column:
    """Build the history deduplication key. It includes the price, so each new price for an item creates a new row."""
    return F.concat(
        "marketplace", F.lit("_"), "item_id", F.lit("_"), F.col("price").cast("string")
    )


def hundredths(percent: ColumnOrName = "discount_percent") -> Column:
    """Convert a two-decimal percentage to integer basis points so that sums are order-independent."""
    return F.rint(as_column(percent) * 100).cast("long")


def ratio_to_one_decimal(numerator: Column, denominator: Column) -> Column:
    """Divide two exact, non-negative numbers, rounding half up to one decimal. Null if the denominator is zero."""
    tenths = F.call_function(
        "div", numerator * 20 + denominator, F.nullifzero(denominator) * 2
    )
    return tenths / 10.0


def mean_discount() -> Column:
    """Return an aggregate for the exact mean of the non-null discounts, rounded half up to one decimal."""
    return ratio_to_one_decimal(F.sum(hundredths()), F.count("discount_percent") * 100)
