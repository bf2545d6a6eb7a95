"""Histogram-based discount quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.money import hundredths


def discount_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute discount quantiles per category from a histogram with bins of 0.01 percentage points.

    The histogram has at most 10,001 bins regardless of the history's size. Histograms merge by summing
    bin counts, and the result is exact for discounts with up to two decimal places.
    """
    cumulative_count = F.sum("rows").over(
        Window.partitionBy("category_name").orderBy("bin")
    )
    total_count = F.sum("rows").over(Window.partitionBy("category_name"))
    quantiles = [
        F.expr(f"min(IF(100 * so_far >= {p:d} * overall, discount, NULL)) AS p{p:d}")
        for p in percentiles
    ]
    return (
        history.filter("discount_percent IS NOT NULL")
        .groupBy("category_name", hundredths().alias("bin"))
        .agg(F.count("*").alias("rows"), F.max("discount_percent").alias("discount"))
        .withColumns({"so_far": cumulative_count, "overall": total_count})
        .groupBy("category_name")
        .agg(F.sum("rows").alias("promotions"), *quantiles)
    )
