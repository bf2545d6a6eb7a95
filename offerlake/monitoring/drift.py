"""Detect layout changes from sudden drops in a field's fill rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import has_text
from offerlake.functions.times import utc_date
from offerlake.schemas import CARD_ID

MONITORED_FIELDS = ("title", "url", "price_fraction", "previous_fraction", "seller")


def selector_drift(
    cards: DataFrame, fields: Sequence[str] = MONITORED_FIELDS, baseline_days: int = 7
) -> DataFrame:
    """Compute each field's fill rate per UTC day, setting `alert` when it is below half the trailing baseline."""
    filled_flags = [has_text(field).alias(field) for field in fields]
    lookback = (
        Window.partitionBy("field")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        cards.select(*CARD_ID, utc_date("collected_at").alias("day"), *filled_flags)
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("cards"),
            *[F.count_if(field).alias(field) for field in fields]
        )
        .unpivot(["day", "cards"], list(fields), "field", "filled")
        .withColumns(
            {
                "cards_before": F.sum("cards").over(lookback),
                "filled_before": F.sum("filled").over(lookback),
            }
        )
        .selectExpr(
            "day",
            "field",
            "cards",
            "filled",
            "filled / cards AS fill_rate",
            "filled_before / cards_before AS baseline",
            # Decimal products compare exactly and cannot overflow.
            "coalesce(2BD * filled * cards_before < 1BD * filled_before * cards, false) AS alert",
        )
    )
