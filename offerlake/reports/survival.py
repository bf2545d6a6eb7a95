"""Survival analysis of promotional prices."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.cards import badge
from offerlake.functions.times import DAY, timestamp_literal, periods_between


def promotion_survival(history: DataFrame, ended_before: datetime) -> DataFrame:
    """Compute the Kaplan-Meier curve for each badge by price age in whole days.

    A price last seen before `ended_before` has ended. The rest may still be active and are right-censored:
    they count as at risk up to their age, but not as ended. The windows run over one row per badge and age.
    """
    age_days = F.greatest(
        periods_between("inserted_at", "last_seen_at", DAY), F.lit(0)
    ).cast("int")
    has_ended = F.col("last_seen_at") < timestamp_literal(ended_before)
    badge_window = Window.partitionBy("badge")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        badge_window.orderBy(F.desc("age_days"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        badge_window.orderBy("age_days")
    )
    return (
        history.groupBy(badge().alias("badge"), age_days.alias("age_days"))
        .agg(
            F.count_if(has_ended).alias("ended"),
            F.count_if(~has_ended).alias("censored"),
        )
        .withColumn("at_risk", at_risk)
        .select(
            "badge",
            "age_days",
            "at_risk",
            "ended",
            "censored",
            survival.alias("survival"),
        )
    )
