"""Backfill the price history using only archived sightings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.collection.runs import run_promotions
from offerlake.functions.money import dedupe_key
from offerlake.history.merge import as_batch, collapse_runs
from offerlake.operators.timeline import hot_key_condition


def _build_history(sightings: DataFrame) -> DataFrame:
    return collapse_runs(as_batch(run_promotions(sightings)))


def _item_partition_key() -> Column:
    """Return a cheaper proxy for the dedupe key: the item ID suffix that equal keys share. Null if the key is null."""
    return F.when(
        F.isnotnull("marketplace") & F.isnotnull("price"),
        F.substring_index("item_id", "_", -1),
    )


def _repartition_by_key(sightings: DataFrame) -> DataFrame:
    """Repartition sightings by dedupe key, sorting first so that repeated strings compress well in the shuffle."""
    # An explicit partition count stops AQE from coalescing partitions based on their compressed size.
    num_partitions = int(
        sightings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return sightings.sortWithinPartitions("item_id", "price").repartition(
        num_partitions, dedupe_key()
    )


def rebuild_history(sightings: DataFrame) -> DataFrame:
    """Rebuild the history, including its run markers, from the promotions of all runs.

    Every step compares only sightings with the same key, so one shuffle by key is enough. Hot items would skew
    that shuffle, so they are deduplicated per run and only their partial results are combined.
    """
    sightings = sightings.withColumn("_item", _item_partition_key())
    is_hot = F.coalesce(hot_key_condition(sightings, "_item"), F.lit(True))
    return _build_history(_repartition_by_key(sightings.filter(~is_hot))).unionByName(
        _build_history(sightings.filter(is_hot))
    )
