"""A cheaper merge for large histories that matches keys only against rows in a lookback window.

A key that reappears after the window is inserted again, so it may have several rows, called *versions*.
The merge never reads older rows, so version numbers are assigned at read time.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.times import descending_time_key, to_micros, micros_between
from offerlake.history.merge import (
    LAST_WRITE_WINS_COLUMNS,
    HISTORY_WITH_LINEAGE,
    dedupe_latest,
)
from offerlake.operators.measures import min_measure
from offerlake.operators.ranking import first_per_group
from offerlake.operators.skew import with_group_aggregates
from offerlake.sources.scratch import Scratch

VERSION_ID = ["dedupe_key", "inserted_at", "execution_id"]


def _version_order() -> Column:
    return F.struct(F.col("inserted_by").isNotNull(), "inserted_at", "inserted_by")


def assign_version_numbers(history: DataFrame) -> DataFrame:
    """Add a 1-based `version` per key. A key gains at most about one version per lookback window."""
    version_window = Window.partitionBy("dedupe_key").orderBy(_version_order())
    return history.withColumn("version", F.row_number().over(version_window))


def _assign_runs_to_versions(
    unassigned: DataFrame, lookback: timedelta, scratch: Scratch
) -> DataFrame:
    """Add a `head` column that identifies the first row of each row's version.

    A key's earliest unassigned row starts a version, and runs outside its window are deferred to the next
    iteration. All keys are processed together, so there is one iteration per window that the batch spans.
    """
    earliest_row = min_measure(F.struct("run_ts", "execution_id", "collected_at"))
    is_head = F.col("head.execution_id").eqNullSafe(F.col("execution_id"))
    in_window = is_head | (
        micros_between("head.collected_at", "run_ts") <= to_micros(lookback)
    )
    assigned = []
    while not assigned or not unassigned.isEmpty():
        candidates = scratch.keep(
            with_group_aggregates(
                unassigned, ["dedupe_key"], ["execution_id"], head=earliest_row
            )
        )
        assigned.append(candidates.filter(in_window))
        unassigned = candidates.filter(~in_window).drop("head")
    return reduce(DataFrame.unionByName, assigned)


def merge_recent(
    recent: DataFrame, batch: DataFrame, lookback: timedelta, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of `recent` that the batch updates, and the new versions that it inserts."""
    offers = scratch.keep(dedupe_latest(batch))
    matched = recent.join(
        offers.select("dedupe_key").distinct(), "dedupe_key", "left_semi"
    )
    latest_versions = scratch.keep(
        first_per_group(matched, ["dedupe_key"], [_version_order().desc()])
    )
    # Stored versions get null run columns, so they sort before all runs.
    runs = offers.select(
        "dedupe_key", "execution_id", "run_ts", "collected_at", "promotion_type"
    ).unionByName(
        latest_versions.select("dedupe_key", "collected_at"), allowMissingColumns=True
    )

    # Only a strictly later run counts as a new sighting, so ties on `run_ts` go to the lowest `execution_id`.
    last_seen = F.min_by(
        F.struct("promotion_type", "run_ts", "execution_id"),
        F.struct(descending_time_key("run_ts"), "execution_id"),
    )
    latest_sightings = scratch.keep(
        _assign_runs_to_versions(runs, lookback, scratch)
        .filter("run_ts IS NOT NULL")
        .groupBy("dedupe_key", F.col("head.execution_id").alias("inserted_by"))
        .agg(last_seen.alias("last"))
        .select("dedupe_key", "inserted_by", "last.*")
        .withColumnsRenamed({"run_ts": "last_seen_at", "execution_id": "last_seen_by"})
    )
    updates = (
        latest_versions.withColumn("seen_before", F.col("last_seen_at"))
        .drop(*LAST_WRITE_WINS_COLUMNS)
        .join(
            latest_sightings.filter("inserted_by IS NULL").drop("inserted_by"),
            "dedupe_key",
        )
        .filter("last_seen_at > seen_before")
    )
    inserts = (
        offers.drop("promotion_type")
        .withColumns(
            {"inserted_at": F.col("run_ts"), "inserted_by": F.col("execution_id")}
        )
        .join(latest_sightings, ["dedupe_key", "inserted_by"])
    )
    return updates.select(HISTORY_WITH_LINEAGE.names), inserts.select(
        HISTORY_WITH_LINEAGE.names
    )
