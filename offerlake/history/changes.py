"""Change data feed and column drift detection for staged runs against the price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.history.merge import dedupe_latest, latest_run_agg
from offerlake.operators.measures import latest
from offerlake.operators.timeline import hot_key_condition, with_prior_aggregates
from offerlake.sources.snapshots import SnapshotTable, by_utc_date

# Columns that the merge never updates although the site may change them.
TRACKED_COLUMNS = ("original_price", "seller", "category", "title")


def frozen_column_drift(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per key and tracked column where the latest run is newer than the stored row and differs."""
    latest_values = batch.groupBy("dedupe_key").agg(
        latest_run_agg(*TRACKED_COLUMNS).alias("seen")
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), string(seen.{name})" for name in TRACKED_COLUMNS
    )
    return (
        history.join(latest_values, "dedupe_key")
        .filter("seen.run_ts > last_seen_at")
        .selectExpr(
            "dedupe_key",
            f"stack({len(TRACKED_COLUMNS)}, {stack_args}) AS (column_name, stored_value, latest_value)",
            "seen.run_ts AS seen_at",
        )
        .filter("stored_value IS DISTINCT FROM latest_value")
    )


def change_feed(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Return the prior state and the action (insert, stale, badge_change or seen) for each run and key.

    Only a strictly later run updates a key's state. The prior state is therefore the preceding entry with
    the latest timestamp (the first one on ties), so runs do not need to be replayed sequentially.
    """
    tiebreak_window = Window.partitionBy("dedupe_key", "run_ts").orderBy("execution_id")
    runs = dedupe_latest(batch).select(
        "dedupe_key",
        "execution_id",
        "run_ts",
        "promotion_type",
        (-F.row_number().over(tiebreak_window)).alias("lead"),
    )
    stored = history.join(
        batch.select("dedupe_key").distinct(), "dedupe_key", "left_semi"
    ).selectExpr("dedupe_key", "last_seen_at", "promotion_type", "0 AS lead")
    # The stored row has a null `run_ts`, so it sorts before all runs regardless of its `last_seen_at`.
    timeline = with_prior_aggregates(
        runs.unionByName(stored, allowMissingColumns=True),
        ["dedupe_key"],
        ["run_ts", "execution_id"],
        hot_key_condition(batch, "dedupe_key"),
        state=latest(
            F.coalesce("run_ts", "last_seen_at").alias("seen_at"),
            "lead",
            "promotion_type",
        ),
    )
    return timeline.filter("run_ts IS NOT NULL").selectExpr(
        "execution_id",
        "dedupe_key",
        "run_ts",
        """CASE WHEN state IS NULL THEN 'insert'
                WHEN run_ts <= state.seen_at THEN 'stale'
                WHEN promotion_type IS DISTINCT FROM state.promotion_type THEN 'badge_change'
                ELSE 'seen' END AS action""",
        "state.seen_at AS previous_seen_at",
        "state.promotion_type AS old_badge",
        "promotion_type AS new_badge",
    )


def log_changes(changes: DataFrame, path: str) -> DataFrame:
    """Append changes to the log at `path`, partitioned by UTC run date, and return the full log.

    Writes are idempotent: a rerun neither duplicates an entry nor rewrites an insert as stale.
    """
    entry_keys = ["execution_id", "dedupe_key"]
    log = SnapshotTable(
        changes.sparkSession,
        path,
        changes.schema,
        by_utc_date("run_ts", "run_date"),
        entry_keys,
    )
    log.append(log.absent(changes, entry_keys))
    return log.read().select(changes.columns)
