"""DataFrame transformations that merge runs into the history.

A *batch* holds the promotions of any number of runs: the offer fields, `run_ts`, and `line_no` to break
ties within a run. For each key, `last_seen_at` and `promotion_type` come from the latest run and the other
offer fields from the earliest. Both are min/max aggregates, so the merge is idempotent and order-independent.

Runs are ordered by `run_ts` and then by id. The id is `run_id` if the batch has that column, and otherwise
`execution_id`. Batches carry `run_id` when a file's lines may reference a run other than the one that sent them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.functions.times import descending_time_key, utc_date
from offerlake.operators.ranking import first_per_group
from offerlake.schemas import HISTORY, LINE_ID, OFFER, TEXT, optional

# The ids of the runs that set `inserted_at` and `last_seen_at`. They break ties between runs that share a
# `run_ts` but arrive in different batches. Externally loaded rows have neither, and take precedence in such ties.
RUN_LINEAGE_COLUMNS = ["inserted_by", "last_seen_by"]
HISTORY_WITH_LINEAGE = StructType(HISTORY.fields + optional(TEXT, *RUN_LINEAGE_COLUMNS))

LAST_WRITE_WINS_COLUMNS = ["promotion_type", "last_seen_at", "last_seen_by"]


def with_run_lineage(history: DataFrame) -> DataFrame:
    missing = [name for name in RUN_LINEAGE_COLUMNS if name not in history.columns]
    return history.withColumns({name: F.lit(None).cast(TEXT) for name in missing})


def as_batch(promotions: DataFrame) -> DataFrame:
    """Convert promotions to a batch. Within a run, a key's offers share one page, so `card_index` orders them."""
    return promotions.withColumn("line_no", F.col("card_index"))


def dedupe_latest(batch: DataFrame) -> DataFrame:
    """Deduplicate by run and key, keeping the latest `collected_at` and breaking ties by lowest `line_no`."""
    return first_per_group(
        batch, ["execution_id", "dedupe_key"], [F.desc("collected_at"), "line_no"]
    )


def latest_run_agg(*columns: str, run: str = "execution_id") -> Column:
    """Return an aggregate that selects `run_ts`, `run` and `columns` from a key's deduplicated row in its latest run."""
    tiebreaker = (-F.col("line_no")).alias("first_met")
    return F.max(
        F.struct(
            "run_ts", F.col(run).alias("run"), "collected_at", tiebreaker, *columns
        )
    )


def collapse_runs(batch: DataFrame) -> DataFrame:
    """Aggregate a batch into one history row per key. Each task sends one row per key to the shuffle."""
    run_col = "run_id" if "run_id" in batch.columns else "execution_id"
    frozen_columns = [
        name
        for name in OFFER.names
        if name not in ("dedupe_key", *LAST_WRITE_WINS_COLUMNS)
    ]
    run_order = F.struct(
        "run_ts", run_col, descending_time_key("collected_at"), "line_no"
    )
    return (
        batch.groupBy("dedupe_key")
        .agg(
            F.min_by(F.struct(*frozen_columns), run_order).alias("frozen"),
            F.min(F.struct("run_ts", F.col(run_col).alias("run"))).alias("first"),
            latest_run_agg("promotion_type", run=run_col).alias("last"),
        )
        .selectExpr(
            "dedupe_key",
            "frozen.*",
            "first.run_ts AS inserted_at",
            "first.run AS inserted_by",
            "last.promotion_type",
            "last.run_ts AS last_seen_at",
            "last.run AS last_seen_by",
        )
        .select(HISTORY_WITH_LINEAGE.names)
    )


def _join_batch_to_history(
    existing: DataFrame, batch: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each batch key's `incoming` and `stored` rows, and flag whether `incoming` is `earlier` or `later`.

    A full join also returns existing keys that are missing from the batch, with both flags false.
    """

    def build_precedence_condition(comparison: str, time_col: str, run_col: str) -> str:
        return f"""incoming IS NOT NULL AND coalesce(
            stored.{time_col} IS NULL OR incoming.{time_col} {comparison} stored.{time_col}
            OR incoming.{time_col} = stored.{time_col} AND incoming.{run_col} {comparison} stored.{run_col}, false)"""

    return (
        collapse_runs(batch)
        .selectExpr("dedupe_key", "struct(*) AS incoming")
        .join(
            existing.selectExpr("dedupe_key", "struct(*) AS stored"), "dedupe_key", how
        )
        .selectExpr(
            "*",
            f"{build_precedence_condition('<', 'inserted_at', 'inserted_by')} AS earlier",
            f"{build_precedence_condition('>', 'last_seen_at', 'last_seen_by')} AS later",
        )
    )


def _merged(name: str) -> str:
    """Build a column's merge SQL. Column groups come from one side, nulls included, so a removed badge is cleared."""
    flag_col = "later" if name in LAST_WRITE_WINS_COLUMNS else "earlier"
    return f"IF({flag_col}, incoming.{name}, stored.{name}) AS {name}"


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `df` is within the auto-broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def merge_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the merged history with run lineage. A large batch shuffles the history once; a small one avoids that."""
    history = with_run_lineage(history)
    keys = batch.select("dedupe_key").distinct()
    if not _is_broadcastable(keys):
        return _join_batch_to_history(history, batch, "full").selectExpr(
            *map(_merged, HISTORY_WITH_LINEAGE.names)
        )
    affected = _join_batch_to_history(
        history.join(keys, "dedupe_key", "left_semi"), batch
    )
    unaffected = history.join(keys, "dedupe_key", "left_anti").select(
        HISTORY_WITH_LINEAGE.names
    )
    return affected.selectExpr(*map(_merged, HISTORY_WITH_LINEAGE.names)).unionByName(
        unaffected
    )


def merge_delta(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return only the rows that the batch inserts or updates, given the existing rows for its keys.

    A late-arriving run can move a key to another collection date partition. Its old row is then also
    returned as a tombstone, with `withdrawn` set.
    """
    partition_changed = F.col("earlier") & (
        utc_date("incoming.collected_at") != utc_date("stored.collected_at")
    )
    return (
        _join_batch_to_history(existing, batch)
        .filter("earlier OR later")
        .withColumn(
            "withdrawn",
            F.explode(
                F.when(partition_changed, F.lit([False, True])).otherwise(
                    F.lit([False])
                )
            ),
        )
        .withColumns(
            {
                flag_col: F.col(flag_col) & ~F.col("withdrawn")
                for flag_col in ("earlier", "later")
            }
        )
        .selectExpr(*map(_merged, HISTORY_WITH_LINEAGE.names), "withdrawn")
    )


def count_known_offers(
    batch: DataFrame, history: DataFrame, row_id: list[str] = LINE_ID
) -> DataFrame:
    """Count each run's `staged` rows and how many are `duplicates` of the history or of an earlier run.

    `inserted` counts every row of a new key, whereas `new_keys` counts the rows actually added to the history.
    """
    distinct_rows = batch.select(*row_id, "run_ts", "dedupe_key").distinct()
    key_counts = distinct_rows.groupBy("dedupe_key", "run_ts", "execution_id").agg(
        F.count("*").alias("staged")
    )
    first_runs = (
        key_counts.groupBy("dedupe_key")
        .agg(
            F.min(
                F.struct("run_ts", "execution_id", F.col("staged").alias("inserted"))
            ).alias("first")
        )
        .join(history.select("dedupe_key"), "dedupe_key", "left_anti")
        .select("first.*")
    )
    inserted_count = F.zeroifnull(F.sum("inserted"))
    return (
        key_counts.unionByName(first_runs, allowMissingColumns=True)
        .groupBy("execution_id")
        .agg(
            F.sum("staged").alias("staged"),
            (F.sum("staged") - inserted_count).alias("duplicates"),
            inserted_count.alias("inserted"),
            F.count("inserted").alias("new_keys"),
        )
    )
