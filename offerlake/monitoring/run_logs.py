"""Run and source health metrics derived from collector log entries."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.times import (
    HOUR,
    timestamp_literal,
    period_number,
    periods_between,
)
from offerlake.operators.measures import row_count, total
from offerlake.operators.ranking import drop_copies
from offerlake.operators.timeline import with_prior_aggregates
from offerlake.sources.logs import (
    FETCH_FAILED,
    PAGE_EMPTY,
    PAGE_READ,
    RUN_COMPLETE,
    WALL_SUSPECTED,
)
from offerlake.sources.scratch import materialize


def run_log_trace(entries: DataFrame) -> DataFrame:
    """Aggregate log entries into one summary row per run."""
    message = F.col("message")
    severity = F.col("severity")
    is_page_read = message == PAGE_READ
    return (
        drop_copies(entries, ["entry_id"])
        .groupBy("execution_id")
        .agg(
            F.min("time").alias("first_at"),
            F.max("time").alias("last_at"),
            F.count("*").alias("entries"),
            F.count_if(is_page_read).alias("pages_read"),
            *[
                F.zeroifnull(F.sum(F.when(is_page_read, F.col(name)))).alias(name)
                for name in ("found", "new")
            ],
            F.count_if(severity == "WARNING").alias("warnings"),
            F.count_if(severity == "ERROR").alias("errors"),
            F.bool_or(message.eqNullSafe(WALL_SUSPECTED)).alias("walled"),
            F.bool_or(message.eqNullSafe(RUN_COMPLETE)).alias("completed"),
        )
    )


def reconcile_run_counts(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each run's latest logged insert count with its row count in `history`."""
    logged_counts = (
        entries.filter(F.col("message") == RUN_COMPLETE)
        .groupBy("execution_id")
        .agg(
            F.max_by(F.zeroifnull("inserted"), F.struct("time", "entry_id")).alias(
                "logged_inserted"
            )
        )
    )
    verdict_sql = """
        CASE WHEN logged_inserted IS NULL THEN 'unlogged'
             WHEN logged_inserted > stored_rows THEN 'overcounted'
             WHEN logged_inserted < stored_rows THEN 'undercounted'
             ELSE 'match' END
    """
    return (
        logged_counts.join(
            history.groupBy("execution_id").count(), "execution_id", "full"
        )
        .select(
            "execution_id",
            "logged_inserted",
            F.zeroifnull("count").alias("stored_rows"),
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )


def source_outages(entries: DataFrame) -> DataFrame:
    """Return one row per outage: consecutive visits where a source's first page failed or hit a login wall.

    Uses gaps-and-islands grouping: an outage's failed visits and the successful visit that ends it all
    have the same number of prior successes.
    """
    message = F.col("message")
    is_success = message.isin(PAGE_READ, PAGE_EMPTY)
    is_failure = message.isin(FETCH_FAILED, WALL_SUSPECTED)
    first_pages = entries.filter(
        F.expr("source IS NOT NULL AND page = 1") & (is_success | is_failure)
    )
    visits = materialize(
        first_pages.select("source", "time", "entry_id", "message").distinct()
    )
    outages = materialize(
        with_prior_aggregates(
            visits, ["source"], ["time", "entry_id"], good_before=total(is_success)
        )
        .groupBy("source", F.zeroifnull("good_before").alias("stretch"))
        .agg(
            F.min("time").alias("started_at"),
            F.max(F.when(is_failure, F.col("time"))).alias("last_bad_at"),
            F.count_if(message == FETCH_FAILED).alias("failed"),
            F.count_if(message == WALL_SUSPECTED).alias("walled"),
            F.max(F.when(is_success, F.col("time"))).alias("recovered_at"),
        )
        .filter("last_bad_at IS NOT NULL")
    )
    return with_prior_aggregates(
        outages, ["source"], ["started_at", "stretch"], before=row_count()
    ).selectExpr(
        "source",
        "coalesce(before, 0) + 1 AS outage_no",
        "started_at",
        "last_bad_at",
        "failed",
        "walled",
        "recovered_at",
    )


def source_freshness(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each source's freshness and coverage up to `as_of`, based on UTC clock hours with a page read.

    This also reveals periods when a source was not visited, which leave no outage in the log. The longest
    gap may still be open at `as_of`; for a source that was never read, it starts at the first attempt.
    The window operates on one row per source and hour.
    """
    read_at = F.when(F.col("message") == PAGE_READ, F.col("time"))
    prior_window = (
        Window.partitionBy("source")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_gap = period_number(timestamp_literal(as_of)) - F.coalesce(
        period_number(F.max("read_at")) + 1, F.min("hour")
    )
    return (
        entries.filter(
            F.isnotnull("source") & (F.col("time") <= timestamp_literal(as_of))
        )
        .groupBy("source", period_number("time").alias("hour"))
        .agg(F.max(read_at).alias("read_at"))
        .withColumn(
            "gap",
            period_number("read_at")
            - period_number(F.max("read_at").over(prior_window))
            - 1,
        )
        .groupBy("source")
        .agg(
            F.count("*").alias("hours_tried"),
            F.count("read_at").alias("hours_read"),
            F.greatest(F.max("gap"), open_gap, F.lit(0)).alias("longest_gap_hours"),
            F.max("read_at").alias("last_read_at"),
        )
        .withColumn(
            "age_hours", periods_between("last_read_at", timestamp_literal(as_of), HOUR)
        )
    )
