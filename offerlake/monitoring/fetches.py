"""Classify fetch failures in the crawl log and audit retries against the retry policy."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.columns import matching_condition_names
from offerlake.functions.http import is_transient, succeeded
from offerlake.functions.times import to_micros
from offerlake.operators.ranking import drop_copies
from offerlake.schemas import ATTEMPT_ID, PAGE_ID


@dataclass(frozen=True)
class RetryPolicy:
    """Collector limits: maximum attempts per page, retry backoff range and minimum delay between pages."""

    max_attempts: int = 3
    min_backoff: timedelta = timedelta(seconds=2)
    max_backoff: timedelta = timedelta(seconds=10)
    page_delay: timedelta = timedelta(seconds=1.5)


DEFAULT_POLICY = RetryPolicy()


def triage_fetch_failures(attempts: DataFrame) -> DataFrame:
    """Classify failed attempts as transient or permanent, and flag whether the page recovered or needs a refetch."""
    # After deduplication a page has only a few attempts, so window partitions stay small.
    attempt = F.col("attempt")
    page_window = Window.partitionBy(*PAGE_ID)
    annotated_attempts = (
        attempts.select(*ATTEMPT_ID, "source", "status")
        .distinct()
        .withColumn("last_attempt", F.max(attempt).over(page_window))
        .withColumn(
            "last_success", F.max(F.when(succeeded(), attempt)).over(page_window)
        )
    )
    return annotated_attempts.filter(~succeeded()).select(
        *ATTEMPT_ID,
        "source",
        "status",
        F.when(is_transient(), "transient")
        .otherwise("permanent")
        .alias("failure_class"),
        F.coalesce(F.col("last_success") > attempt, F.lit(False)).alias("recovered"),
        (is_transient() & (attempt == F.col("last_attempt"))).alias("refetch"),
    )


def retry_policy_audit(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per attempt and violated rule: too_many, needless_retry, bad_backoff, too_soon or gave_up."""
    deduplicated = attempts.select(
        *ATTEMPT_ID, "started_at", "duration_ms", "status"
    ).distinct()
    start_micros = F.unix_micros("started_at")
    end_micros = start_micros + F.col("duration_ms").cast("long") * 1000
    # After deduplication each run has only a few pages and attempts per source, so window partitions stay small.
    window = Window.partitionBy("execution_id", "source_index").orderBy(
        "page", "attempt"
    )
    outcome = F.struct(
        "page", end_micros.alias("ended"), is_transient().alias("transient")
    )
    ordered = deduplicated.withColumns(
        {"before": F.lag(outcome).over(window), "next": F.lead("page").over(window)}
    )
    delay = start_micros - F.col("before.ended")
    is_retry = F.col("before.page") == F.col("page")
    violations = {
        "too_many": F.col("attempt") > policy.max_attempts,
        "needless_retry": is_retry & ~F.col("before.transient"),
        "bad_backoff": is_retry
        & ~delay.between(to_micros(policy.min_backoff), to_micros(policy.max_backoff)),
        "too_soon": (F.col("before.page") == F.col("page") - 1)
        & (delay < to_micros(policy.page_delay)),
        "gave_up": ~F.col("next").eqNullSafe(F.col("page"))
        & is_transient()
        & (F.col("attempt") < policy.max_attempts),
    }
    return ordered.select(
        *ATTEMPT_ID,
        F.explode(matching_condition_names(violations)).alias("rule"),
        "started_at",
    )


def retry_value(attempts: DataFrame) -> DataFrame:
    """Compute the success count, success rate and fetch time per successful page for each attempt number."""
    seconds = F.sum("duration_ms") / 1000
    return (
        drop_copies(attempts, ATTEMPT_ID)
        .groupBy("attempt")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(succeeded()).alias("pages_won"),
            seconds.alias("fetch_seconds"),
        )
        .selectExpr("*", "pages_won / fetches AS success_rate")
        .withColumn("seconds_per_page", F.try_divide("fetch_seconds", "pages_won"))
    )
