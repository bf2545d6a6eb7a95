"""Upsert job: merge valid JSON batches into the history and reject invalid batches in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.history.merge import count_known_offers
from offerlake.history.table import HistoryTable
from offerlake.operators.skew import lookup_join
from offerlake.schemas import LINE_ID
from offerlake.sources.editions import current_edition, new_edition
from offerlake.sources.scratch import Scratch
from offerlake.staging.json_lines import load_batches


def upsert_batches(
    lines: DataFrame, history: HistoryTable, reports_path: str
) -> DataFrame:
    """Upsert batches of JSON lines and return the `inserted` and `duplicates` counts per accepted run.

    `lines` has `execution_id`, `run_ts`, `line_no` and `line`, as read from an inbox by `read_batch_files`.
    A new version under `reports_path` stores the counts in `accepted`. If a batch has any invalid line, all
    of its lines go to `refused` with their validation errors. Staging data is cleaned up even on failure.
    """
    spark = lines.sparkSession
    history.create()
    with Scratch(spark) as staging:
        parsed_lines = staging.keep(load_batches(lines))
        rejected_runs = (
            parsed_lines.filter("problem IS NOT NULL")
            .selectExpr("execution_id", "true AS refused")
            .distinct()
        )
        flagged_lines = lookup_join(
            parsed_lines, rejected_runs, ["execution_id"], ["line_no"], "left"
        )
        batch = flagged_lines.filter("refused IS NULL").selectExpr(
            "execution_id AS run_id", "run_ts", "line_no", "offer.*"
        )
        existing_rows = history.known_rows(batch)
        merge_counts = count_known_offers(
            batch.withColumn("execution_id", F.col("run_id")), existing_rows
        )
        # Write the counts first: after the merge, a rerun could no longer tell which rows were inserted.
        with new_edition(spark, reports_path) as version_path:
            rejected_lines = flagged_lines.filter("refused").select(
                *LINE_ID, "run_ts", "problem", "line"
            )
            rejected_lines.write.parquet(f"{version_path}/refused")
            merge_counts.write.json(f"{version_path}/accepted")
        history.merge(batch, existing_rows)
    return spark.read.schema(merge_counts.schema).json(
        f"{current_edition(spark, reports_path)}/accepted"
    )
