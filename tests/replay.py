"""Replay an archived table through a streaming job in batches ordered by arrival time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.sources.tables import read_table
from offerlake.streaming.job import StreamJob


def replay(
    job: StreamJob, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay the table in batches, resuming the job from its checkpoint for each, and return the job's result."""
    archive_df = read_table(job.spark, data_dir, table_name)
    landing_path = f"{job.path}/landing"
    arrival_micros = F.unix_micros("landed_at")
    quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
    pending_df = archive_df
    for cutoff in sorted(
        set(
            archive_df.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[
                0
            ]
        )
    ):
        pending_df.filter(arrival_micros <= cutoff).write.parquet(
            landing_path, mode="append"
        )
        job.catch_up(landing_path)
        pending_df = archive_df.filter(arrival_micros > cutoff)
    return job.result()
