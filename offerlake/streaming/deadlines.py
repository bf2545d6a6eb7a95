"""Monitor the log stream for runs that crash or miss the scheduler's deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.times import to_micros, micros_between
from offerlake.operators.measures import min_measure
from offerlake.operators.skew import with_group_aggregates
from offerlake.schemas import LOGS
from offerlake.sources.keyed import KeyedTable
from offerlake.sources.logs import (
    RUN_COMPLETE,
    RUN_STARTED,
    parse_log_lines,
    filter_run_entries,
)
from offerlake.streaming.job import StreamJob

_TIMES = {"started_at": RUN_STARTED, "completed_at": RUN_COMPLETE}


class RunDeadlines(StreamJob):
    """Classifies each run as on_time, overdue or unfinished from its first start and first subsequent completion.

    Events may arrive out of order or days late. A completion that precedes every known start is therefore
    retained as an extra row with a null `state` until an earlier start arrives.
    """

    schema = LOGS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        deadline: timedelta = timedelta(seconds=120),
    ):
        super().__init__(spark, path)
        self.deadline = deadline

    def table(self) -> KeyedTable:
        schema_ddl = "execution_id string, started_at timestamp, completed_at timestamp, state string"
        return self.keyed_table("runs", schema_ddl, "execution_id")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        message = F.col("message")
        time_cols = [
            F.when(message == text, F.col("time")).alias(name)
            for name, text in _TIMES.items()
        ]
        return (
            filter_run_entries(parse_log_lines(stream_df))
            .filter(message.isin(*_TIMES.values()))
            .select("execution_id", *time_cols)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        runs_table = self.table()
        events_df = batch_df.unionByName(
            runs_table.rows(of=batch_df).drop("state")
        ).distinct()
        state = (
            F.when(F.isnull("completed_at"), "unfinished")
            .when(
                micros_between("started_at", "completed_at")
                <= to_micros(self.deadline),
                "on_time",
            )
            .otherwise("overdue")
        )
        runs_table.upsert(
            with_group_aggregates(
                events_df,
                ["execution_id"],
                list(_TIMES),
                first=min_measure("started_at"),
            )
            .withColumn(
                "unpaired", F.expr("IF(completed_at >= first, NULL, completed_at)")
            )
            .groupBy("execution_id", F.col("first").alias("started_at"), "unpaired")
            .agg(F.min("completed_at").alias("completed_at"))
            .withColumn("state", F.when(F.isnull("unpaired"), state))
        )

    def result(self) -> DataFrame:
        return super().result().filter("state IS NOT NULL")
