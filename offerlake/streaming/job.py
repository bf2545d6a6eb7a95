"""Base classes for streaming jobs with a landing directory source, a checkpoint and table sinks."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from offerlake.sources.keyed import KeyedTable
from offerlake.sources.scratch import Scratch
from offerlake.sources.snapshots import SnapshotTable, by_utc_date


class StreamJob(ABC):
    """A restartable streaming job. Its checkpoint and tables are stored under `path` and must be kept together."""

    schema: StructType

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Must be idempotent, since Spark replays the batch after a failure."""

    @abstractmethod
    def table(self) -> SnapshotTable | KeyedTable:
        """Open the job's output table at its latest version."""

    def result(self) -> DataFrame:
        return self.table().rows()

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start processing new Parquet files in `landing_path` at each trigger `interval`, or once if it is unset.

        `max_files` splits a backlog into micro-batches of at most that many files.
        """
        reader = self.spark.readStream.schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(reader.parquet(landing_path))
            .writeStream.outputMode("update")
            .foreachBatch(self.absorb)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_path: str, max_files: int | None = None) -> None:
        """Process all files that have landed since the job last ran, then stop."""
        self.start(landing_path, max_files=max_files).awaitTermination()

    def dated_table(
        self, name: str, schema_ddl: str, time_col: str, sort_by: Sequence[str] = ()
    ) -> SnapshotTable:
        return SnapshotTable(
            self.spark,
            f"{self.path}/{name}",
            StructType.fromDDL(schema_ddl),
            by_utc_date(time_col),
            sort_by,
        )

    def keyed_table(self, name: str, schema_ddl: str, key: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/{name}", StructType.fromDDL(schema_ddl), key
        )


class DeduplicatingJob(StreamJob):
    """A streaming job that counts each row exactly once, despite duplicate or late delivery.

    A streaming `dropDuplicates` would keep every row id in executor state indefinitely. Instead, processed rows
    are stored in a ledger partitioned by collection date, and each batch is checked against only its own dates.
    """

    row_id: list[str]
    columns: list[str]

    @abstractmethod
    def count(self, new_df: DataFrame, table: SnapshotTable, batch_id: int) -> None:
        """Apply previously unseen rows to the output table in a single commit tagged with `batch_id`."""

    def ledger(self) -> SnapshotTable:
        schema = StructType(
            [self.schema[name] for name in (*self.row_id, *self.columns)]
        )
        return SnapshotTable(
            self.spark, f"{self.path}/ledger", schema, by_utc_date("collected_at")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.row_id, *self.columns)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # If the job fails between the two writes, the replay finds the same new rows and skips the output write.
        ledger, table = self.ledger(), self.table()
        with Scratch(self.spark) as scratch:
            new_df = scratch.keep(ledger.absent(batch_df.distinct(), self.row_id))
            if not table.holds_batch(batch_id):
                self.count(new_df, table, batch_id)
            ledger.append(new_df)
