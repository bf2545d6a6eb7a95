"""A partitioned Parquet table with atomic commits.

Plain Parquet has no MERGE, and overwriting partitions in place exposes partial writes to readers. Here
every change is an ordinary partitioned write to a new directory, followed by a small manifest that lists
the directories in each partition:

    data/write_id=w3f…/collected_date=2025-03-01/part-….parquet
    versions/0000000007.json

A job that fails before publishing its manifest leaves the table unchanged. Files are never modified or
deleted, so readers see a consistent snapshot for as long as they run. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from offerlake.functions.times import shift_timestamp, utc_date
from offerlake.schemas import TEXT, optional
from offerlake.sources.filesystem import Folder, TempFolder

# Small Parquet pages let key lookups skip most of a sorted file.
PAGE_ROWS = 2000

# Maps each partition value to its write ids, oldest first.
Writes = dict[str, list[str]]


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives it. Its cardinality must stay low."""

    name: str
    kind: DataType
    value: Column


def by_utc_date(time_col: str, name: str = "date") -> Partitioning:
    return Partitioning(name, DateType(), utc_date(time_col))


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    batch_id: int = -1
    writes: Writes = field(default_factory=dict)


class SnapshotTable:
    """A snapshot of the table at `path` as of when it was opened, plus this instance's own commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self._sort_by = sort_by
        self._folder = Folder(spark, path)
        manifest_path = self._folder.last_match("versions/*.json")
        manifest_data = (
            json.loads(self._folder.read_text(manifest_path)) if manifest_path else {}
        )
        self.manifest = Manifest(**manifest_data)
        self._all_rows: DataFrame | None = None

    def exists(self) -> bool:
        return self.manifest.version > 0

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed and must be skipped on replay."""
        return batch_id <= self.manifest.batch_id

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of `df`. The result is bounded by the number of dates."""
        return {
            row[0]
            for row in df.select(self.partitioning.value.cast("string"))
            .distinct()
            .collect()
        }

    def dates_since(
        self, df: DataFrame, time_col: str, lookback: timedelta
    ) -> set[str]:
        """Return stored date partitions starting `lookback` before the earliest time in `df`; none if it is empty."""
        start_date = df.agg(
            utc_date(shift_timestamp(F.min(time_col), -lookback)).cast("string")
        ).first()[0]
        return {
            date for date in self.manifest.writes if start_date and date >= start_date
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read rows with their partition column. Unrequested partitions are pruned before file listing."""
        writes = self.manifest.writes
        if partitions is not None and not writes.keys() <= set(partitions):
            return self._scan(
                {part: writes[part] for part in partitions if part in writes}
            )
        if self._all_rows is None:
            self._all_rows = self._scan(writes)
        return self._all_rows

    def rows(self) -> DataFrame:
        """Return all rows without the internal storage columns."""
        return self.read().select(self.schema.names)

    def absent(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the rows of `df` with no match in the table on `keys`, which must determine the partition."""
        if not self.manifest.writes:
            return df
        return df.join(
            self.read(self.partitions_of(df)).select(keys), keys, "left_anti"
        )

    def overwrite(
        self, partitions: Collection[str], df: DataFrame | None, batch_id: int = -1
    ) -> None:
        """Atomically drop the given partitions and append `df`, whose rows may belong to any partition."""
        retained_writes = {
            part: ids
            for part, ids in self.manifest.writes.items()
            if part not in partitions
        }
        self._commit(retained_writes, {} if df is None else self._write(df), batch_id)

    def append(self, df: DataFrame | None) -> None:
        """Append rows, creating the table if it does not exist."""
        self.overwrite((), df)

    def replace(self, old: DataFrame, new: DataFrame | None, keys: list[str]) -> None:
        """Atomically delete the rows that match `old` on `keys` and insert `new`.

        Only the partitions of `old` are rewritten, which also compacts them.
        """
        partitions = self.partitions_of(old)
        if partitions:
            retained_df = (
                self.read(partitions)
                .join(old.select(keys), keys, "left_anti")
                .select(self.schema.names)
            )
            new = (
                retained_df
                if new is None
                else retained_df.unionByName(new.select(self.schema.names))
            )
        self.overwrite(partitions, new)

    def superseded_folders(self) -> list[str]:
        """List directories this version does not reference. They can be expired once no job reads or writes them."""
        referenced = {
            self._partition_folder(id_, part)
            for part, ids in self.manifest.writes.items()
            for id_ in ids
        }
        all_folders = self._folder.matches(self._partition_folder("*", "*"))
        return [
            self._folder.path(folder)
            for folder in all_folders
            if folder not in referenced
        ]

    def _partition_folder(self, write_id: str, partition_value: str) -> str:
        return f"data/write_id={write_id}/{self.partitioning.name}={partition_value}"

    def _commit(
        self, retained_writes: Writes, new_writes: Writes, batch_id: int = -1
    ) -> bool:
        """Publish the next manifest version, unless nothing has changed."""
        writes = {
            part: retained_writes.get(part, []) + new_writes.get(part, [])
            for part in retained_writes | new_writes
        }
        if self.exists() and writes == self.manifest.writes:
            return False
        manifest = Manifest(
            self.manifest.version + 1, max(batch_id, self.manifest.batch_id), writes
        )
        self._folder.publish_text(
            f"versions/{manifest.version:010d}.json",
            json.dumps(asdict(manifest)),
            f"versions/_{uuid4().hex}",
        )
        self.manifest, self._all_rows = manifest, None
        return True

    def _file_schema(self) -> StructType:
        return self.schema

    def _scan(self, writes: Writes) -> DataFrame:
        return self._files(writes).drop("write_id")

    def _files(self, writes: Writes) -> DataFrame:
        partition_fields = optional(
            self.partitioning.kind, self.partitioning.name
        ) + optional(TEXT, "write_id")
        fields = self._file_schema().fields + partition_fields
        if not writes:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in fields
            ]
            return self.spark.range(0).selectExpr(null_exprs).limit(0)
        folders = [
            self._folder.path(self._partition_folder(write_id, part))
            for part, write_ids in writes.items()
            for write_id in write_ids
        ]
        reader = self.spark.read.schema(StructType(fields))
        return reader.option("basePath", self._folder.path("data")).parquet(*folders)

    def _by_file(self, df: DataFrame) -> DataFrame:
        """Rebalance rows across write tasks by the partition column."""
        return df.hint("rebalance", self.partitioning.name)

    def _write(self, df: DataFrame, id_prefix: str = "w") -> Writes:
        """Write `df` to a new, uncommitted directory. The directory is removed if `df` is empty."""
        part_col = self.partitioning.name
        folder = TempFolder(self.spark, self._folder.path(f"data/write_id={id_prefix}"))
        skipping_options = {
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        skipping_options |= {
            f"parquet.bloom.filter.enabled#{key}": True for key in self._sort_by[:1]
        }
        (
            self._by_file(
                df.select(
                    *self._file_schema().names, self.partitioning.value.alias(part_col)
                )
            )
            .sortWithinPartitions(part_col, *self._sort_by)
            .write.partitionBy(part_col)
            .options(**skipping_options)
            .parquet(folder.root)
        )
        partition_paths = folder.matches(f"{part_col}=*")
        if not partition_paths:
            folder.remove()
        return {
            path.rpartition("=")[2]: [folder.root.rpartition("=")[2]]
            for path in partition_paths
        }
