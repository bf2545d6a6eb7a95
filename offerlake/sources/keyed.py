"""A merge-on-read table for small, frequent upserts spread across many partitions.

Every batch touches keys in most partitions, so copy-on-write would rewrite the table each time. Instead,
an upsert writes only its own rows, as a *delta*. Reads resolve each key from its latest delta, falling
back to the base files, which are not shuffled as long as the deltas are small. Accumulated deltas are
compacted into one, and a partition is rewritten only once they reach half the size of its base files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from offerlake.operators.key_set import KeySet
from offerlake.schemas import INTEGER, optional
from offerlake.sources.snapshots import Partitioning, SnapshotTable, Writes

MAX_DELTAS = 24

# Delta write ids start with this prefix followed by the table version, so they sort in commit order.
_DELTA = "d"

_AS_SQL = """
    WITH live AS (
        SELECT key AS {partition}, explode(value) AS write_id
        FROM (
            SELECT explode(from_json(newest, 'writes map<string, array<string>>').writes)
            FROM (SELECT max_by(value, bigint(get_json_object(value, '$.version'))) AS newest FROM text.`{versions}`)
        )
    ), stored AS (
        SELECT * FROM parquet.`{data}` LEFT SEMI JOIN live USING (write_id, {partition})
    ), deltas AS (
        SELECT * FROM stored WHERE write_id LIKE '{delta}%'
    )
    SELECT {columns}
    FROM (SELECT * FROM stored WHERE write_id NOT LIKE '{delta}%') LEFT ANTI JOIN deltas USING ({key}, {partition})
    UNION ALL
    SELECT {columns}
    FROM (SELECT *, rank() OVER (PARTITION BY {key}, {partition} ORDER BY write_id DESC) AS age FROM deltas)
    WHERE age = 1 AND NOT withdrawn
"""


def _filter_writes_by_kind(writes: Writes, deltas: bool) -> Writes:
    filtered = {
        part: [id_ for id_ in ids if id_.startswith(_DELTA) == deltas]
        for part, ids in writes.items()
    }
    return {part: ids for part, ids in filtered.items() if ids}


class KeyedTable(SnapshotTable):
    """A table at `path` with one or a few rows per `key` value. Uses a single partition by default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        partitioning: Partitioning | None = None,
    ):
        super().__init__(
            spark,
            path,
            schema,
            partitioning or Partitioning("part", INTEGER, F.lit(0)),
            sort_by=[key],
        )
        self.key = key
        self._undivided = partitioning is None

    def rows(self, of: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys present in `of`."""
        return (
            super().rows()
            if of is None or not self.manifest.writes
            else self.lookup(KeySet(of, self.key))
        )

    def lookup(self, keys: KeySet) -> DataFrame:
        return keys.filter(self.read()).select(self.schema.names)

    def upsert(self, df: DataFrame) -> bool:
        """Upsert `df`, replacing all rows for each key within its partition. Return whether any were written.

        A row whose optional `withdrawn` column is true is a tombstone: it deletes its key from its partition.
        """
        id_prefix = (
            f"{_DELTA}{self.manifest.version:010d}-" if self.manifest.writes else "w"
        )
        new_writes = self._write(df, id_prefix)
        self._commit(self.manifest.writes, new_writes)
        self._compact()
        return bool(new_writes)

    def as_sql(self) -> str:
        """Return a plain Spark SQL query for the table. It reads the latest manifest, so it never goes stale."""
        paths = {
            name: self._folder.path(name).replace("`", "``")
            for name in ("versions", "data")
        }
        names = {
            "columns": ", ".join(self.schema.names),
            "key": self.key,
            "partition": self.partitioning.name,
        }
        return _AS_SQL.format(delta=_DELTA, **paths, **names)

    def _file_schema(self) -> StructType:
        return StructType(self.schema.fields + optional(BooleanType(), "withdrawn"))

    def _by_file(self, df: DataFrame) -> DataFrame:
        """Range-partition a single-partition table by key, so a lookup opens only one file per write."""
        return (
            df.repartitionByRange(self.key) if self._undivided else super()._by_file(df)
        )

    def _write(self, df: DataFrame, id_prefix: str = "w") -> Writes:
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", F.lit(False))
        return super()._write(
            df if id_prefix.startswith(_DELTA) else df.filter("NOT withdrawn"),
            id_prefix,
        )

    def _newest(self, deltas: Writes, df: DataFrame) -> DataFrame:
        if all(len(ids) == 1 for ids in deltas.values()):
            return df
        latest_first = Window.partitionBy(self.key, self.partitioning.name).orderBy(
            F.desc("write_id")
        )
        return (
            df.withColumn("_rank", F.rank().over(latest_first))
            .filter("_rank = 1")
            .drop("_rank")
        )

    def _scan(self, writes: Writes) -> DataFrame:
        df = self._files(_filter_writes_by_kind(writes, deltas=False))
        join_keys = [self.key, self.partitioning.name]
        if deltas := _filter_writes_by_kind(writes, deltas=True):
            delta_df = self._files(deltas)
            unchanged_df = df.join(delta_df.select(join_keys), join_keys, "left_anti")
            df = unchanged_df.unionByName(
                self._newest(deltas, delta_df).filter("NOT withdrawn")
            )
        return df.select(*self.schema.names, self.partitioning.name)

    def _compact(self) -> None:
        def get_size(part: str, ids: list[str]) -> int:
            return sum(
                self._folder.size(self._partition_folder(id_, part)) for id_ in ids
            )

        base, deltas = (
            _filter_writes_by_kind(self.manifest.writes, is_delta)
            for is_delta in (False, True)
        )
        to_compact = {
            part: ids for part, ids in deltas.items() if len(ids) > MAX_DELTAS
        }
        to_rewrite = {
            part
            for part, ids in to_compact.items()
            if 2 * get_size(part, ids) >= get_size(part, base.get(part, []))
        }
        if to_merge := {
            part: ids for part, ids in to_compact.items() if part not in to_rewrite
        }:
            merged = self._write(
                self._newest(to_merge, self._files(to_merge)),
                f"{_DELTA}{self.manifest.version:010d}-",
            )
            self._commit(
                self.manifest.writes | {part: base[part] for part in to_merge}, merged
            )
        if to_rewrite:
            self.overwrite(to_rewrite, self.read(to_rewrite))
