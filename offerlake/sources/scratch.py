"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import tempfile
from contextlib import suppress
from functools import cache
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.filesystem import TempFolder


@cache
def _local_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="offerlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def shared_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


class Scratch(TempFolder):
    """A unique scratch directory under the shared checkpoint directory.

    It is deleted when its `with` block exits, even on failure, or at application exit if `until_exit`
    was called. Otherwise it is not cleaned up.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{shared_root(spark)}/offerlake-")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet and return a DataFrame that reads it back.

        This truncates lineage like a checkpoint, but allows column pruning downstream and lets the
        planner choose join strategies from the actual table size.
        """
        path = self.path(uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def until_exit(self) -> Self:
        """Register the directory for deletion at application exit."""

        def remove_if_spark_active() -> None:
            with suppress(Py4JError, ConnectionError):
                self.remove()

        atexit.register(remove_if_spark_active)
        return self

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` until application exit, for a lazily evaluated result that reads it several times."""
    return Scratch(df.sparkSession).until_exit().keep(df)
