"""Intermediate tables for multi-step operators that work on hashes."""

from uuid import uuid4

from pyspark.sql import DataFrame

from offerlake.sources.scratch import Scratch

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkTables(Scratch):
    """Scratch storage that frees shuffle files after each step, so the largest step bounds local disk usage."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and let Spark clean up its upstream shuffle files, which are not read again.

        Dictionary encoding is disabled because hashes rarely repeat.
        """
        path = self.path(uuid4().hex)
        previous_setting = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
        return self.spark.read.schema(df.schema).parquet(path)
