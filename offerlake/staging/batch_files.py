"""Read the persistence job's inbox: one JSON Lines file per run, in a `run=<run_ts>_<execution_id>` directory.

`run_ts` is in microseconds since the epoch. A very large run may span several files, which are read in
file name order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.measures import row_count
from offerlake.operators.timeline import with_prior_aggregates


def read_batch_files(spark: SparkSession, inbox_path: str) -> DataFrame:
    """Read each inbox `line` with its `execution_id`, `run_ts` and `line_no`. Input files remain splittable."""
    raw_df = spark.read.text(inbox_path, lineSep="\n")
    if "run" not in raw_df.columns:
        if not raw_df.isEmpty():
            raise ValueError(f"the files in {inbox_path} lie in no run folder")
        raw_df = raw_df.withColumn("run", F.lit(None).cast("string"))
    lines_df = raw_df.selectExpr(
        "run",
        "value AS line",
        "struct(_metadata.file_name, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS place",
    )
    return with_prior_aggregates(
        lines_df, ["run"], ["place"], slices=F.col("split"), before=row_count()
    ).selectExpr(
        "substring(run, instr(run, '_') + 1) AS execution_id",
        "timestamp_micros(bigint(substring_index(run, '_', 1))) AS run_ts",
        "int(coalesce(before, 0) + 1) AS line_no",
        "line",
    )
