"""Per-run JSON reports written by the ingestion job, each with a summary and a sample of promotions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from offerlake.collection.runs import sample_run
from offerlake.schemas import TIMESTAMP, OFFER, TEXT, optional, required
from offerlake.sources.editions import current_edition, new_edition
from offerlake.staging.json_lines import JSON_OPTIONS, json_fields

SUMMARY = StructType(
    required(TEXT, "execution_id")
    + required(LongType(), "collected", "promotions", "filtered_out")
    + optional(LongType(), "inserted", "duplicates")
    + required(BooleanType(), "persisted", "walled")
)
TIMED_SUMMARY = StructType(SUMMARY.fields + required(TIMESTAMP, "run_ts"))
REPORT = StructType(required(SUMMARY, "summary") + optional(ArrayType(OFFER), "sample"))


def write_run_reports(
    summaries: DataFrame, promotions: DataFrame, sample_size: int, path: str
) -> DataFrame:
    """Publish a new version with one JSON object per run and read it back. `sample_size=0` omits the sample."""
    reports = summaries.select(
        "execution_id", F.struct(*SUMMARY.names).alias("summary")
    )
    if sample_size > 0:
        numbered_offer = F.struct("sample_no", F.struct(*json_fields()).alias("offer"))
        samples = (
            sample_run(promotions, sample_size)
            .groupBy("execution_id")
            .agg(F.sort_array(F.collect_list(numbered_offer))["offer"].alias("sample"))
        )
        reports = reports.join(samples, "execution_id", "left").withColumn(
            "sample", F.coalesce("sample", F.array())
        )
    spark = summaries.sparkSession
    with new_edition(spark, path) as version_path:
        reports.drop("execution_id").write.options(**JSON_OPTIONS).json(version_path)
    return (
        spark.read.schema(REPORT)
        .options(**JSON_OPTIONS)
        .json(current_edition(spark, path), mode="FAILFAST")
    )
