"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. Its output is materialized as Parquet and read by the next stage, so
losing an executor recomputes at most one stage. All stages except the last preserve the input columns, whatever
their names. See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.language import fit_language_model, filter_identified_documents
from offerlake.llm.line_dedup import dedupe_lines
from offerlake.llm.near_dedup import drop_near_duplicates
from offerlake.llm.packing import pack_documents
from offerlake.llm.quality import filter_quality_documents
from offerlake.llm.queries import read_corpus_table
from offerlake.sources.scratch import Scratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_quality_documents(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop those that clearly match none of its languages.

    Documents with a null label are scored like any other. If no document is labelled, the model is empty
    and the input is returned unchanged.
    """
    model = fit_language_model(docs)
    return docs if model.isEmpty() else filter_identified_documents(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left with no words, and recompute `n_chars`."""
    deduped_df = dedupe_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the document chunks with their token ids."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Intermediate tables are deleted at the end."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
