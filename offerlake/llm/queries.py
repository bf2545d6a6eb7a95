"""Corpus operators exposed as full-table queries with the signature `(spark, data_dir) -> DataFrame`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import (
    bpe,
    chat,
    language,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    quality,
    sharding,
)
from offerlake.llm.frames import clean_text_column
from offerlake.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and rule results per document. `base_failed` flags those too short or too repetitive."""
    evaluated = quality.evaluate_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (evaluated.kept & ~base_failed).alias("kept"),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    text_bytes = clean_text_column("text").cast("binary")
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(doc_metadata, 16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that are at least 80% similar to an earlier line."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    cleaned = line_dedup.remove_similar_lines(docs)
    return cleaned.selectExpr(
        "doc_id",
        "clean_text AS text",
        "n_kept_lines",
        "size(removed_lines) AS n_removed_lines",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs.drop("lang"), model).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each document chunk."""
    return packing.pack_documents(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, among all other vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return bpe.decode_ids(encoded).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as a training example from each participant's perspective."""
    return chat.rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    ).selectExpr(
        "conv_id",
        "perspective",
        "part",
        "size(messages) AS n_turns",
        "text",
        "loss_spans",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a 0.8 similarity threshold."""
    return near_dedup.near_duplicate_components(
        read_corpus_table(spark, data_dir), shingle_words=4
    ).drop("text_hash")
