"""End-to-end tests for the corpus pipeline. The documents defined here are synthetic."""

import random

import corpus_pipeline
from offerlake.llm.packing import assemble_sequences
from offerlake.llm.sharding import assign_shards, write_shards
from tests.compare import table_rows, collect_sorted_tuples
from tests.llm.corpus import random_words, table

DOCUMENTS_WITH_METADATA_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"


def make_text(n_words: int, seed: int, per_line: int = 20) -> str:
    words = random.Random(seed).choices(random_words(2000) + ["the"] * 300, k=n_words)
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def staged(spark, docs, work_dir) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(work_dir)).write.parquet(str(work_dir / name))
        docs = results[name] = spark.read.parquet(str(work_dir / name))
    return results


def test_each_stage_produces_expected_documents(spark, tmp_path):
    footer = "all rights to the words above are reserved"
    unknown_script = " ".join(chr(0x4E00 + i) * 4 for i in range(30))
    texts = {
        1: f"{make_text(200, 1)}\n{footer}",
        2: f"{make_text(200, 2)}\n{footer} here",
        3: "too short",
        4: None,
        5: unknown_script,
        6: f"{make_text(200, 1)}\n{footer}",
        7: make_text(200, 2, per_line=50),
        8: make_text(30_000, 8),
        None: make_text(100, 9),
    }
    rows = [
        (doc_id, text, None if doc_id in (2, 5) else "en", None, None, "x", 1)
        for doc_id, text in texts.items()
    ]
    docs = table(spark, [*rows, rows[0]], DOCUMENTS_WITH_METADATA_SCHEMA)
    results = staged(spark, docs, tmp_path)
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for name, df in results.items()
    }
    assert ids_by_stage["quality_rules"] == [None, 1, 1, 2, 5, 6, 7, 8]
    assert ids_by_stage["language_id"] == [None, 1, 1, 2, 6, 7, 8]
    assert ids_by_stage["line_dedup"] == [None, 1, 1, 2, 7, 8]
    assert ids_by_stage["near_dedup"] == [None, 1, 2, 8]
    assert set(ids_by_stage["packing"]) == {None, 1, 2, 8}
    assert all(df.dtypes == docs.dtypes for df in list(results.values())[:-1])
    second_doc_df = results["near_dedup"].filter("doc_id = 2")
    assert collect_sorted_tuples(second_doc_df, "text", "n_chars", "kept") == [
        (make_text(200, 2), len(make_text(200, 2)), "x")
    ]


def test_each_stage_handles_empty_input(spark, tmp_path):
    assert all(
        df.count() == 0
        for df in staged(
            spark, table(spark, [], DOCUMENTS_WITH_METADATA_SCHEMA), tmp_path
        ).values()
    )


def test_sharded_output_retains_most_documents_without_duplicates(
    spark, data_root, tmp_path
):
    texts = {
        row["doc_id"]: row["text"]
        for row in table_rows(data_root / "sf0.001", "documents")
    }
    pieces_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    write_shards(
        assign_shards(assemble_sequences(pieces_df), 4, key="sequence_id"),
        str(tmp_path / "shards"),
    )
    sequences_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sequences_df.filter("length(ids) != 4 * 1024").isEmpty()
    packed_doc_ids = collect_sorted_tuples(
        sequences_df.selectExpr("inline(pieces)").filter("start = 0"), "doc_id"
    )
    assert (
        len({texts[doc_id] for (doc_id,) in packed_doc_ids})
        == len(packed_doc_ids)
        > 0.6 * len(texts)
    )
