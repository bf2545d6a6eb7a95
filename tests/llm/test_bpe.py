import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm import merge_tree
from offerlake.llm.bpe import Codec, broadcast_vocabulary, decode_ids, encode_texts
from offerlake.llm.queries import token_round_trip
from tests.compare import table_rows, collect_sorted_tuples
from tests.llm.corpus import get_executed_plan, table

EDGE_CASE_FRAGMENTS = [
    *"'''stremvld    \n\t\r\xa0　\x85\x1c\x00a1٣!é漢😀́",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    " the",
]


@pytest.fixture(scope="module")
def codec(spark):
    return Codec(**broadcast_vocabulary(spark).value)


def reference_token_ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_round_trip_query_matches_reference_tokenizer(
    spark, data_dir, library_tokenizer
):
    expected = []
    for row in table_rows(data_dir, "documents"):
        [ids] = reference_token_ids(library_tokenizer, [row["text"] or ""])
        hash_inputs = ",".join(map(str, ids)), library_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    df = token_round_trip(spark, data_dir)
    assert collect_sorted_tuples(
        df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == sorted(expected)
    assert (
        "Exchange" not in get_executed_plan(df)
        and get_executed_plan(df).count("encode(") == 1
    )


@pytest.mark.parametrize("lockstep_pieces", [1, 10**9])
def test_both_merge_tree_variants_match_reference_tokenizer(
    codec, library_tokenizer, monkeypatch, lockstep_pieces
):
    monkeypatch.setattr(merge_tree, "LOCKSTEP_PIECES", lockstep_pieces)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(20_000)
    ]
    texts += [
        pattern * repeats
        for pattern in ("a", "=", " ", "ab", "0")
        for repeats in range(70)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library_tokenizer, texts
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_arbitrary_text_matches_reference_and_round_trips(
    codec, library_tokenizer, texts
):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference_token_ids(library_tokenizer, texts)
    assert codec.decode(ids).to_pylist() == texts


def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, library_tokenizer):
    rng = random.Random(1)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(rng.randrange(8))]
        for _ in range(3_000)
    ]
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert codec.decode(pa.array(id_lists)).to_pylist() == expected


def test_handles_edge_case_rows(spark, library_tokenizer):
    texts = [
        None,
        "",
        "same",
        "same",
        "x" * 60_000 + "ab" * 20_000,
        "many words " * 50_000,
    ]
    rows = [(None, text, index, 0) for index, text in enumerate(texts)]
    docs_df = table(spark, rows, "doc_id long, text string, n int, ids int")
    expected_texts = [text or "" for text in texts]
    expected = list(
        zip(
            range(6),
            reference_token_ids(library_tokenizer, expected_texts),
            expected_texts,
            strict=True,
        )
    )
    assert (
        collect_sorted_tuples(decode_ids(encode_texts(docs_df)), "n", "ids", "decoded")
        == expected
    )
    assert (
        collect_sorted_tuples(decode_ids(encode_texts(table(spark, []))), "decoded")
        == []
    )
    ids_df = table(spark, [(None,), ([64, None, -5, 10**6, 65],)], "ids array<int>")
    assert collect_sorted_tuples(decode_ids(ids_df), "decoded") == [("",), ("ab",)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    docs_df = spark.range(1).selectExpr("concat('a', string(X'FF'), id) AS text")
    assert collect_sorted_tuples(decode_ids(encode_texts(docs_df)), "decoded") == [
        ("a\ufffd0",)
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(
            table(spark, []),
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
        )
