import random
from collections import defaultdict
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from offerlake.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from offerlake.llm.queries import packed_pieces
from tests.compare import collect_rows, table_rows, collect_sorted_tuples
from tests.llm.corpus import random_words, table


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_once_and_fills_all_but_last_sequence(
    spark, data_dir, library_tokenizer
):
    tokens_by_doc = {
        row["doc_id"]: np.array(
            [
                *library_tokenizer.encode(
                    row["text"] or "", add_special_tokens=False
                ).ids,
                0,
            ],
            "<u4",
        )
        for row in table_rows(data_dir, "documents")
    }
    pieces = collect_rows(packed_pieces(spark, data_dir).sort("sequence_id", "offset"))
    position, packed_counts = 0, defaultdict(int)
    for piece in pieces:
        token_ids, start, length = (
            tokens_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert divmod(position, 1024) == (piece["sequence_id"], piece["offset"])
        assert 0 < length <= 1024 - piece["offset"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == crc32(token_ids[start : start + length].tobytes())
        position, packed_counts[piece["doc_id"]] = position + length, start + length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert all(
        prev["curve_key"] <= curr["curve_key"] for prev, curr in pairwise(pieces)
    )


def test_groups_documents_by_topic_regardless_of_partitioning(spark, setting):
    rng = random.Random(0)
    topics = [random_words(30, seed) for seed in range(10)]
    docs = table(
        spark,
        [
            (doc_id, " ".join(rng.choices(topics[doc_id % 10], k=150)))
            for doc_id in range(300)
        ],
    )
    layout = collect_sorted_tuples(
        pack_documents(docs, 256).filter("start = 0"), "sequence_id", "offset", "doc_id"
    )
    assert sum(
        prev[2] % 10 == curr[2] % 10 for prev, curr in pairwise(layout)
    ) > 0.75 * len(layout)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    repartitioned_df = pack_documents(docs.repartition(5), 256).filter("start = 0")
    assert (
        collect_sorted_tuples(repartitioned_df, "sequence_id", "offset", "doc_id")
        == layout
    )


def test_sequences_are_assembled_and_padded(spark):
    sequences_df = assemble_sequences(
        pack_documents(table(spark, [(1, "a b"), (2, "a b")]), 4, separator=9), 4, pad=7
    )
    first, second = collect_rows(sequences_df.sort("sequence_id"))
    assert np.frombuffer(first["ids"] + second["ids"], "<u4").tolist() == [
        64,
        275,
        9,
        64,
        275,
        9,
        7,
        7,
    ]
    assert second["n_tokens"] == 2 and second["pieces"] == [
        {"offset": 0, "length": 2, "doc_id": 2, "start": 1}
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, 1),
        (1, "", 1),
        (2, "a", None),
        (2, "a", None),
        (3, " word" * 200_000, 1),
    ]
    pieces_df = pack_documents(
        table(spark, rows, "doc_id long, text string, position int")
    )
    totals_df = pieces_df.groupBy("doc_id").sum("length")
    assert collect_sorted_tuples(totals_df, "doc_id", "sum(length)") == [
        (None, 1),
        (1, 1),
        (2, 4),
        (3, 200_001),
    ]
    assert (
        pieces_df.select("sequence_id", "offset").distinct().count()
        == pieces_df.count()
    )
    assert pack_documents(table(spark, [])).count() == 0
