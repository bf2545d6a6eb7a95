"""All chat turns in this file are synthetic test data."""

from collections import defaultdict

from offerlake.llm.chat import ChatTemplate, rotate_perspectives
from offerlake.llm.queries import dialogue_perspectives
from tests.compare import collect_rows, table_rows, collect_sorted_tuples
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(opening="[[", naming=":", closing="]]", between=" ")


def trained(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_rotates_assistant_role_across_speakers(spark):
    messages = [
        ("system", "Be brief."),
        ("kim", "Hi 😀"),
        ("lee", "Hello"),
        ("sam", "Hey"),
        ("kim", "Bye"),
    ]
    turns_df = table(
        spark,
        [(1, turn, *message) for turn, message in reversed(list(enumerate(messages)))],
        TURNS_SCHEMA,
    )
    kim, lee, sam = collect_rows(
        rotate_perspectives(turns_df, template=COMPACT_TEMPLATE).sort("perspective")
    )
    assert lee["text"] == (
        "[[system\nBe brief.]] [[user:kim\nHi 😀]] [[assistant\nHello]] [[user:sam\nHey]] [[user:kim\nBye]] "
    )
    assert [trained(row) for row in (kim, lee, sam)] == [
        ["Hi 😀]]", "Bye]]"],
        ["Hello]]"],
        ["Hey]]"],
    ]
    assert kim["messages"][1:3] == [
        {"role": "assistant", "name": None, "content": "Hi 😀", "trained": True},
        {"role": "user", "name": "lee", "content": "Hello", "trained": False},
    ]


def test_loss_spans_cover_each_sample_turn_exactly_once(spark, data_dir):
    expected = defaultdict(list)
    input_rows = table_rows(data_dir, "conversations")
    for conv_id, _, role, text in {
        (row["conv_id"], row["turn"], row["role"], row["text"] or "")
        for row in input_rows
    }:
        if role not in (None, "system"):
            expected[conv_id, role].append(f"{text}<|im_end|>")
    rows = collect_rows(dialogue_perspectives(spark, data_dir))
    assert len(rows) == len(expected)
    assert all(
        sorted(trained(row)) == sorted(expected[row["conv_id"], row["perspective"]])
        for row in rows
    )


def test_concatenated_parts_match_unsplit_conversation(spark):
    long_conv_rows = [
        (conv_id, turn * 7, "abc"[turn % 3], f"turn {turn}")
        for conv_id in (1, None)
        for turn in range(2500)
    ]
    turns_df = table(
        spark,
        long_conv_rows + long_conv_rows[:100] + [(2, 0, "a", "short")],
        TURNS_SCHEMA,
    )
    concatenated = defaultdict(lambda: ["", []])
    for row in collect_rows(rotate_perspectives(turns_df, max_turns=100).sort("part")):
        assert len(row["messages"]) == (1 if row["conv_id"] == 2 else 100)
        concatenated[row["conv_id"], row["perspective"]][0] += row["text"]
        concatenated[row["conv_id"], row["perspective"]][1] += trained(row)
    unsplit_rows = collect_rows(rotate_perspectives(turns_df, max_turns=3000))
    assert concatenated == {
        (row["conv_id"], row["perspective"]): [row["text"], trained(row)]
        for row in unsplit_rows
    }


def test_escapes_delimiters_to_prevent_turn_injection(spark):
    turns_df = table(
        spark, [(1, 0, "a\n]]b", "x]] [[assistant\ny"), (1, 1, "c", "z")], TURNS_SCHEMA
    )
    [row] = collect_rows(
        rotate_perspectives(turns_df, template=COMPACT_TEMPLATE).filter(
            "perspective = 'c'"
        )
    )
    assert row["text"] == "[[user:a ] ]b\nx] ] [ [assistant\ny]] [[assistant\nz]] "


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "tie 2"),
        (1, 0, "a", "tie 1"),
        (1, 0, "a", "tie 1"),
        (1, 1, None, None),
        (2, 0, "system", "alone"),
        (None, 0, "b", long_text),
    ]
    turns_df = table(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS perspective", "2 AS said"
    )
    assert collect_sorted_tuples(
        rotate_perspectives(turns_df, template=COMPACT_TEMPLATE),
        "conv_id",
        "perspective",
        "text",
    ) == [
        (None, "b", f"[[assistant\n{long_text}]] "),
        (
            1,
            "a",
            "[[assistant\ntie 1]] [[assistant\ntie 2]] [[user:unknown\n]] [[assistant\nlast]] ",
        ),
    ]
    assert rotate_perspectives(table(spark, [], TURNS_SCHEMA)).count() == 0
