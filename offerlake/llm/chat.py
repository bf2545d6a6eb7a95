"""Convert each conversation into one training example per participant.

In each example, the participant's turns get the assistant role and contribute to the loss, while the other
participants become named users. Rendering uses built-in functions, and a typical conversation is shuffled once.
Conversations over the turn limit are indexed with a distributed sort and chunked, never collected into one row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.frames import let, clean_text_column
from offerlake.llm.joins import broadcast_if_small, salted_join
from offerlake.llm.ordering import with_row_index
from offerlake.sources.scratch import materialize

SYSTEM = "system"
ASSISTANT = "assistant"
USER = "user"
UNKNOWN_SPEAKER = "unknown"


class ChatTemplate(NamedTuple):
    """Message format: `opening`, role, `naming` and name (users only), a newline, the text, and `closing`."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"
    between: str = "\n"


CHATML = ChatTemplate()


def _is_participant(speaker: Column) -> Column:
    return speaker.isNotNull() & (speaker != SYSTEM)


def _group_conversations(turns: DataFrame) -> DataFrame:
    conversations = turns.groupBy("conv").agg(
        F.sort_array(F.collect_set("said")).alias("turns")
    )
    participant = F.explode(
        F.filter(F.array_distinct("turns.speaker"), _is_participant)
    )
    return conversations.select(
        "conv",
        F.lit(0).cast("long").alias("part"),
        "turns",
        participant.alias("perspective"),
    )


def _chunk_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    ranked = with_row_index(turns.distinct(), ["conv", "said"], "rank")
    start_ranks = ranked.groupBy("conv").agg(F.min("rank").alias("first"))
    chunks = (
        salted_join(ranked, start_ranks, ["conv"], ["rank"])
        .groupBy("conv", F.expr(f"(rank - first) DIV {max_turns}").alias("part"))
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
    )
    speakers = ranked.select("conv", F.col("said.speaker").alias("perspective"))
    participants = speakers.filter(_is_participant(speakers.perspective)).distinct()
    return salted_join(
        chunks, participants, ["conv"], ["part"], sizes=ranked.groupBy("conv").count()
    )


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    """Insert a space into template markers so that a turn cannot close its message early or inject another."""
    for marker in (template.opening, template.closing):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
    return text


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn.speaker.eqNullSafe(F.col("perspective"))
    role = (
        F.when(is_assistant, ASSISTANT)
        .when(turn.speaker == SYSTEM, SYSTEM)
        .otherwise(USER)
    )
    name = _escape_markers(
        F.regexp_replace(F.coalesce(turn.speaker, F.lit(UNKNOWN_SPEAKER)), r"\R", " "),
        template,
    )
    return F.struct(
        role.alias("role"),
        F.when(role == USER, name).alias("name"),
        _escape_markers(turn.text, template).alias("content"),
        is_assistant.alias("trained"),
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    def format_message(message: Column) -> Column:
        name_suffix = F.coalesce(
            F.concat(F.lit(template.naming), message["name"]), F.lit("")
        )
        return F.struct(
            F.concat(
                F.lit(template.opening), message.role, name_suffix, F.lit("\n")
            ).alias("head"),
            F.concat(message.content, F.lit(template.closing)).alias("body"),
            message.trained.alias("trained"),
        )

    def accumulate_spans(acc: Column, block: Column) -> Column:
        start = acc.length + F.length(block.head)
        end = start + F.length(block.body)
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(block.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(
            (end + len(template.between)).alias("length"), spans.alias("spans")
        )

    def concat_blocks(blocks: Column) -> Column:
        initial = F.expr(
            "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
        )
        texts = F.transform(
            blocks,
            lambda block: F.concat(block.head, block.body, F.lit(template.between)),
        )
        spans = F.aggregate(blocks, initial, accumulate_spans).spans
        return F.struct(F.concat_ws("", texts).alias("text"), spans.alias("loss_spans"))

    return let(F.transform(messages, format_message), concat_blocks)


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    max_turns: int = 512,
    template: ChatTemplate = CHATML,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    text_col: str = "text",
) -> DataFrame:
    """Return `messages`, `text` and `loss_spans` for each `conv_id`, participant (`perspective`) and `part`.

    `loss_spans` are the zero-based character ranges [start, end) of `text` that cover the participant's
    message content and closing markers. Everything else is masked. A conversation has a single part,
    numbered 0, unless it exceeds `max_turns` turns. Concatenating the parts in order gives the full text.

    The `system` speaker keeps that role, and a null speaker becomes the user `unknown`. Neither gets a
    perspective, so a conversation with only those speakers produces no rows. Null text is treated as empty,
    and text is never truncated. Turns are deduplicated and ordered by turn number (nulls last), speaker and
    text. Turns with a null conversation ID form one conversation. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")
    turn_struct = F.struct(
        F.isnull(turn_col).alias("unnumbered"),
        F.col(turn_col).alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"),
        clean_text_column(text_col).alias("text"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    turns = turns.select(
        F.struct(F.col(id_col).alias("id")).alias("conv"), turn_struct.alias("said")
    )
    oversized_ids = materialize(
        turns.groupBy("conv").count().filter(F.col("count") > max_turns).select("conv")
    )
    if oversized_ids.isEmpty():
        examples = _group_conversations(turns)
    else:
        oversized_ids = broadcast_if_small(oversized_ids)
        examples = _group_conversations(
            turns.join(oversized_ids, "conv", "left_anti")
        ).unionByName(
            _chunk_conversations(
                turns.join(oversized_ids, "conv", "left_semi"), max_turns
            )
        )
    return (
        examples.withColumn(
            "messages",
            F.transform("turns", lambda turn: _build_message(turn, template)),
        )
        .withColumn("rendered", _render_messages(F.col("messages"), template))
        .selectExpr(
            "conv.id AS conv_id", "perspective", "part", "messages", "rendered.*"
        )
    )
