"""Build training examples from multi-party conversations, one for each participant as the assistant.

Uses only DataFrame operations. Conversations up to a size limit are collected into a single row; longer
ones are split into chunks using a distributed running total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    expr,
    inline,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sidelined.llm.corpus import let, materialize_step
from sidelined.operators.joins import lookup_join
from sidelined.operators.ordering import with_running_totals
from sidelined.storage import row_count

# ChatML markers that delimit a message.
OPENING, CLOSING = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
_MESSAGE_FIELDS = ["is_unplaced", "turn", "tie", "role", "text"]


def rotate_perspectives(
    conversations_df: DataFrame, part_chars: int = 100_000
) -> DataFrame:
    """Render each conversation once per participant, with that participant as ``assistant`` and the rest as named users.

    The input has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are ignored.
    ``system`` is not a participant and keeps its role. The output has ``conv_id``, ``perspective``, ``part``,
    ``n_messages``, the rendered ``text``, and ``loss_spans``: the loss mask, as code point ranges (end
    exclusive) covering the assistant's text and closing markers. Conversations up to about ``part_chars``
    characters have only part 0. Longer ones are split at message boundaries, and concatenating the parts
    in ascending order gives the full conversation.

    Messages are ordered by turn, nulls last, with ties broken by a hash of speaker and text. Duplicate rows
    are kept, and null text is treated as empty. Messages with a null speaker are attributed to the user
    ``unknown``, who gets no perspective. A conversation without participants is rendered once, with a null
    perspective. All rows with a null ``conv_id`` form one conversation. ChatML markers in names or text are
    escaped by inserting a space.
    """
    role = col("role").cast("string")
    text = coalesce(col("text").cast("string"), lit(""))
    messages_df = conversations_df.select(
        "conv_id", col("turn").isNull(), "turn", xxhash64(role, text), role, text
    )
    messages_df = messages_df.toDF("conv_id", *_MESSAGE_FIELDS)
    size = F.length(concat_ws("", "role", "text")) + len(OPENING + CLOSING)
    sizes_df = messages_df.groupBy("conv_id").agg(F.sum(size).alias("chars"))
    long_ids_df = materialize_step(
        sizes_df.where(col("chars") > part_chars).select("conv_id")
    )

    if row_count(long_ids_df):
        short_df = lookup_join(
            messages_df, long_ids_df, ["conv_id"], "left_anti", null_safe=True
        )
        long_df = lookup_join(
            messages_df, long_ids_df, ["conv_id"], "left_semi", null_safe=True
        )
        views_df = _build_unsplit_views(short_df).unionByName(
            _build_chunked_views(materialize_step(long_df), size, part_chars)
        )
    else:
        views_df = _build_unsplit_views(messages_df)
    rendered = inline(array(_render_messages(col("messages"), col("perspective"))))
    return views_df.select(
        "conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_messages"),
        rendered,
    )


def _collect_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.groupBy("conv_id", "part").agg(
        sort_array(collect_list(struct(*_MESSAGE_FIELDS))).alias("messages")
    )


def _build_unsplit_views(messages_df: DataFrame) -> DataFrame:
    participants = array_distinct(
        F.filter("messages.role", lambda role: role != SYSTEM)
    )
    conversations_df = _collect_messages(
        messages_df.withColumn("part", lit(0).cast("bigint"))
    )
    return conversations_df.withColumn("perspective", explode_outer(participants))


def _build_chunked_views(
    messages_df: DataFrame, size: Column, part_chars: int
) -> DataFrame:
    offsets_df = with_running_totals(
        messages_df, ["conv_id", "is_unplaced", "turn", "tie"], {"end": size}
    )
    offsets_df = materialize_step(offsets_df.withColumn("start", col("end") - size))
    conv_starts_df = offsets_df.groupBy("conv_id").agg(
        F.min("start").alias("beginning")
    )
    joined_df = lookup_join(offsets_df, conv_starts_df, ["conv_id"], null_safe=True)
    chunks_df = _collect_messages(
        joined_df.withColumn("part", expr(f"(start - beginning) div {part_chars:d}"))
    )
    participants_df = messages_df.where(col("role") != SYSTEM).select(
        "conv_id", col("role").alias("perspective")
    )
    return lookup_join(
        chunks_df, participants_df.distinct(), ["conv_id"], null_safe=True
    )


def _render_messages(messages: Column, perspective: Column) -> Column:
    """Render messages as ChatML and return a struct of ``text`` and ``loss_spans``."""

    def render_segment(message: Column) -> Column:
        is_assistant = coalesce(message["role"] == perspective, lit(False))
        name = regexp_replace(
            _escape_markers(coalesce(message["role"], lit(UNKNOWN_SPEAKER))), r"\s", "_"
        )
        role = when(is_assistant, "assistant").when(message["role"] == SYSTEM, SYSTEM)
        header = concat(
            lit(OPENING), role.otherwise(concat(lit("user name="), name)), lit("\n")
        )
        body = concat(_escape_markers(message["text"]), lit(CLOSING))
        loss_length = when(is_assistant, F.length(body))
        return struct(
            concat(header, body, lit("\n")).alias("text"), loss_length.alias("learned")
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = acc["length"] + F.length(segment["text"])
        span = struct(
            (length - 1 - segment["learned"]).alias("start"), (length - 1).alias("end")
        )
        spans = when(segment["learned"].isNull(), acc["spans"]).otherwise(
            concat(acc["spans"], array(span))
        )
        return struct(length.alias("length"), spans.alias("spans"))

    def concat_segments(segments: Column) -> Column:
        initial_state = struct(
            lit(0).alias("length"),
            array().cast("array<struct<start:int,end:int>>").alias("spans"),
        )
        spans = aggregate(segments, initial_state, accumulate_spans)["spans"]
        return struct(
            array_join(segments["text"], "").alias("text"), spans.alias("loss_spans")
        )

    return let(transform(messages, render_segment), concat_segments)


def _escape_markers(text: Column) -> Column:
    """Insert a space into ChatML markers so that the text cannot inject another message."""
    for marker in (OPENING, CLOSING):
        text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text
