"""Build training examples from multi-speaker dialogues by rotating the assistant role.

Each participant in turn is rendered as the assistant and the others as named users. A loss mask covers
that participant's messages, so each of them is trained on in exactly one example.

Only built-in Spark functions run on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journeykit.functions.columns import ColumnOrName, as_column
from journeykit.llm.columns import int_div, text_or_empty
from journeykit.operators.skew import block_running_totals, skew_aware_join
from journeykit.sources.scratch import materialize

SYSTEM = "system"
UNNAMED = "unknown"

_TURN_ORDER = ("unnumbered", "turn", "speaker", "text_hash")


@dataclass(frozen=True)
class ChatTemplate:
    """The message format: ``<start><role>[ name=<speaker>]``, a newline, the text, ``<end>``, a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers by inserting a space into each, so that no speaker can forge another's message."""
        for marker in (self.start, self.end):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


@dataclass(frozen=True)
class SegmentLimits:
    """Per-example limits on the number of turns and on the number of characters before the last turn."""

    max_turns: int = 1024
    max_chars: int = 4 << 20


def render_perspectives(
    turns: DataFrame,
    speaker: ColumnOrName = "role",
    template: ChatTemplate = ChatTemplate(),
    segments: SegmentLimits | None = None,
) -> DataFrame:
    """Render ``(conv_id, turn, <speaker>, text)`` rows once for each participant of each conversation.

    The result has ``conv_id``, ``segment``, ``perspective`` (the speaker rendered as the assistant), ``text``,
    ``mask``, ``n_turns`` and ``n_masked_chars``. The mask lists the ``(start, end)`` spans to train on, as
    zero-based, end-exclusive code point offsets. They cover the assistant's texts and their end markers.

    By default, an example holds the whole conversation as segment 0, up to Spark's 2 GB row limit. With
    ``segments``, a conversation that exceeds the limits is split across examples and may be of any size.
    Each segment repeats the earlier system turns, but includes no other history.

    Turns are ordered by number with nulls last; ties are broken by speaker, then by a hash of the text.
    Duplicate rows are all rendered, and null text becomes an empty message. ``system`` keeps its role, and a
    null speaker becomes the user ``unknown``. Neither counts as a participant; a segment with no other speaker
    produces one row with a null perspective and an empty mask. Rows with a null ``conv_id`` form one
    conversation. Empty input gives an empty result, and other input columns are ignored.
    """
    normalized_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        as_column(speaker).cast("string").alias("speaker"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        F.lit(0).cast("long").alias("segment"),
    )
    participants = F.array_distinct(
        F.filter("messages.speaker", lambda name: name != SYSTEM)
    )
    dialogues = _build_dialogues(
        _assign_segments(normalized_turns, segments) if segments else normalized_turns,
        template,
    )
    perspectives = dialogues.withColumn("perspective", F.explode_outer(participants))
    return perspectives.select(
        "conversation.conv_id",
        "segment",
        "perspective",
        *_build_example_columns(f"{template.start}assistant\n"),
    )


def _assign_segments(turns: DataFrame, limits: SegmentLimits) -> DataFrame:
    """Assign each turn a ``segment``. Only oversized conversations are sorted, and that work is spread across tasks."""
    cost = F.greatest(F.length("text"), F.lit(-(-limits.max_chars // limits.max_turns)))
    cost = F.least(cost, F.lit(limits.max_chars)).cast("long")
    conversation_costs = turns.groupBy("conversation").agg(F.sum(cost).alias("cost"))
    oversized = materialize(
        conversation_costs.filter(F.col("cost") > limits.max_chars).select(
            "conversation"
        )
    )

    # Use the partition id as the last sort key, so that even identical rows are spread across blocks.
    oversized_turns = skew_aware_join(
        turns, oversized, ["conversation"], "left_semi"
    ).withColumn("reader", F.spark_partition_id())
    running_totals = block_running_totals(
        oversized_turns, ["conversation"], [*_TURN_ORDER, "reader"], {"spent": cost}
    )
    segmented = running_totals.withColumn(
        "segment", int_div(F.col("spent") - cost, limits.max_chars)
    )
    last_segments = materialize(
        segmented.groupBy("conversation").agg(F.max("segment").alias("last"))
    )
    end_segment = F.when(F.col("speaker") == SYSTEM, F.col("last")).otherwise(
        F.col("segment")
    )
    target_segments = F.explode(F.sequence("segment", end_segment))
    replicated = skew_aware_join(segmented, last_segments, ["conversation"]).withColumn(
        "segment", target_segments
    )
    return skew_aware_join(turns, oversized, ["conversation"], "left_anti").unionByName(
        replicated.select(turns.columns)
    )


def _build_dialogues(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect each segment's ordered ``messages``, with user or system headers and the resulting start offset ``at``."""
    speaker_name = F.regexp_replace(
        template.defused(F.coalesce("speaker", F.lit(UNNAMED))), r"\s", "_"
    )
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).otherwise(
        F.concat(F.lit("user name="), speaker_name)
    )
    message_columns = {
        "head": F.concat(F.lit(template.start), role, F.lit("\n")),
        "body": F.concat(template.defused(F.col("text")), F.lit(template.end)),
    }
    segment_keys = ("conversation", "segment")
    length = F.length("head") + F.length("body") + 1
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = turns.withColumns(message_columns).withColumn(
        "at", F.sum(length).over(running_window) - length
    )
    message = F.struct("at", "speaker", "head", "body")
    return with_offsets.groupBy(*segment_keys).agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )


def _build_example_columns(assistant_header: str) -> list[Column]:
    """Build the text, mask and count columns for a ``perspective``.

    Each earlier assistant message shifts a mask span by the length difference between the assistant and user headers.
    """

    def is_assistant(message: Column) -> Column:
        return message.speaker == F.col("perspective")

    def render_message(message: Column) -> Column:
        return F.concat(
            F.when(is_assistant(message), assistant_header).otherwise(message.head),
            message.body,
            F.lit("\n"),
        )

    def build_mask_span(message: Column, index: Column) -> Column:
        start = (
            message.at
            + index.cast("long") * (len(assistant_header) - F.length(message.head))
            + len(assistant_header)
        )
        return F.struct(
            start.alias("start"), (start + F.length(message.body)).alias("end")
        )

    assistant_messages = F.filter("messages", is_assistant)
    return [
        F.array_join(F.transform("messages", render_message), "").alias("text"),
        F.transform(assistant_messages, build_mask_span).alias("mask"),
        F.size("messages").cast("long").alias("n_turns"),
        F.aggregate(
            assistant_messages,
            F.lit(0).cast("long"),
            lambda acc, message: acc + F.length(message.body),
        ).alias("n_masked_chars"),
    ]
