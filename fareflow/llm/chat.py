"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <|im_start|>user
    First text<|im_sep|>Second text from the same speaker<|im_end|>
    <|im_start|>assistant
    Answer<|im_end|>

Consecutive turns with the same role are merged into one message. Every special token starts with `<|`,
which never appears in escaped text: escaping inserts a backslash between `<` and `|`, in addition to any
already there. This prevents message content from injecting a turn and makes parsing lossless.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.corpus import or_empty
from fareflow.operators.joins import broadcast_if_small, join_null_safe
from fareflow.workspace import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# A newline terminates the role header, so newlines within a role are replaced with this token.
_ROLE_NEWLINE_TOKEN = "<|im_break|>"

_EMPTY_MESSAGES = "CAST(array() AS array<struct<role string, texts array<string>>>)"
_INITIAL_SPAN_STATE = "named_struct('offset', 0L, 'spans', CAST(array() AS array<struct<start long, end long>>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", part_turns: int = 256
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `formatted` and `loss_spans`. The spans give the `start` and `end` (in code
    points, end exclusive) of each `loss_role` text, excluding special tokens.

    A conversation with up to `part_turns` turns produces one row with a null `part`. Longer ones are split
    into parts of at most `part_turns` turns, so separate tasks can format them. Each part is well-formed
    on its own, and sorting by `part` restores their order.

    Turns are ordered by `turn` (nulls last), then by role and text. A null role or text is treated as empty.
    Duplicate rows are preserved, rows with a null `conv_id` form one conversation, and extra columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("a part holds at least one turn")
    conv_stats = turns.groupBy("conv_id").agg(
        F.count("*").alias("rows"),
        F.min("turn").cast("double").alias("first"),
        F.max("turn").alias("last"),
    )
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turn_struct = F.struct(
        turn_number.alias("number"),
        or_empty("role").alias("role"),
        or_empty().alias("text"),
    )
    long_conv_stats = broadcast_if_small(
        materialize(conv_stats.filter(F.col("rows") > part_turns))
    )
    joined = join_null_safe(
        turns.select("conv_id", turn_struct.alias("turn")),
        long_conv_stats,
        ["conv_id"],
        "left",
    )

    short_convs = (
        joined.filter("rows IS NULL")
        .groupBy("conv_id")
        .agg(F.collect_list("turn").alias("turns"))
    )
    parts = short_convs.unionByName(
        _split_conversations(joined.filter("rows IS NOT NULL"), part_turns),
        allowMissingColumns=True,
    )
    segments = F.flatten(
        F.transform(
            _merge_turns_into_messages(F.sort_array("turns")),
            lambda message: _build_message_segments(message, loss_role),
        )
    )
    return parts.select("conv_id", "part", segments.alias("segments")).select(
        "conv_id",
        "part",
        F.array_join("segments.text", "").alias("formatted"),
        _compute_loss_spans(F.col("segments")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs, splitting merged messages back into turns."""

    def parse_message(header_and_body: Column) -> Column:
        role = unescape(
            F.replace(header_and_body[0], F.lit(_ROLE_NEWLINE_TOKEN), F.lit("\n"))
        )
        texts = F.split(header_and_body[1], re.escape(SEPARATOR))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    split_messages = F.transform(
        messages,
        lambda message: F.split(F.substr(message, F.lit(len(START) + 1)), "\n", 2),
    )
    return F.flatten(F.transform(split_messages, parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def extract_span_text(span: Column) -> Column:
        return F.substring(
            formatted,
            (span["start"] + 1).cast("int"),
            (span["end"] - span["start"]).cast("int"),
        )

    return F.transform(loss_spans, lambda span: unescape(extract_span_text(span)))


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Bucket long conversations into equal-width turn number ranges, splitting oversized buckets into several parts.

    Duplicate turns are shuffled as a single row with a count, and only expanded within each part.
    """
    bucket = F.expr(
        f"floor((turn.number - first) * rows / (last - first + 1) / {part_turns}) AS stretch"
    )
    counts = turns.groupBy("conv_id", bucket, "turn").agg(F.count("*").alias("copies"))
    running_counts = counts.withColumn(
        "stop",
        F.sum("copies").over(Window.partitionBy("conv_id", "stretch").orderBy("turn")),
    )
    overflow_expr = f"explode(sequence((stop - copies) DIV {part_turns}, (stop - 1) DIV {part_turns})) AS overflow"
    copies_in_part = f"least(stop, (overflow + 1) * {part_turns}) - greatest(stop - copies, overflow * {part_turns})"
    part_counts = running_counts.selectExpr("*", overflow_expr).selectExpr(
        "conv_id",
        "struct(stretch, overflow) AS part",
        "turn",
        f"int({copies_in_part}) AS share",
    )
    expanded_turns = F.flatten(F.collect_list(F.array_repeat("turn", F.col("share"))))
    return (
        part_counts.repartition("conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(expanded_turns.alias("turns"))
    )


def _merge_turns_into_messages(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (`role`, `texts`) messages. `turns` must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        merged_message = last.withField(
            "texts", F.array_append(last["texts"], turn["text"])
        )
        new_message = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        return F.when(
            last["role"] == turn["role"],
            F.array_append(F.slice(messages, 1, F.size(messages) - 1), merged_message),
        ).otherwise(F.array_append(messages, new_message))

    return F.aggregate(turns, F.expr(_EMPTY_MESSAGES), append_turn)


def _build_message_segments(message: Column, loss_role: str) -> Column:
    """Build the output segments of a message, flagging those that contribute to the loss."""

    def make_segment(text: Column, has_loss: Column) -> Column:
        return F.struct(text.alias("text"), has_loss.alias("bears_loss"))

    role = F.replace(escape(message["role"]), F.lit("\n"), F.lit(_ROLE_NEWLINE_TOKEN))

    def build_turn_segments(text: Column, index: Column) -> Column:
        prefix = F.when(
            index == 0, F.concat(F.lit(START), role, F.lit("\n"))
        ).otherwise(SEPARATOR)
        return F.array(
            make_segment(prefix, F.lit(False)),
            make_segment(escape(text), message["role"] == loss_role),
        )

    return F.array_append(
        F.flatten(F.transform(message["texts"], build_turn_segments)),
        make_segment(F.lit(END), F.lit(False)),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(state: Column, segment: Column) -> Column:
        end = state["offset"] + F.length(segment["text"])
        span = F.struct(state["offset"].alias("start"), end.alias("end"))
        spans = F.when(
            segment["bears_loss"], F.array_append(state["spans"], span)
        ).otherwise(state["spans"])
        return F.struct(end.alias("offset"), spans.alias("spans"))

    return F.aggregate(segments, F.expr(_INITIAL_SPAN_STATE), accumulate_spans)["spans"]
