"""Tests for packing instruction-tuning examples. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import compress

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.chat import format_conversations
from fareflow.llm.instructions import pack_conversations
from fareflow.llm.packing import SequenceLimits, pack_examples
from fareflow.llm.token_counts import encode_with_spans
from tests.llm.texts import as_bytes, as_ids, generate_text

TURN_SCHEMA = "conv_id long, turn int, role string, text string"
SPANS_TYPE = "array<struct<start int, end int>>"
LIMITS = SequenceLimits(tokens=100, segments=3, loss_tokens=30)


def unpack_sequences(
    sequences: DataFrame,
) -> dict[int | None, tuple[list[int], list[int]]]:
    """Return each example's token IDs and loss mask, asserting that every sequence is within the limits."""
    tokens = defaultdict(dict)
    for row in sequences.collect():
        id_mask_pairs = list(zip(as_ids(row.ids), row.loss_mask, strict=True))
        assert row.n_tokens <= LIMITS.tokens
        assert len(row.segments) <= LIMITS.segments
        assert (
            sum(row.loss_mask)
            == sum(segment.loss_tokens for segment in row.segments)
            <= LIMITS.loss_tokens
        )
        assert not any(row.loss_mask[row.n_tokens :])
        for segment in row.segments:
            tokens[segment.doc_id].update(
                enumerate(
                    id_mask_pairs[segment.offset :][: segment.length], segment.start
                )
            )
    ordered_pairs = {
        doc_id: [pairs[pos] for pos in range(len(pairs))]
        for doc_id, pairs in tokens.items()
    }
    return {
        doc_id: tuple(map(list, zip(*pairs, strict=True)))
        for doc_id, pairs in ordered_pairs.items()
    }


@pytest.mark.parametrize("max_gap", [None, 0])
def test_unordered_loss_spans_stay_aligned_with_tokens_across_splits(spark, max_gap):
    rng = random.Random(21)
    examples = {None: (7, None), -1: (7, [None, (None, 5), (2, None)])}
    for doc_id in range(120):
        spans = [
            (rng.randint(-9, 200), rng.randint(-9, 200)) for _ in range(doc_id % 5)
        ]
        examples[doc_id] = rng.randint(1, 260), spans
    rows = [
        (doc_id, as_bytes(range(length)), spans)
        for doc_id, (length, spans) in examples.items()
    ]
    rows = spark.createDataFrame(
        [*rows, (-2, None, [(0, 5)])], f"doc_id long, ids binary, answers {SPANS_TYPE}"
    )

    expected = {}
    for doc_id, (length, spans) in examples.items():
        loss_positions = {
            pos
            for span in spans or ()
            if span and None not in span
            for pos in range(*span)
        }
        expected[doc_id] = list(range(length)), [
            pos in loss_positions for pos in range(length)
        ]
    assert (
        unpack_sequences(
            pack_examples(rows, LIMITS, loss_spans="answers", max_gap=max_gap)
        )
        == expected
    )
    with pytest.raises(ValueError, match="not both"):
        pack_examples(rows, prompt_tokens=F.lit(1), loss_spans="answers")


def test_character_span_maps_to_all_overlapping_tokens(spark, ranks_path, byte_bpe):
    spans = [(0, 3), (5, 9), (14, 99), (5, 5), (9, 2), (None, 4)]
    docs = [
        (1, "first", None),
        (2, "one two three\n\U0001f600", spans),
        (3, None, [(0, 4)]),
    ]
    docs = spark.createDataFrame(
        docs, f"doc_id long, text string, ids {SPANS_TYPE}"
    ).coalesce(1)
    actual = {
        row.doc_id: [
            byte_bpe.decode(as_ids(row.ids)[start:end])
            for start, end in row.token_spans
        ]
        for row in encode_with_spans(docs, ranks_path, "ids").collect()
    }
    assert actual == {
        1: [],
        2: ["one", " two three", "\U0001f600", "", "", ""],
        3: [""],
    }


def test_packed_conversation_loss_mask_covers_only_assistant_text(
    spark, ranks_path, byte_bpe
):
    rng = random.Random(22)
    chats = {
        conv_id: [f"{generate_text(rng, 5)} ok" for _ in range(rng.randint(1, 8))]
        for conv_id in range(30)
    }
    chats[None] = [None, None, "", "yes"]
    roles = ("user", "assistant")
    rows = [
        (conv_id, turn, roles[turn % 2], text)
        for conv_id, chat in chats.items()
        for turn, text in enumerate(chat)
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA)

    actual = {
        conv_id: (ids, byte_bpe.decode(list(compress(ids, mask))))
        for conv_id, (ids, mask) in unpack_sequences(
            pack_conversations(turns_df, ranks_path, LIMITS)
        ).items()
    }
    assert actual == {
        row.conv_id: (
            byte_bpe.encode_ordinary(row.formatted),
            "".join(filter(None, chats[row.conv_id][1::2])),
        )
        for row in format_conversations(turns_df).collect()
    }
    assert pack_conversations(turns_df.limit(0), ranks_path).isEmpty()
