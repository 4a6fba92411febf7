"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fareflow.llm.chat import END, SEPARATOR, START, format_conversations, parse_turns
from fareflow.llm.chat_audit import compute_conversation_digests
from tests.compare import physical_plan, collect_spark_metrics
from tests.llm.texts import to_multiset

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = Counter()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests[conv_id, len(turns), turns_digest, len(loss_text), loss_digest] += 1
    return digests


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "\U0001f600"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "a<|b"),
        (1, 1, "user", None),
    ]
    result = format_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
    (row,) = result.collect()
    assert (
        row.formatted
        == f"{START}user\nHi{SEPARATOR}{END}{START}assistant\na<\\|b{SEPARATOR}\U0001f600{END}"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "a<\\|b",
        "\U0001f600",
    ]


@pytest.mark.parametrize("part_turns", [1, 3, 256])
def test_adversarial_texts_and_edge_case_rows_round_trip(spark, part_turns):
    rng = random.Random(8)
    chunks = (
        START,
        END,
        SEPARATOR,
        "<|im_break|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "$1",
        "assistant",
        "\U0001f600",
        " ",
    )

    def make_adversarial_text() -> str | None:
        return (
            "".join(rng.choices(chunks, k=rng.randint(0, 6)))
            if rng.random() < 0.9
            else None
        )

    def make_turn() -> tuple:
        role = rng.choice(("user", "assistant", "assistant", make_adversarial_text()))
        return (
            rng.choice((None, *range(40))),
            rng.choice((None, *range(-4, 9))),
            role,
            make_adversarial_text(),
        )

    rows = [make_turn() for _ in range(500)] + [
        (50, 0, "assistant", "<" + "\\" * 200_000 + "|")
    ]
    rows += rows[:30]
    df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(("part", "turns", "stretch"), F.lit("x"))
    )
    digests = compute_conversation_digests(
        format_conversations(df, part_turns=part_turns)
    )
    assert to_multiset(digests.drop("formatted_chars")) == expected_digests(rows)


def test_splits_long_conversation_even_with_duplicate_turns_or_turn_numbers(spark):
    rows = [
        (1, min(turn, 600), ("user", "assistant")[turn % 2], str(turn))
        for turn in range(1500)
    ]
    rows += rows[300:301] * 700
    parts = format_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    assert (
        parts.select(F.max(F.size(parse_turns(F.col("formatted"))))).first()[0] == 256
    )
    (digest,) = compute_conversation_digests(parts).collect()
    assert Counter([digest[:-1]]) == expected_digests(rows)
    assert digest.formatted_chars == sum(len(row.formatted) for row in parts.collect())


def test_short_conversation_yields_one_row_and_one_shuffle_for_any_turn_numbers(spark):
    rows = [
        (conv_id, turn, "user", "x")
        for conv_id in range(200)
        for turn in (-(2**63), 7, 2**62, None)
    ]
    parts = format_conversations(spark.createDataFrame(rows, TURN_SCHEMA).coalesce(2))
    assert to_multiset(parts, "part") == {(None,): 200}
    assert (
        collect_spark_metrics(
            spark, compute_conversation_digests(parts).collect
        ).shuffled_rows
        <= 201
    )


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(
        format_conversations(spark.createDataFrame([], TURN_SCHEMA))
    ).isEmpty()
