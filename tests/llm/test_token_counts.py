import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from fareflow.llm.queries import sentence_token_counts
from fareflow.llm.token_counts import (
    LINE_PATTERN,
    AttributionRule,
    count_by_field,
    count_by_section,
    count_by_span,
)
from tests.compare import physical_plan
from tests.llm.texts import to_multiset, make_docs_df, make_edge_case_docs, read_docs

SPAN_DOC_SCHEMA = (
    "doc_id long, text string, marks array<struct<end int, start int, name string>>"
)


def characters_by_token(byte_bpe, text: str) -> list[list[int]]:
    byte_to_char = [pos for pos, char in enumerate(text) for _ in char.encode()]
    byte_offsets = accumulate(
        map(len, byte_bpe.decode_tokens_bytes(byte_bpe.encode_ordinary(text))),
        initial=0,
    )
    return [
        sorted(set(byte_to_char[start:end])) for start, end in pairwise(byte_offsets)
    ]


def allocate(
    tokens: list[list[int]], section: range, rule: AttributionRule
) -> tuple[float, int]:
    overlap_masks = [[pos in section for pos in token] for token in tokens]
    weights_by_rule = {
        AttributionRule.FIRST_CHARACTER: [mask[0] for mask in overlap_masks],
        AttributionRule.LAST_CHARACTER: [mask[-1] for mask in overlap_masks],
        AttributionRule.PROPORTIONAL: [sum(mask) / len(mask) for mask in overlap_masks],
    }
    return sum(weights_by_rule[rule]), sum(
        any(mask) and not all(mask) for mask in overlap_masks
    )


def test_sentences_cover_each_document_and_account_for_all_tokens(
    spark, small_data, byte_bpe
):
    result_df = sentence_token_counts(spark, small_data)
    texts = read_docs(small_data)
    assert "Exchange" not in physical_plan(result_df)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        tokens = characters_by_token(byte_bpe, texts[row.doc_id])
        char_to_sentence = [
            i
            for i, section in enumerate(row.sections)
            for _ in range(section.start, section.end)
        ]
        expected = Counter(char_to_sentence[token[-1]] for token in tokens)
        assert (row.n_tokens, row.unattributed_tokens, len(char_to_sentence)) == (
            len(tokens),
            0,
            len(texts[row.doc_id]),
        )
        assert [section.tokens for section in row.sections] == [
            expected[i] for i in range(len(row.sections))
        ]


@pytest.mark.parametrize("rule", AttributionRule)
def test_random_span_counts_match_reference_implementation(
    spark, ranks_path, byte_bpe, rule
):
    rng = random.Random(2)
    texts = [text for _, text in make_edge_case_docs() if len(text or "") < 1000]

    def random_offset(text: str | None) -> int | None:
        return rng.randint(-3, len(text or "") + 3) if rng.random() < 0.95 else None

    rows = [
        (
            n,
            text,
            [(random_offset(text), random_offset(text), f"s{i}") for i in range(40)],
        )
        for n, text in enumerate(texts)
    ]
    actual = count_by_span(
        spark.createDataFrame(rows, SPAN_DOC_SCHEMA).coalesce(1),
        ranks_path,
        "marks",
        rule,
    ).collect()
    for row, (_, text, spans) in zip(actual, rows, strict=True):
        tokens = characters_by_token(byte_bpe, text or "")
        for section, (end, start, name) in zip(row.sections, spans, strict=True):
            expected = allocate(
                tokens, range(0) if None in (start, end) else range(start, end), rule
            )
            assert tuple(section) == pytest.approx((name, start, end, *expected))


def test_splits_token_across_fields_and_leaves_separators_unattributed(
    spark, ranks_path
):
    df = spark.createDataFrame(
        [(1, "hel", "lo", None)], "doc_id long, text string, spans string, last string"
    )

    def count_tokens(separator: str) -> tuple:
        row = count_by_field(
            df,
            ranks_path,
            ["text", "spans", "last"],
            separator,
            AttributionRule.PROPORTIONAL,
        ).first()
        return (
            row.n_tokens,
            row.unattributed_tokens,
            *(section.tokens for section in row.sections),
        )

    assert count_tokens("") == pytest.approx((1, 0, 0.6, 0.4, 0))
    assert count_tokens("\n") == (4, 2, 1, 1, 0)


def test_null_spans_leave_all_tokens_unattributed(spark, ranks_path):
    df = spark.createDataFrame(
        [(1, "two words", None), (2, "two words", [None])], SPAN_DOC_SCHEMA
    )
    assert to_multiset(
        count_by_span(df, ranks_path, "marks"), "n_tokens", "unattributed_tokens"
    ) == {(2, 2): 2}


@pytest.mark.parametrize(
    "docs", [make_edge_case_docs(), [(1, None)], []], ids=["odd", "only null", "none"]
)
def test_line_token_counts_sum_to_total_for_edge_case_docs(
    spark, ranks_path, byte_bpe, docs
):
    rows = count_by_section(
        make_docs_df(spark, docs), ranks_path, LINE_PATTERN
    ).collect()
    assert all(
        row.n_tokens == sum(section.tokens for section in row.sections) for row in rows
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == Counter(
        (doc_id, len(byte_bpe.encode_ordinary(text or ""))) for doc_id, text in docs
    )
