import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fareflow.llm.packing import SequenceLimits, pack_documents, pack_examples
from fareflow.llm.queries import packed_pieces
from tests.compare import physical_plan
from tests.llm.texts import (
    as_bytes,
    as_ids,
    make_docs_df,
    make_edge_case_docs,
    read_docs,
)


def pack(
    spark, sizes: list[tuple[int, int | None]], limits: SequenceLimits, **options
) -> list:
    """Pack (length, prompt length) examples and validate the result. Token ids encode the example and position."""
    rows = [
        (n, as_bytes(range(1000 * n, 1000 * n + length)), prompt_len)
        for n, (length, prompt_len) in enumerate(sizes)
    ]
    examples_df = spark.createDataFrame(
        rows[::-1], "doc_id long, ids binary, segments int"
    ).coalesce(1)
    sequences = pack_examples(
        examples_df, limits, prompt_tokens=F.col("segments"), **options
    ).collect()

    position_counts = Counter()
    for sequence in sequences:
        ids, segments = as_ids(sequence.ids), sequence.segments
        assert [*(seg.offset for seg in segments), sequence.n_tokens] == [
            0,
            *accumulate(seg.length for seg in segments),
        ]
        assert (
            len(ids)
            == (
                sequence.n_tokens
                if sequence.n_tokens.bit_count() == 1
                else limits.tokens
            )
            <= limits.tokens
        )
        assert set(ids[sequence.n_tokens :]) <= {options.get("pad_id", 0)}
        assert len(segments) <= limits.segments
        assert sum(seg.loss_tokens for seg in segments) <= limits.loss_tokens
        for seg in segments:
            positions = range(seg.start, seg.start + seg.length)
            assert ids[seg.offset : seg.offset + seg.length] == [
                1000 * seg.doc_id + pos for pos in positions
            ]
            assert seg.loss_tokens == sum(
                pos >= (sizes[seg.doc_id][1] or 0) for pos in positions
            )
            position_counts.update((seg.doc_id, pos) for pos in positions)
    assert position_counts == Counter(
        (n, pos) for n, (length, _) in enumerate(sizes) for pos in range(length)
    )
    return sequences


def assert_contains_documents(pieces: list, ids_by_doc: dict[int, list[int]]) -> None:
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(ids[piece.start : piece.start + piece.length])
        )
        assert piece.doc_tokens == len(ids)
        by_document[piece.doc_id] += range(piece.start, piece.start + piece.length)
        by_sequence[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    assert {doc: sorted(offsets) for doc, offsets in by_document.items()} == {
        d: [*range(len(i))] for d, i in ids_by_doc.items()
    }
    assert all(
        sorted(offsets) == [*range(len(offsets))] and len(offsets) <= 2048
        for offsets in by_sequence.values()
    )


def test_packs_each_token_once_with_minimal_padding(spark, small_data, word_ids):
    result_df = packed_pieces(spark, small_data)
    assert "Exchange" not in physical_plan(result_df)
    pieces = result_df.collect()
    ids_by_doc = {
        doc: [*word_ids(text), 1] for doc, text in read_docs(small_data).items()
    }
    assert_contains_documents(pieces, ids_by_doc)
    assert (
        len({piece.sequence_id for piece in pieces})
        < sum(map(len, ids_by_doc.values())) / 2044 + 1
    )


def test_selects_best_fit_example_for_remaining_capacity(spark):
    # Packing by length alone would pair the two examples with no loss tokens, and the others would need a sequence each.
    sequences = pack(
        spark,
        [(50, 50), (50, 50), (49, 9), (49, 9)],
        SequenceLimits(tokens=100, segments=8, loss_tokens=40),
    )
    assert [[seg.doc_id for seg in sequence.segments] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(200, 99, 200),
        SequenceLimits(200, 3, 200),
        SequenceLimits(200, 6, 70),
    ],
)
def test_sequence_count_is_near_lower_bound_without_splitting_examples(spark, limits):
    rng = random.Random(5)
    sizes = [
        (prompt_len + rng.randint(1, 35), prompt_len)
        for prompt_len in rng.choices(range(50), k=600)
    ]
    sequences = pack(spark, sizes, limits)
    assert sum(len(sequence.segments) for sequence in sequences) == len(sizes)
    total_tokens, prompt_tokens = map(sum, zip(*sizes, strict=True))
    lower_bound = max(
        total_tokens / limits.tokens,
        len(sizes) / limits.segments,
        (total_tokens - prompt_tokens) / limits.loss_tokens,
    )
    assert len(sequences) <= 1.15 * lower_bound


@pytest.mark.parametrize("max_gap", [None, 0])
def test_splits_oversized_examples_and_clamps_prompt_lengths(spark, max_gap):
    sizes = [
        (700, 250),
        (64, 0),
        (0, 0),
        (1, None),
        (30, -4),
        (30, 99),
        (64, 64),
        (65, 65),
    ]
    pack(spark, sizes, SequenceLimits(64, 4, 20), max_gap=max_gap, pad_id=999_999)


def test_splits_instead_of_padding_when_no_two_examples_fit(spark):
    assert (
        len(pack(spark, [(55, 0)] * 200, SequenceLimits(100, 8, 100), max_gap=0)) == 110
    )


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "none"])
def test_packs_all_tokens_of_edge_case_docs(spark, tokenizer_path, word_ids, docs):
    sequences = pack_documents(
        make_docs_df(spark, docs), tokenizer_path, end_id=1
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    packed = Counter(
        (seg.doc_id, *indexed_token)
        for sequence in sequences
        for seg in sequence.segments
        for indexed_token in enumerate(
            as_ids(sequence.ids)[seg.offset : seg.offset + seg.length], seg.start
        )
    )
    assert packed == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in docs
        for indexed_token in enumerate([*word_ids(text), 1])
    )


def test_null_token_ids_produce_no_sequences(spark):
    assert pack_examples(
        spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    ).isEmpty()
