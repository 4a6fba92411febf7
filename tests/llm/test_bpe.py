import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    encode_texts,
    load_codec,
    with_decoded,
)
from fareflow.llm.queries import bpe_round_trip
from tests.compare import physical_plan
from tests.llm.texts import (
    as_bytes,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    read_docs,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def encode(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    offsets, ids = codec.encode(texts)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def test_round_trip_matches_tiktoken_and_restores_text(spark, small_data, byte_bpe):
    result = bpe_round_trip(spark, small_data)
    assert "Exchange" not in physical_plan(result)
    expected = Counter()
    for doc_id, text in read_docs(small_data).items():
        ids = byte_bpe.encode_ordinary(text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (as_bytes(ids), text.encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert to_multiset(result) == expected


@pytest.mark.parametrize(
    "docs", [make_edge_case_docs(), [(1, None)], []], ids=["odd", "only null", "none"]
)
def test_round_trip_handles_edge_case_rows(spark, ranks_path, byte_bpe, docs):
    result = with_decoded(
        encode_texts(make_docs_df(spark, docs), ranks_path), ranks_path
    )
    assert to_multiset(result) == Counter(
        (doc_id, as_bytes(byte_bpe.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in docs
    )


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.text(st.sampled_from("aeht's 1\n\t\x1c\x85=é中😀"), max_size=70),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoding_matches_tiktoken(ranks_path, byte_bpe, texts):
    codec = load_codec(Path(ranks_path).read_bytes(), SPLIT_PATTERN)
    assert encode(codec, texts) == [byte_bpe.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize(
    "min_side_by_side", [1, 1000], ids=["side by side", "one by one"]
)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=40), min_size=1),
)
def test_merge_order_matches_tiktoken_for_ties_and_arbitrary_ranks(
    min_side_by_side, tokens, texts
):
    ranks = BYTE_VOCAB | {token.encode(): 256 + 2 * i for i, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "made up", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    codec = BytePairCodec(ranks, ".+", min_side_by_side)
    assert encode(codec, texts) == [reference.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("alphabet", ["acgt", "=", "中文字"])
def test_very_long_pretoken_encoding_matches_tiktoken(ranks_path, byte_bpe, alphabet):
    text = "".join(random.Random(4).choices(alphabet, k=2**15))
    codec = load_codec(Path(ranks_path).read_bytes(), SPLIT_PATTERN)
    assert encode(codec, [text]) == [byte_bpe.encode_ordinary(text)]


def test_with_decoded_maps_null_ids_to_empty_bytes_and_overwrites_existing_column(
    spark, ranks_path
):
    df = spark.createDataFrame([(None, 5)], "ids binary, decoded int")
    assert to_multiset(with_decoded(df, ranks_path)) == {(None, b""): 1}


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    for unknown_id in (256, 258):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            BytePairCodec(BYTE_VOCAB | {b"ab": 257}).decode(
                np.array([0, 1]), np.array([unknown_id], "<u4")
            )
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
