import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from fareflow.llm.encoding import (
    TOKENIZER_DIR_ENV_VAR,
    encode_documents,
    resolve_tokenizer_path,
)
from fareflow.llm.tasks import slice_batches
from fareflow.llm.words import ID_LIST_TYPE, WordCache, split_words
from tests.llm.texts import (
    as_bytes,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_match_full_text_encoding_regardless_of_whitespace_sensitivity(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoded = encode_documents(
        make_docs_df(spark, make_edge_case_docs()),
        resolve_tokenizer_path(name),
        end_id=7,
    )
    assert to_multiset(encoded) == Counter(
        (
            doc_id,
            as_bytes([*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]),
        )
        for doc_id, text in make_edge_case_docs()
    )


def test_words_shortened_or_dropped_by_normalizer_do_not_affect_adjacent_words(
    spark, tokenizer_path, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.normalizer = normalizers.Replace("#", "")
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    docs = list(enumerate(["one #two ### three", "one", "###", "three #two"]))
    encoded = encode_documents(
        make_docs_df(spark, docs, partitions=1),
        str(tmp_path / "tokenizer.json"),
        end_id=7,
    )
    assert to_multiset(encoded) == Counter(
        (doc_id, as_bytes([*tokenizer.encode(text).ids, 7])) for doc_id, text in docs
    )


def test_full_cache_evicts_rare_words_and_encodes_correctly():
    cache_misses = Counter()

    def encode_code_points(words: list[str]) -> pa.ListArray:
        cache_misses.update(words)
        return pa.array([list(map(ord, word)) for word in words], ID_LIST_TYPE)

    cache = WordCache(encode_code_points, max_bytes=6000)
    rng = random.Random(1)
    first_text = "rare " + generate_text(rng, 30)
    for text in (first_text, *(generate_text(rng, 30) for _ in range(40)), first_text):
        offsets, ids = cache.encode(split_words(pa.array(["", " common ", text])))
        assert offsets.tolist() == [0, 0, 6, len(ids)]
        assert "".join(map(chr, ids)) == "common" + "".join(text.split())
    assert (cache_misses["common"], cache_misses["rare"]) == (1, 2)


def test_slice_batches_does_not_split_oversized_text():
    batch = pa.record_batch({"text": ["ab", None, "cd", "e" * 99, "f"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], max_bytes=4)
    ]
    assert slices == [["ab", None, "cd"], ["e" * 99], ["f"]]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        resolve_tokenizer_path("any.json")
