"""Token ids of whole documents, by a vocabulary file of the `tokenizers` library."""

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fareflow.llm.arrays import TOKEN_ID_DTYPE, to_binary_array, to_list_array
from fareflow.llm.corpus import select_id_and_text
from fareflow.llm.tasks import Batches, Columns, map_partitions, slice_batches
from fareflow.llm.words import ID_LIST_TYPE, WordCache, split_words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WORDS_PER_CALL = 24
# Every kind of ASCII white space, between every kind of character.
_WHITESPACE_PROBE_TEXT = (
    " One two,\tthree\n\n4 5  's\r\n. .\x0b\u00e9 \u0301x\x0c\u4e2d \u6587 of the "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(folder, name)


def get_vocabulary_size(tokenizer_path: str) -> int:
    """One more than the largest id that the tokenizer can give."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """`doc_id` and `ids` of every row, in the order of the rows: the ids of its whole text, then `end_id`."""
    return map_partitions(
        select_id_and_text(docs),
        make_partition_encoder(tokenizer_path, end_id),
        "doc_id long, ids binary",
    )


def make_partition_encoder(
    tokenizer_path: str, end_id: int
) -> Callable[[Batches], Iterator[Columns]]:
    """`encode_documents` within a task, for work that goes on with the ids there.

    The file is read here and travels with the job, so executors need no copy of it.
    """
    definition = Path(tokenizer_path).read_bytes()

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            offsets, ids = _get_encoder(definition).encode(batch["text"])
            ended = to_binary_array(
                offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
            )
            yield {"doc_id": batch["doc_id"], "ids": ended}

    return encode


class _Encoder:
    """Where a tokenizer drops white space, a text's ids are those of its words, and each word is encoded once."""

    def __init__(self, definition: bytes):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        by_word = self._ids(_WHITESPACE_PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids, _WHITESPACE_PROBE_TEXT.split()))
        )
        self._cache = WordCache(self._encode_words) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cache:
            return self._cache.encode(split_words(texts))
        ids = pa.array(map(self._ids, texts.to_pylist()), ID_LIST_TYPE)
        return ids.offsets.to_numpy(), ids.values.to_numpy().astype(
            TOKEN_ID_DTYPE, copy=False
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """A call costs the library as much as a word does, so it gets a line of words and says where each begins."""
        ids, offsets = array("I"), array("q")
        for group in batched(words, _WORDS_PER_CALL):
            line = self._tokenizer.encode(" ".join(group), add_special_tokens=False)
            firsts = list(
                map(
                    line.char_to_token,
                    accumulate([len(word) + 1 for word in group[:-1]], initial=0),
                )
            )
            # Where the first character of a word leaves no token, the words are encoded one by one.
            parts = (
                [([0], self._ids(word)) for word in group]
                if None in firsts
                else [(firsts, line.ids)]
            )
            for starts, own in parts:
                offsets.fromlist([len(ids) + start for start in starts])
                ids.fromlist(own)
        return to_list_array(
            np.append(offsets, len(ids)), np.array(ids, TOKEN_ID_DTYPE)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    return _Encoder(definition)
