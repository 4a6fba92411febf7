"""Word splitting and an LRU cache that avoids re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareflow.llm.arrays import TOKEN_ID_DTYPE, to_list_array, lengths_to_offsets

ID_LIST_TYPE = pa.list_(pa.uint32())


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
    return to_list_array(
        lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
        parts.values.filter(is_nonempty),
    )


class WordCache:
    """LRU cache of the ids that `encode_words` returns for each word, bounded by `max_bytes`.

    Words and ids are stored in Arrow arrays, which fit several times as many entries as a dict in the same memory.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 48 * 1024 * 1024,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)
        self._last_use = np.zeros(0, np.int32)
        self._calls = 0

    def encode(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as lists of words, returning per-text offsets and the flattened ids."""
        words = texts.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.offsets.to_numpy()[
            texts.offsets.to_numpy()
        ], ids.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._learn(distinct_words.take(misses))
        self._calls += 1
        self._last_use[cache_indices] = self._calls
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget_oldest()
        return ids

    def _learn(self, words: pa.Array) -> None:
        ids = self._encode_words(words.to_numpy(zero_copy_only=False).tolist())
        self._words, self._ids, self._last_use = (
            pa.concat_arrays([self._words, words]),
            pa.concat_arrays([self._ids, ids]),
            np.pad(self._last_use, (0, len(words))),
        )

    def _forget_oldest(self) -> None:
        keep_indices = np.sort(
            np.argsort(self._last_use, kind="stable")[len(self._words) // 4 + 1 :]
        )
        self._words, self._ids, self._last_use = (
            self._words.take(keep_indices),
            self._ids.take(keep_indices),
            self._last_use[keep_indices],
        )
