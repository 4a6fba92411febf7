"""Converts texts to sets of integer shingle tokens that sort by ascending frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from fareflow.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    run_start_mask,
    spread,
)
from fareflow.llm.tasks import Batches, Columns, map_partitions, slice_batches
from fareflow.llm.words import split_words

_HASH_BITS = 56
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Counters are split into small segments for parallelism. Their number grows with the corpus up to a limit.
SEGMENT_COUNTERS = 2**12
_MIN_COUNTERS = 2**16
_COUNTERS_PER_DOC = 4
_SHINGLES_PER_PARTIAL_COUNT = 2**22
_LEVELS_PER_DOUBLING = 3
# A shingle is high-frequency if its counter exceeds the hash collision noise by at least this much.
_HIGH_FREQUENCY_THRESHOLD = 256


def hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the hash of every shingle, including duplicates.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]

    # Zero-pad short texts so that every shingle is a window of the same width.
    word_counts = words.value_lengths().to_numpy()
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    word_hashes = np.insert(
        word_hashes, np.repeat(words.offsets.to_numpy()[1:], padding), 0
    )
    window_hashes = np.zeros(max(len(word_hashes) - shingle_words + 1, 0), np.uint64)
    for position in range(shingle_words):
        window_hashes ^= (
            window_hashes >> 32 ^ word_hashes[position : position + len(window_hashes)]
        )
        window_hashes *= _ODD_MULTIPLIER
    shingle_counts = np.maximum(word_counts + padding - shingle_words + 1, 0)
    _, starts = spread(lengths_to_offsets(word_counts + padding)[:-1], shingle_counts)
    return lengths_to_offsets(shingle_counts), (
        window_hashes[starts] >> 64 - _HASH_BITS
    ).view(np.int64)


@dataclass(frozen=True)
class ShingleOrder:
    """Maps shingles to tokens, with a frequency level in the high bits and the hash in the low bits.

    Frequencies are estimated from a bounded number of counters indexed by hash. Any ordering gives
    the same matches; this one puts rare tokens in each set's prefix, which keeps posting lists short.
    Tokens at or above `crowded` are potential hot keys, with too many documents for a single task.
    """

    shingle_words: int
    levels: np.ndarray
    crowded: int

    @classmethod
    def of_corpus(cls, docs: DataFrame, shingle_words: int, max_counters: int) -> Self:
        """Count every shingle in `docs`. Each segment is aggregated by one task, and one byte per counter is collected."""
        target_counters = max(_COUNTERS_PER_DOC * docs.count(), _MIN_COUNTERS)
        n_segments = max(
            min(target_counters, max_counters, 2**32) // SEGMENT_COUNTERS, 1
        )

        def count_shingles(batches: Batches) -> Iterator[Columns]:
            counter_indices = []
            for batch in slice_batches(batches):
                _, hashes = hash_shingles(batch["text"], shingle_words)
                counter_indices.append(
                    (hashes % (n_segments * SEGMENT_COUNTERS)).astype(np.uint32)
                )
                if sum(map(len, counter_indices)) >= _SHINGLES_PER_PARTIAL_COUNT:
                    yield _build_partial_counts(
                        np.concatenate(counter_indices), n_segments
                    )
                    counter_indices = []
            if counter_indices:
                yield _build_partial_counts(np.concatenate(counter_indices), n_segments)

        partial_counts_df = map_partitions(
            docs.select("text"),
            count_shingles,
            "segment long, gaps binary, counts binary",
        )
        levels_df = partial_counts_df.groupBy("segment").applyInArrow(
            _compute_segment_levels, "segment long, levels binary, crowded long"
        )
        levels = np.zeros((n_segments, SEGMENT_COUNTERS), np.int8)
        threshold_level = 1
        for row in levels_df.collect():
            levels[row.segment], threshold_level = np.frombuffer(
                row.levels, np.int8
            ), max(threshold_level, row.crowded)
        return cls(shingle_words, levels.ravel(), threshold_level << _HASH_BITS)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and each text's distinct tokens in ascending order."""
        offsets, tokens = hash_shingles(texts, self.shingle_words)
        tokens |= self.levels[tokens % len(self.levels)].astype(np.int64) << _HASH_BITS
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        distinct_mask = run_start_mask(tokens)
        distinct_mask[offsets[offsets < len(tokens)]] = True
        return lengths_to_offsets(distinct_mask)[offsets], tokens[distinct_mask]


def _build_partial_counts(counter_indices: np.ndarray, n_segments: int) -> Columns:
    """Return delta-encoded counter indices and their counts per segment. Counts above 255 are split across entries."""
    counters, counts = np.unique(counter_indices, return_counts=True)
    entry_indices, chunk_indices = spread(0, -(-counts // 255))
    counters = counters[entry_indices]
    counts = np.minimum(counts[entry_indices] - 255 * chunk_indices, 255).astype(
        np.uint8
    )
    offsets = counters.searchsorted(np.arange(n_segments + 1) * SEGMENT_COUNTERS)
    deltas = np.minimum(
        np.diff(counters, prepend=0), counters % SEGMENT_COUNTERS
    ).astype(np.uint16)
    return {
        "segment": range(n_segments),
        "gaps": to_binary_array(offsets, deltas),
        "counts": to_binary_array(offsets, counts),
    }


def _compute_segment_levels(
    key: tuple[pa.Scalar, ...], tallies: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a segment's partial counts into frequency levels and a high-frequency threshold.

    Most counters hold only rare shingles, so their spread estimates the hash collision noise.
    """
    totals = np.zeros(SEGMENT_COUNTERS)
    for batch in slice_batches(tallies, "gaps"):
        offsets, deltas = from_binary_array(batch["gaps"], np.dtype(np.uint16))
        prefix_sums = lengths_to_offsets(deltas)
        counters = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
        totals += np.bincount(
            counters,
            from_binary_array(batch["counts"], np.dtype(np.uint8))[1],
            SEGMENT_COUNTERS,
        )
    baseline, median = np.percentile(totals, [1, 50])
    threshold_level = int(
        _to_frequency_level(
            median - baseline + max(_HIGH_FREQUENCY_THRESHOLD, 4 * (median - baseline))
        )
    )
    yield pa.record_batch(
        {
            "segment": [key[0]],
            "levels": [_to_frequency_level(totals - baseline).tobytes()],
            "crowded": [threshold_level],
        }
    )


def _to_frequency_level(excess_counts: np.ndarray) -> np.ndarray:
    return np.minimum(
        _LEVELS_PER_DOUBLING * np.log2(1 + np.maximum(excess_counts, 0)), 127
    ).astype(np.int8)
