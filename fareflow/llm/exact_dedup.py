"""Exact deduplication with a two-pass Bloom filter, which avoids shuffling unique texts.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null text is treated as empty.

The first pass sets four bits per row, all in one 64-bit word, in the `seen` filter, and records any bit
that was already set in a second filter, `twice`. Both scale with the corpus and are merged in parallel,
slice by slice. The second pass probes `twice` for every row. A row with any of its bits unset is unique and
skips the shuffle. The remaining candidates are grouped by SHA-256, which also eliminates false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.arrays import to_list_array, run_start_mask
from fareflow.llm.corpus import select_id_and_text, or_empty, get_shuffle_partitions
from fareflow.llm.tasks import Batches, Columns, map_partitions
from fareflow.workspace import materialize

# The filter is folded to at most this many words (16 bytes each) before it is broadcast. The false positive
# rate is 1 in 200 at 4 duplicated texts per word, and 1 in 5 at 16. False positives only add shuffle; results stay exact.
MAX_FILTER_WORDS = 2**22

_ROWS_PER_WORD = 2
_SLICE_WORDS = 2**18
# Each word has four 16-bit lanes, and each row sets one bit per lane.
_LANE_BIT_OFFSETS = range(0, 64, 16)
_PARTIAL_FILTER_SCHEMA = (
    "slice long, words array<long>, seen array<long>, twice array<long>"
)
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def mark_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Each duplicate group keeps its smallest `doc_id`, or a null id if it has no other. Repeated input
    rows each count towards `group_size` and get the same `kept` flag. Other columns are ignored.
    """
    digests = materialize(
        select_id_and_text(docs).select(
            "doc_id", F.sha2(_normalise_whitespace("text"), 256).alias("digest")
        )
    )
    unique, candidates = split_duplicate_candidates(
        digests, F.xxhash64("digest"), max_filter_words
    )

    # Salt the key so that a heavily duplicated text does not skew the aggregation and join.
    salted = candidates.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), get_shuffle_partitions(docs))
    )
    subtotals = salted.groupBy("digest", "salt").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    window = Window.partitionBy("digest")
    totals = subtotals.select(
        "digest",
        "salt",
        F.min("least").over(window).alias("keep_id"),
        F.sum("rows").over(window).alias("group_size"),
    )
    grouped = salted.join(totals, ["digest", "salt"]).drop("salt")
    marked = unique.selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    ).unionByName(grouped)
    return marked.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns and values regardless of column names.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by a hash of the row's content.
    """
    unique, candidates = split_duplicate_candidates(
        docs, F.xxhash64(_normalise_whitespace("text")), max_filter_words
    )
    hashed = candidates.select(
        F.struct("*").alias("row"),
        F.sha2(_normalise_whitespace("text"), 256).alias("digest"),
    )
    sort_key = F.struct(
        F.isnull("row.doc_id"), F.col("row.doc_id"), F.xxhash64(F.to_json("row"))
    )
    # With map-side aggregation, each task shuffles one row per text, however many duplicates it reads.
    return unique.union(
        hashed.groupBy("digest")
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def split_duplicate_candidates(
    df: DataFrame, row_hash: Column, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose 64-bit hash is definitely unique and rows that may be duplicates."""
    word_count = df.count() // _ROWS_PER_WORD + 1
    word_index = F.shiftrightunsigned("hash", 16) % word_count
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, {lane} + int(shiftright(hash, {lane // 4}) & 15))"
            for lane in _LANE_BIT_OFFSETS
        )
    )

    hashed = df.select(F.struct("*").alias("row"), row_hash.alias("hash"))
    partial_filters = map_partitions(
        hashed.select(word_index.alias("word"), mask.alias("mask")),
        _build_partial_filters,
        _PARTIAL_FILTER_SCHEMA,
    )
    merged_filter = partial_filters.groupBy("slice").applyInArrow(
        _merge_filter_slice, "word long, twice long"
    )
    folded_filter = merged_filter.groupBy(
        (F.col("word") % max_filter_words).alias("place")
    ).agg(F.bit_or("twice").alias("twice"))

    joined = hashed.join(
        F.broadcast(materialize(folded_filter)),
        word_index % max_filter_words == F.col("place"),
        "left",
    )
    is_candidate = F.coalesce("twice", F.lit(0)).bitwiseAND(mask) == mask
    return joined.filter(~is_candidate).select("row.*"), joined.filter(
        is_candidate
    ).select("row.*")


def _normalise_whitespace(text_col: str) -> Column:
    return F.regexp_replace(or_empty(text_col), _IRREGULAR_WHITESPACE_PATTERN, " ")


def _merge_filter_words(
    words: np.ndarray, seen: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge filter entries into one per word, setting a bit in `twice` if two entries have it in `seen`."""
    order = np.argsort(words)
    words = words[order]
    seen = seen[order]
    twice = twice[order]
    # Suffix scan: each step doubles the number of entries of the same word that an entry aggregates.
    step = 1
    while len(pairs := np.flatnonzero(words[:-step] == words[step:])):
        twice[pairs] |= twice[pairs + step] | seen[pairs] & seen[pairs + step]
        seen[pairs] |= seen[pairs + step]
        step *= 2
    is_run_start = run_start_mask(words)
    return words[is_run_start], seen[is_run_start], twice[is_run_start]


def _build_partial_filters(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        masks = batch["mask"].to_numpy()
        words, seen, twice = _merge_filter_words(
            batch["word"].to_numpy(), masks, np.zeros_like(masks)
        )
        slices, starts = np.unique(words // _SLICE_WORDS, return_index=True)
        offsets = np.append(starts, len(words))
        filters = {"words": words % _SLICE_WORDS, "seen": seen, "twice": twice}
        yield {"slice": slices} | {
            name: to_list_array(offsets, values) for name, values in filters.items()
        }


def _merge_filter_slice(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one slice of `twice`, yielding only words with a bit set in every lane, as no others can match a row."""
    merged_seen, merged_twice = np.zeros((2, _SLICE_WORDS), np.int64)
    for batch in batches:
        words, seen, twice = _merge_filter_words(
            *(batch[name].flatten().to_numpy() for name in ("words", "seen", "twice"))
        )
        merged_twice[words] |= twice | merged_seen[words] & seen
        merged_seen[words] |= seen
    words = np.flatnonzero(
        np.all([merged_twice >> lane & 0xFFFF for lane in _LANE_BIT_OFFSETS], axis=0)
    )
    yield pa.record_batch(
        {"word": key[0].as_py() * _SLICE_WORDS + words, "twice": merged_twice[words]}
    )
