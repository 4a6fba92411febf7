"""Packs examples into training sequences using vector bin packing over three limits.

Each example consumes capacity in tokens, segments (one) and loss tokens (those included in the loss).
Sequences are filled one at a time. Among the examples that still fit, the next is the one whose demand
vector has the largest dot product with the remaining capacity, both normalised by the limits. A
sequence that is low on one resource therefore favours examples that use little of it.

Each task packs its own partition, one bounded pool at a time, so there is no shuffle and no key skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    to_list_array,
    slice_by_budget,
    from_binary_array,
    lengths_to_offsets,
    flatten_span_bounds,
)
from fareflow.llm.corpus import select_id_and_text, normalise_spans
from fareflow.llm.encoding import make_partition_encoder
from fareflow.llm.tasks import Batches, Columns, map_partitions

_SEQUENCE_SCHEMA = """
    ids binary, loss_mask binary, n_tokens long,
    segments array<struct<doc_id long, start long, length long, loss_tokens long, offset long, doc_tokens long>>
"""
# A pool fills about this many sequences. Only the last can be underfilled because the examples ran out.
_POOL_SEQUENCES = 1024
_POOL_EXAMPLES = 4096


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


class _Piece(NamedTuple):
    """A slice of an example's ids, `loss_tokens` of which count towards the loss. `start` is an offset into the pool."""

    example: int
    start: int
    length: int
    loss_tokens: int

    def cut(
        self, max_tokens: int, max_loss_tokens: int, loss_prefix_sums: np.ndarray
    ) -> tuple[Self, Self]:
        """Split into the longest prefix within both token limits and the remainder.

        `loss_prefix_sums` holds the number of loss tokens before each position in the pool.
        """
        head_length = self.length
        head_loss_tokens = self.loss_tokens
        if head_length > max_tokens or head_loss_tokens > max_loss_tokens:
            prefix_sums = loss_prefix_sums[
                self.start : self.start + min(head_length, max_tokens) + 1
            ]
            head_length = (
                int(prefix_sums.searchsorted(prefix_sums[0] + max_loss_tokens, "right"))
                - 1
            )
            head_loss_tokens = int(prefix_sums[head_length] - prefix_sums[0])
        remainder = _Piece(
            self.example,
            self.start + head_length,
            self.length - head_length,
            self.loss_tokens - head_loss_tokens,
        )
        return (
            _Piece(self.example, self.start, head_length, head_loss_tokens),
            remainder,
        )

    def needs(self) -> tuple[int, int, int]:
        return self.length, 1, self.loss_tokens


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt_tokens: Column | None = None,
    loss_spans: Column | str | None = None,
    max_gap: int | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Pack rows of `doc_id` and `ids` into training sequences.

    By default all tokens count towards the loss. Use `prompt_tokens` to mask a leading prompt or, for
    examples with several answers, `loss_spans` to select the tokens that count: an array of possibly
    overlapping `start` and `end` token offsets (end exclusive).

    An example is split only if it cannot fit in any sequence or, when `max_gap` is set, to fill a sequence
    that would otherwise have more unused tokens than that. Every token belongs to exactly one segment.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens`, `ids`, `loss_mask` (one byte per token,
    1 for loss tokens), and `segments` with `doc_id`, `start` (in the example), `length`, `loss_tokens`,
    `offset` (in the sequence) and `doc_tokens`. `ids` is padded to the limit, unless its length is
    already a power of two. Padding is excluded from the loss.

    Ties go to the smaller `doc_id`, and the output is deterministic for a given partitioning. Duplicate
    rows and rows with a null id are packed normally. Null or empty `ids` produce no segment, a null
    `prompt_tokens` is treated as 0, null or reversed spans are empty, and extra columns are ignored.
    """
    if loss_spans is None:
        prompt_length = (
            F.lit(0) if prompt_tokens is None else F.coalesce(prompt_tokens, F.lit(0))
        )
        loss_spans = F.array(
            F.struct(
                prompt_length.alias("start"),
                (F.length("ids") / TOKEN_ID_DTYPE.itemsize).alias("end"),
            )
        )
    elif prompt_tokens is not None:
        raise ValueError("give prompt_tokens or loss_spans, not both")
    normalised_df = examples.select(
        F.col("doc_id").cast("long"),
        "ids",
        normalise_spans(loss_spans).alias("loss_spans"),
    )
    return _pack(normalised_df, iter, limits, max_gap, pad_id)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: int = 4,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize plain documents and pack them as in `pack_examples`, splitting them to reduce padding.

    `end_id` is appended to each document, so a null or empty text produces a one-token segment.
    """
    encode = make_partition_encoder(tokenizer_path, end_id)

    def to_examples(batches: Batches) -> Batches:
        return map(pa.record_batch, encode(batches))

    return _pack(select_id_and_text(docs), to_examples, limits, max_gap, pad_id)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment, with a checksum of its packed ids in `ids_crc32`."""

    def with_checksum(segment: Column) -> Column:
        byte_start = TOKEN_ID_DTYPE.itemsize * segment["offset"] + 1
        byte_length = TOKEN_ID_DTYPE.itemsize * segment["length"]
        return segment.withField(
            "ids_crc32",
            F.crc32(
                F.substring("ids", byte_start.cast("int"), byte_length.cast("int"))
            ),
        )

    segments_df = sequences.select(
        "sequence_id", F.inline(F.transform("segments", with_checksum))
    )
    return segments_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _pack(
    df: DataFrame,
    to_examples: Callable[[Batches], Batches],
    limits: SequenceLimits,
    max_gap: int | None,
    pad_id: int,
) -> DataFrame:
    def pack_partition(batches: Batches) -> Iterator[Columns]:
        pool_tokens = _POOL_SEQUENCES * limits.tokens
        for batch in to_examples(batches):
            lengths = np.diff(from_binary_array(batch["ids"])[0])
            for pool_slice in slice_by_budget(
                np.maximum(lengths, pool_tokens // _POOL_EXAMPLES), pool_tokens
            ):
                if lengths[pool_slice].any():
                    yield _pack_pool(batch[pool_slice], limits, max_gap, pad_id)

    # Sort within partitions so that packing is deterministic across task retries.
    sequences_df = map_partitions(
        df.sortWithinPartitions(*df.columns), pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences_df.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )


def _build_loss_mask(pool: pa.RecordBatch, doc_tokens: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the pool's loss tokens, which is all true if there is no `loss_spans` column."""
    if "loss_spans" not in pool.column_names:
        return np.ones(doc_tokens.sum(), bool)
    mask = np.zeros(doc_tokens.sum(), bool)
    _, starts, ends = flatten_span_bounds(pool["loss_spans"], doc_tokens)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        mask[start:end] = True
    return mask


def _pack_pool(
    pool: pa.RecordBatch, limits: SequenceLimits, max_gap: int | None, pad_id: int
) -> Columns:
    id_offsets, ids = from_binary_array(pool["ids"])
    doc_tokens = np.diff(id_offsets)
    is_loss_token = _build_loss_mask(pool, doc_tokens)
    loss_prefix_sums = lengths_to_offsets(is_loss_token)
    unsplit_pieces = np.column_stack(
        [
            np.arange(len(pool)),
            id_offsets[:-1],
            doc_tokens,
            np.diff(loss_prefix_sums[id_offsets]),
        ]
    )
    pieces = []
    for remainder in map(_Piece._make, unsplit_pieces.tolist()):
        while remainder.length:
            head, remainder = remainder.cut(
                limits.tokens, limits.loss_tokens, loss_prefix_sums
            )
            pieces.append(head)

    sequences = list(_fill_sequences(pieces, loss_prefix_sums, limits, max_gap))
    n_tokens = np.array(
        [sum(piece.length for piece in sequence) for sequence in sequences]
    )
    sequence_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, limits.tokens)
    )
    packed_ids = np.full(sequence_offsets[-1], pad_id, TOKEN_ID_DTYPE)
    loss_mask = np.zeros(sequence_offsets[-1], np.uint8)
    segment_rows = []
    for sequence, sequence_start in zip(
        sequences, sequence_offsets[:-1].tolist(), strict=True
    ):
        position = sequence_start
        for piece in sequence:
            source = slice(piece.start, piece.start + piece.length)
            target = slice(position, position + piece.length)
            packed_ids[target], loss_mask[target] = ids[source], is_loss_token[source]
            segment_rows.append((*piece, position - sequence_start))
            position = target.stop

    example_indices, starts, *other_fields = np.array(segment_rows).T
    segments = pa.StructArray.from_arrays(
        [
            pool["doc_id"].take(example_indices),
            starts - id_offsets[example_indices],
            *other_fields,
            doc_tokens[example_indices],
        ],
        ["doc_id", "start", "length", "loss_tokens", "offset", "doc_tokens"],
    )
    return {
        "ids": to_binary_array(sequence_offsets, packed_ids),
        "loss_mask": to_binary_array(sequence_offsets, loss_mask),
        "n_tokens": n_tokens,
        "segments": to_list_array(
            lengths_to_offsets([len(sequence) for sequence in sequences]), segments
        ),
    }


def _fill_sequences(
    pieces: list[_Piece],
    loss_prefix_sums: np.ndarray,
    limits: SequenceLimits,
    max_gap: int | None,
) -> Iterator[list[_Piece]]:
    """Assign pieces to sequences using the dot-product heuristic. Each piece must fit in an empty sequence."""
    capacity = np.array(astuple(limits), float)
    scale = capacity**-2
    demands = np.array([piece.needs() for piece in pieces], float).T.copy()
    is_pending = np.ones(len(pieces), bool)
    while is_pending.any():
        free_capacity, sequence = capacity.copy(), []
        while free_capacity[0] and free_capacity[1]:
            scores = (free_capacity * scale) @ demands * is_pending
            feasible_scores = scores * (
                (demands[0] <= free_capacity[0]) & (demands[2] <= free_capacity[2])
            )
            if not feasible_scores[best_index := feasible_scores.argmax()]:
                if (
                    max_gap is None
                    or free_capacity[0] <= max_gap
                    or not scores[best_index := scores.argmax()]
                ):
                    break
            head, remainder = pieces[best_index].cut(
                int(free_capacity[0]), int(free_capacity[2]), loss_prefix_sums
            )
            if not head.length:
                break
            sequence.append(head)
            free_capacity -= head.needs()
            pieces[best_index], demands[:, best_index], is_pending[best_index] = (
                remainder,
                remainder.needs(),
                remainder.length > 0,
            )
        yield sequence
