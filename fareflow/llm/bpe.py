"""Byte-level BPE encoding and decoding using a table of merge ranks.

Text is pre-tokenized into pieces with a regex. Within a piece, the adjacent pair whose concatenated
bytes have the lowest rank is merged, leftmost first on ties, until no mergeable pair remains. A segment
tree over the piece's byte positions keeps that pair at its root, so a piece of n bytes takes O(n log n).
No shuffle is required.
"""

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    to_list_array,
    slice_by_budget,
    from_binary_array,
    lengths_to_offsets,
    spread,
)
from fareflow.llm.corpus import select_id_and_text
from fareflow.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    slice_batches,
    ship_package,
)
from fareflow.llm.words import ID_LIST_TYPE, WordCache

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTE_DTYPE = np.dtype("u1")
_NO_PAIR = np.iinfo(np.int64).max
_LOW_32_BITS_MASK = 2**32 - 1
_MAX_LEAVES = 2**16


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document and return `doc_id` and `ids`. Special tokens are encoded as ordinary text.

    `ranks_path` has one base64-encoded token and its rank per line. Null or empty text yields no tokens.
    Null document ids and duplicate rows are preserved, and extra columns are ignored.
    """
    rank_file = Path(ranks_path).read_bytes()

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            offsets, ids = load_codec(rank_file, pattern).encode(
                batch["text"].to_pylist()
            )
            yield {"doc_id": batch["doc_id"], "ids": to_binary_array(offsets, ids)}

    return map_partitions(select_id_and_text(docs), encode, "doc_id long, ids binary")


def with_decoded(
    df: DataFrame, ranks_path: str, ids_col: Column | str = "ids"
) -> DataFrame:
    """Add or replace `decoded` with the bytes of the token ids. Nulls decode to empty bytes; unknown ids raise."""
    rank_file = Path(ranks_path).read_bytes()
    ship_package(df.sparkSession)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        codec = load_codec(rank_file, SPLIT_PATTERN)
        batches = slice_batches([pa.record_batch({"ids": column})], "ids")
        return pa.concat_arrays(
            [codec.decode(*from_binary_array(batch["ids"])) for batch in batches]
        )

    return df.withColumn("decoded", decode(ids_col))


class BytePairCodec:
    """BPE encoder and decoder for batches of text.

    Uncached pieces use a vectorized merge when at least `min_side_by_side` have a similar length. Smaller
    groups do not justify the NumPy overhead and are merged one piece at a time. Both paths yield the same ids.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        min_side_by_side: int = 16,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = ranks
        self._min_side_by_side = min_side_by_side
        self._split = regex.compile(pattern).findall
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        self._tokens = pa.array(tokens, pa.binary())
        self.token_lengths = np.array([len(token or b"") for token in tokens])
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(merges), (_NO_PAIR, 0)]
        ).T.copy()
        self._cache = WordCache(self._encode_pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts`, returning per-text offsets and a flat array of token ids."""
        pieces = [pa.array(self._split(text), pa.string()) for text in texts]
        return self._cache.encode(
            to_list_array(
                lengths_to_offsets([len(row) for row in pieces]),
                pa.concat_arrays(pieces),
            )
        )

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
        if len(ids) and (
            ids.max() >= len(self._tokens) or not self.token_lengths[ids].all()
        ):
            raise ValueError("an id is not in the vocabulary")
        token_offsets, token_bytes = from_binary_array(
            self._tokens.take(ids), _BYTE_DTYPE
        )
        return to_binary_array(token_offsets[offsets], token_bytes)

    def _encode_pieces(self, texts: list[str]) -> pa.ListArray:
        pieces = [text.encode() for text in texts]
        # Group pieces by segment tree width. Pieces already in the vocabulary need no tree and get width 0.
        widths = np.array(
            [
                0 if piece in self._ranks else 1 << len(piece).bit_length()
                for piece in pieces
            ]
        )
        order = np.argsort(widths, kind="stable")
        chunks = [
            pa.array(
                [[self._ranks[pieces[index]]] for index in np.flatnonzero(widths == 0)],
                ID_LIST_TYPE,
            )
        ]
        for width in np.unique(widths[widths > 0]).tolist():
            indices = np.flatnonzero(widths == width)
            for batch_slice in slice_by_budget(widths[indices], _MAX_LEAVES):
                batch = [pieces[index] for index in indices[batch_slice].tolist()]
                if len(batch) >= self._min_side_by_side:
                    chunks.append(self._merge_side_by_side(batch, width))
                else:
                    chunks.append(
                        pa.array(
                            [self._merge_alone(piece, width) for piece in batch],
                            ID_LIST_TYPE,
                        )
                    )
        return pa.concat_arrays(chunks).take(np.argsort(order))

    def _merge_alone(self, piece: bytes, width: int) -> list[int]:
        """Apply BPE merges to one piece shorter than `width`. The active token at i is `piece[i:next_pos[i]]`."""
        size, ranks = len(piece), self._ranks
        prev_pos = array("q", range(-1, size))
        next_pos = array("q", range(1, size + 2))

        def get_pair_key(left: int) -> int:
            end = next_pos[next_pos[left]]
            rank = ranks.get(piece[left:end]) if end <= size else None
            return _NO_PAIR if rank is None else rank << 32 | left

        leaves = np.full(width, _NO_PAIR)
        leaves[:size] = np.fromiter(map(get_pair_key, range(size)), np.int64, size)
        tree = _MinSegmentTree(leaves)
        while (min_key := tree.minimum()) != _NO_PAIR:
            left = min_key & _LOW_32_BITS_MASK
            right = next_pos[left]
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            tree.update(right, _NO_PAIR)
            if left:
                tree.update(prev_pos[left], get_pair_key(prev_pos[left]))
            tree.update(left, get_pair_key(left))
        ids, left = [], 0
        while left < size:
            ids.append(ranks[piece[left : next_pos[left]]])
            left = next_pos[left]
        return ids

    def _merge_side_by_side(self, pieces: list[bytes], width: int) -> pa.ListArray:
        """Apply vectorized BPE merges to pieces shorter than `width`, one merge per unfinished piece per iteration.

        Piece p occupies the slots starting at p * width. An active token is stored in the slot of its first
        byte, and all other slots hold -1. Each piece's last slot is always empty and acts as a separator.
        """
        _, byte_slots = spread(
            width * np.arange(len(pieces)), np.array([len(piece) for piece in pieces])
        )
        slots = np.arange(width * len(pieces))
        tokens = np.full(len(slots), -1)
        tokens[byte_slots] = self._byte_ids[
            np.frombuffer(b"".join(pieces), _BYTE_DTYPE)
        ]
        prev_pos = (slots - 1) % len(slots)
        next_pos = (slots + 1) % len(slots)

        def get_pair_keys(left: np.ndarray) -> np.ndarray:
            pairs = tokens[left] << 32 | tokens[next_pos[left]]
            indices = self._pairs.searchsorted(pairs)
            return np.where(
                self._pairs[indices] == pairs,
                self._pair_ranks[indices] << 32 | left,
                _NO_PAIR,
            )

        trees = _MinSegmentTreeBatch(get_pair_keys(slots).reshape(-1, width))
        min_keys = trees.minima(np.arange(len(pieces)))
        while len(min_keys := min_keys[min_keys != _NO_PAIR]):
            left = min_keys & _LOW_32_BITS_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = min_keys >> 32, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed_slots = np.array([prev_pos[left], left, right])
            for leaves, keys in zip(
                changed_slots, get_pair_keys(changed_slots), strict=True
            ):
                trees.update(leaves, keys)
            min_keys = trees.minima(left // width)
        active = tokens >= 0
        return to_list_array(
            lengths_to_offsets(active.reshape(-1, width).sum(axis=1)),
            tokens[active].astype(TOKEN_ID_DTYPE),
        )


def _build_segment_trees(leaves: np.ndarray) -> np.ndarray:
    """Build one min segment tree per row of `leaves`. The row width must be a power of two.

    Node 1 is the root, and node n has children 2n and 2n + 1. Keys pack a pair's rank in the high bits
    and its position in the low bits, so the minimum key is the leftmost pair with the lowest rank.
    """
    level_size = leaves.shape[1]
    nodes = np.hstack([leaves, leaves])
    while level_size := level_size // 2:
        children = nodes[:, 2 * level_size : 4 * level_size]
        nodes[:, level_size : 2 * level_size] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return nodes.ravel()


class _MinSegmentTree:
    """A single min segment tree, accessed with native Python integers."""

    def __init__(self, leaves: np.ndarray):
        self._width = len(leaves)
        self._nodes = memoryview(_build_segment_trees(leaves[None]))

    def minimum(self) -> int:
        return self._nodes[1]

    def update(self, leaf: int, key: int) -> None:
        """Set a leaf and propagate the minimum toward the root, stopping at the first unchanged node."""
        nodes, node = self._nodes, self._width + leaf
        while node and nodes[node] != key:
            nodes[node] = key
            if (sibling_key := nodes[node ^ 1]) < key:
                key = sibling_key
            node >>= 1


class _MinSegmentTreeBatch:
    """A batch of equal-width min segment trees with vectorized updates."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        self._nodes = _build_segment_trees(leaves)
        self._levels = np.arange(self._width.bit_length())[:, None]

    def minima(self, tree_ids: np.ndarray) -> np.ndarray:
        return self._nodes[2 * self._width * tree_ids + 1]

    def update(self, leaves: np.ndarray, keys: np.ndarray) -> None:
        """Set leaves by batch-wide index and propagate to the roots. At most one leaf per tree may change."""
        tree_ids, leaf_offsets = np.divmod(leaves, self._width)
        paths = 2 * self._width * tree_ids + (
            (self._width + leaf_offsets) >> self._levels
        )
        changed = self._nodes[paths[0]] != keys
        paths = paths[:, changed]
        self._nodes[paths] = np.minimum.accumulate(
            np.concatenate([keys[None, changed], self._nodes[paths[:-1] ^ 1]])
        )


@lru_cache(maxsize=1)
def load_codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """Build a codec from the contents of a rank file. Cached per process for reuse across tasks."""
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    return BytePairCodec(
        {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
    )
