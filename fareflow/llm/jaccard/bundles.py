"""Bundles: small groups of similar sets, stored as one pivot set plus deltas for the others."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np
import pyarrow as pa

from fareflow.llm.arrays import lengths_to_offsets, run_start_mask, spread
from fareflow.llm.jaccard.bounds import Similarity

BUNDLE_TYPE = """struct<
    doc_ids array<long>, roots array<long>, inner_links array<long>,
    pivot array<long>, changed array<long>, changed_in array<long>, change array<long>
>"""

_MATMUL_CHUNK_TOKENS = 8192


@dataclass(frozen=True)
class Bundle:
    """The token sets of `doc_ids`, delta-encoded against the first one, the `pivot`.

    Relative to the pivot, member `changed_in[n]` either adds the token `changed[n]` (`change[n]` is 1) or
    removes it (-1). `pivot` and `changed` are sorted ascending. For each member, `inner_links` counts its
    matches within the bundle, and `roots` holds the smallest id in its connected component within the bundle.
    """

    doc_ids: np.ndarray
    roots: np.ndarray
    inner_links: np.ndarray
    pivot: np.ndarray
    changed: np.ndarray
    changed_in: np.ndarray
    change: np.ndarray

    @classmethod
    def of_sets(
        cls, doc_ids: np.ndarray, sets: Sequence[np.ndarray], similarity: Similarity
    ) -> Self:
        """Build a bundle from non-empty sets. The set that differs least from the others becomes the pivot."""
        members = np.roll(np.arange(len(sets)), -_select_pivot_index(sets))
        doc_ids = doc_ids[members]
        pivot = sets[members[0]]
        added = [sets[member][~_isin_sorted(sets[member], pivot)] for member in members]
        removed = [pivot[~_isin_sorted(pivot, sets[member])] for member in members]
        changed = np.concatenate(added + removed)
        sort_order = np.argsort(changed)
        source = np.repeat(
            np.arange(2 * len(sets)), [len(tokens) for tokens in added + removed]
        )[sort_order]
        deltas = (
            changed[sort_order],
            source % len(sets),
            np.where(source < len(sets), 1, -1),
        )
        bundle = cls(doc_ids, doc_ids, np.zeros_like(doc_ids), pivot, *deltas)
        adjacency = bundle.links(bundle, similarity)
        return replace(
            bundle,
            roots=propagate_min_labels(adjacency, doc_ids, doc_ids)[0],
            inner_links=adjacency.sum(axis=1) - 1,
        )

    @classmethod
    def from_arrow(cls, value: pa.StructScalar) -> Self:
        return cls(*(value[field.name].values.to_numpy() for field in fields(cls)))

    def sizes(self) -> np.ndarray:
        return len(self.pivot) + self._sum_changes(np.ones(len(self.changed), bool))

    def sets(self) -> list[np.ndarray]:
        member_deltas = (
            self.changed[self.changed_in == member]
            for member in range(len(self.doc_ids))
        )
        return [
            np.setxor1d(self.pivot, delta, assume_unique=True)
            for delta in member_deltas
        ]

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the pairwise intersection sizes between the members of this bundle and those of `other`.

        Only the pivots are intersected in full. As a binary vector, a member is its pivot p plus its delta d,
        so the rest follows from (p + d)(q + e) = pq + dq + pe + de, at a cost that scales with the deltas.
        """
        self_correction = self._sum_changes(_isin_sorted(self.changed, other.pivot))
        other_correction = other._sum_changes(_isin_sorted(other.changed, self.pivot))
        overlaps = (
            _isin_sorted(self.pivot, other.pivot).sum()
            + self_correction[:, None]
            + other_correction
        )
        changed_in_both = np.unique(
            self.changed[_isin_sorted(self.changed, other.changed)]
        )
        for start in range(0, len(changed_in_both), _MATMUL_CHUNK_TOKENS):
            tokens = changed_in_both[start : start + _MATMUL_CHUNK_TOKENS]
            overlaps += (
                self._change_matrix(tokens) @ other._change_matrix(tokens).T
            ).astype(np.int64)
        return overlaps

    def links(self, other: Self, similarity: Similarity) -> np.ndarray:
        """Return a boolean adjacency matrix of matches between the members of this bundle and those of `other`."""
        return self.overlaps(other) >= similarity.min_overlap(
            self.sizes()[:, None], other.sizes()
        )

    def _sum_changes(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.changed_in[mask], self.change[mask], len(self.doc_ids)
        ).astype(np.int64)

    def _change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        mask = _isin_sorted(self.changed, tokens)
        matrix = np.zeros((len(self.doc_ids), len(tokens)), np.float32)
        matrix[self.changed_in[mask], tokens.searchsorted(self.changed[mask])] = (
            self.change[mask]
        )
        return matrix


def build_prefix_index_entries(
    sets: Sequence[np.ndarray], similarity: Similarity
) -> dict[str, np.ndarray]:
    """Return one index entry per prefix `token` and set `size`, with the token's minimum `position` at that size."""
    sizes = np.array([len(tokens) for tokens in sets])
    set_indices, positions = spread(0, similarity.prefix(sizes))
    tokens = np.concatenate(sets)[lengths_to_offsets(sizes)[set_indices] + positions]
    sizes = sizes[set_indices]
    sort_order = np.lexsort((positions, sizes, tokens))
    first_indices = sort_order[run_start_mask(tokens[sort_order], sizes[sort_order])]
    return {
        "token": tokens[first_indices],
        "size": sizes[first_indices],
        "position": positions[first_indices],
    }


def propagate_min_labels(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum label reachable from each row and each column of an adjacency matrix."""
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels, np.where(adjacency, row_labels[:, None], sentinel).min(axis=0)
        )
        new_row_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, sentinel).min(axis=1)
        )
        if (new_row_labels == row_labels).all():
            return row_labels, col_labels
        row_labels = new_row_labels


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    if not len(sorted_tokens):
        return np.zeros(len(tokens), bool)
    return sorted_tokens.take(sorted_tokens.searchsorted(tokens), mode="clip") == tokens


def _select_pivot_index(sets: Sequence[np.ndarray]) -> int:
    if len(sets) < 3:
        return 0
    _, token_indices, doc_frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    agreement = (2 * doc_frequencies - len(sets))[token_indices]
    return int(
        np.add.reduceat(
            agreement, lengths_to_offsets([len(tokens) for tokens in sets])[:-1]
        ).argmax()
    )
