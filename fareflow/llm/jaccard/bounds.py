"""Size, overlap and prefix filter bounds derived from a Jaccard similarity threshold."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: sets of `shingle_words`-word shingles match if 100 * intersection >= `percent` * union.

    If sets of sizes a and b share at least t shingles, then under any global shingle ordering, their
    first w common shingles lie within the first a - t + w of one set and the first b - t + w of the other.
    `witnesses` gives w. Requiring several shared prefix shingles prunes pairs that overlap only by chance.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or self.percent not in range(1, 101):
            raise ValueError(
                "a shingle needs a word, and the threshold is a whole percentage from 1 to 100"
            )

    def min_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of `size`."""
        return -(-self.percent * size // 100)

    def min_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def witnesses(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the number of prefix shingles a pair must share, given the size of its smaller set."""
        return np.minimum(2 + smaller_size // 32, self.min_partner(smaller_size))

    def reach(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the prefix length needed to find a match between a set of `size` and one of `other_size`."""
        return (
            size
            - self.min_overlap(size, other_size)
            + self.witnesses(np.minimum(size, other_size))
        )

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length needed to find all matches of a set of `size`."""
        return size - self.min_partner(size) + self.witnesses(size)
