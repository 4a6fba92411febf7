"""A sparse noisy-OR classifier, fitted with a penalty on the difference between paired examples.

Each feature independently makes an example positive with its own probability p. With weights of
-ln(1 - p), the evidence is additive, and the example is positive with probability 1 - exp(-evidence).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# One tuple per example pair: (features only in the second, features only in the first, penalty coefficient).
Pairs = Sequence[tuple[Sequence[int], Sequence[int], float]]

_MAX_SWEEPS = 200
_MAX_STEPS = 30
_TOLERANCE = 1e-3
# Ensures that a positive example with no features has nonzero probability.
_MIN_BASE_EVIDENCE = 1e-4


def evidence_to_probability(evidence: np.ndarray) -> np.ndarray:
    return -np.expm1(-evidence)


def fit_noisy_or(
    features: pa.ListArray,
    labels: np.ndarray,
    counts: np.ndarray,
    pairs: Pairs,
    n_features: int,
    l1_penalty: float,
) -> tuple[float, np.ndarray]:
    """Fit by coordinate descent and return the base evidence (intercept) and `n_features` weights.

    Minimises the log loss, weighted by `counts`, plus each pair's penalty coefficient times its squared
    evidence difference. `l1_penalty` acts as a pseudo-count of negative examples for every feature.
    The problem is convex. Coordinates are updated in order, so the earlier of two redundant features
    gets the weight.
    """
    rows_by_feature = _group_rows_by_feature(
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy(),
        n_features,
    )
    # Model the intercept as an extra, final feature that is present in every example.
    rows_by_feature.append(np.arange(len(labels)))
    positive_rows = [rows[labels[rows]] for rows in rows_by_feature]
    negative_counts = [
        counts[rows[~labels[rows]]].sum() + l1_penalty for rows in rows_by_feature
    ]
    signs_by_feature = [{} for _ in rows_by_feature]
    for pair_index, (added, removed, _) in enumerate(pairs):
        for sign, changed in ((1.0, added), (-1.0, removed)):
            for feature in changed:
                signs_by_feature[feature][pair_index] = sign
    penalties = np.array([penalty for *_, penalty in pairs])
    lower_bounds = np.append(np.zeros(n_features), _MIN_BASE_EVIDENCE)
    weights = lower_bounds.copy()
    evidence = np.full(len(labels), _MIN_BASE_EVIDENCE)
    pair_diffs = np.zeros(len(pairs))

    def update_coordinate(feature: int) -> None:
        """Update one feature's weight using damped Newton steps."""
        rows = positive_rows[feature]
        signs = signs_by_feature[feature]
        pair_indices = np.fromiter(signs, int)
        directions = np.fromiter(signs.values(), float)
        for _ in range(_MAX_STEPS):
            odds_against = np.exp(-evidence[rows]) / evidence_to_probability(
                evidence[rows]
            )
            neg_gradient = (
                counts[rows] @ odds_against
                - negative_counts[feature]
                - 2 * penalties[pair_indices] @ (pair_diffs[pair_indices] * directions)
            )
            curvature = (
                counts[rows] @ (odds_against * (1 + odds_against))
                + 2 * penalties[pair_indices].sum()
                + 1e-9
            )
            step = max(
                min(neg_gradient / curvature, 1.0),
                -1.0,
                lower_bounds[feature] - weights[feature],
            )
            weights[feature] += step
            evidence[rows] += step
            pair_diffs[pair_indices] += step * directions
            if abs(step) <= _TOLERANCE * weights[feature]:
                break

    for sweep in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        is_full_sweep = sweep % 10 == 0
        for feature in (
            n_features,
            *(range(n_features) if is_full_sweep else np.flatnonzero(weights[:-1])),
        ):
            update_coordinate(feature)
        if is_full_sweep and np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return float(weights[-1]), np.where(weights < _TOLERANCE, 0, weights)[:-1]


def _group_rows_by_feature(
    rows: np.ndarray, features: np.ndarray, n_features: int
) -> list[np.ndarray]:
    order = np.argsort(features, kind="stable")
    return np.split(rows[order], features[order].searchsorted(np.arange(n_features)))[
        1:
    ]
