"""Weighted PageRank of zones."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.network.graph import (
    checkpoint_with_metrics,
    transfer_to_session,
    build_trip_edges,
)
from fareflow.workspace import cached

# Power iteration steps between checkpoints. Step n stores its score delta in the column `change_n`.
_STEPS = range(7)
_DOT_PRODUCT_AGGS = {
    f"{a}_{b}": f"sum(change_{a} * change_{b})"
    for a, b in combinations_with_replacement(_STEPS, 2)
}
_CONVERGENCE_AGGS = {
    "total": "sum(score)",
    "moved": f"sum(abs(change_{_STEPS[-1]}))",
    **_DOT_PRODUCT_AGGS,
}


def rank_zones(
    silver: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's PageRank `score`, with its `trips_out` and `trips_in`.

    The scores are the stationary distribution of a random walk that follows a random outgoing trip
    with probability `damping`. Otherwise, or if there is no outgoing trip, it teleports to a random zone.
    The L1 error of the scores is at most `tolerance`.
    """
    edges = build_trip_edges(silver)
    endpoints = edges.selectExpr(
        "stack(2, from_zone, trips, 0L, to_zone, 0L, trips) AS (locationid, trips_out, trips_in)"
    )
    zones = endpoints.groupBy("locationid").agg(
        *(F.sum(name).alias(name) for name in ("trips_out", "trips_in"))
    )
    zones, metrics = checkpoint_with_metrics(zones, zones="count(*)")
    scores = zones.select("locationid", F.lit(1.0).alias("score"))
    if metrics["zones"]:
        with_totals = edges.join(zones, F.expr("from_zone = locationid"))
        transitions = with_totals.select(
            "from_zone",
            "to_zone",
            (F.expr("trips / trips_out") * damping).alias("chance"),
        )
        # Zero-weight self-loops keep zones with no incoming trips in the result.
        with cached(
            transitions.union(
                zones.selectExpr("locationid", "locationid", "0D")
            ).repartition("from_zone")
        ) as transitions:
            scores = _iterate_until_converged(transitions, scores, damping, tolerance)
    return transfer_to_session(silver.sparkSession, scores.join(zones, "locationid"))


def _iterate_until_converged(
    transitions: DataFrame, scores: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    residual_bound = np.inf
    while True:
        for step in _STEPS:
            scores = _run_pagerank_step(transitions, scores, step, 1 - damping)
        scores, metrics = checkpoint_with_metrics(scores, **_CONVERGENCE_AGGS)
        # Each step shrinks the error by a factor of `damping`; normalization can double it.
        if (
            2 * metrics["moved"] * damping / (1 - damping)
            <= tolerance * metrics["total"]
        ):
            # Teleportation is uniform, so the mass lost at dangling nodes only rescales the converged scores.
            return scores.select(
                "locationid", (F.col("score") / metrics["total"]).alias("score")
            )
        # Stop extrapolating once the residual exceeds the bound guaranteed by plain power iteration.
        residual_bound = (
            metrics["moved"] * damping ** len(_STEPS)
            if metrics["moved"] <= residual_bound
            else 0
        )
        scores = _extrapolate_scores(scores, metrics) if residual_bound else scores


def _run_pagerank_step(
    transitions: DataFrame, scores: DataFrame, step: int, teleport_prob: float
) -> DataFrame:
    """Compute each zone's next `score` and its deltas since the checkpoint. Only partial aggregates are shuffled."""
    delta_cols = [f"change_{i}" for i in range(step)]
    passthrough_aggs = (
        F.expr(f"max(if(from_zone = to_zone, {name}, NULL)) AS {name}")
        for name in ("score", *delta_cols)
    )
    contributions = transitions.join(
        scores.hint("shuffle_hash"), F.expr("from_zone = locationid")
    )
    summed = contributions.groupBy("to_zone").agg(
        F.expr(f"sum(chance * score) + {teleport_prob!r}D AS next"), *passthrough_aggs
    )
    return summed.selectExpr(
        "to_zone AS locationid",
        "next AS score",
        *delta_cols,
        f"next - score AS change_{step}",
    )


def _extrapolate_scores(scores: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Combine the scores from recent steps to minimize the residual (reduced rank extrapolation)."""
    gram_matrix = np.array(
        [[metrics[f"{min(a, b)}_{max(a, b)}"] for a in _STEPS] for b in _STEPS]
    )
    scale = gram_matrix.diagonal() ** -0.5
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-13 * np.eye(len(_STEPS)), scale
    )
    delta_weights = (np.cumsum(weights) - weights) / weights.sum()
    correction = " + ".join(
        f"{weight!r}D * change_{step}"
        for step, weight in enumerate(delta_weights.tolist())
    )
    return scores.selectExpr("locationid", f"score - ({correction}) AS score")
