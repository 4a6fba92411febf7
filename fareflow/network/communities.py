"""Community detection for service areas: groups of zones whose trips mostly stay within the group.

Implements the Louvain method (Blondel et al., 2008) with synchronous node updates. Nodes move to the
neighbouring community with the highest modularity gain, then each community is contracted to a single
node. This repeats until no communities merge. A final refinement pass moves individual zones.

A graph is an edge list of `node`, `other` and `weight` with each edge in both directions. Community
assignments are a table of `node` and `community`.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.network.graph import (
    checkpoint_with_metrics,
    transfer_to_session,
    build_trip_edges,
)
from fareflow.workspace import cached, materialize

# Nodes randomly skip moves to avoid oscillation: neighbours that move together may just swap communities.
_MOVE_PROBABILITY = 0.8

# Stop when the total estimated gain of the remaining moves is below this fraction of the modularity.
_COARSE_TOLERANCE = 0.02
_FINAL_TOLERANCE = 0.005


def find_communities(silver: DataFrame, seed: int = 0) -> DataFrame:
    """Return each zone's `community_id` (the smallest member id) and `zone_trips`, with the overall `modularity`."""
    symmetric_edges_expr = (
        "stack(2, from_zone, to_zone, to_zone, from_zone) AS (node, other)"
    )
    zone_graph = build_trip_edges(silver).selectExpr(
        symmetric_edges_expr, "trips AS weight"
    )
    assignments = _init_singleton_communities(zone_graph)
    while True:
        contracted_graph = _contract_graph(zone_graph, assignments)
        merges, _ = _move_nodes(
            contracted_graph,
            _init_singleton_communities(contracted_graph),
            _COARSE_TOLERANCE,
            seed,
        )
        if merges.filter("node != community").isEmpty():
            break
        relabelled = assignments.join(
            merges.selectExpr("node AS community", "community AS merged"), "community"
        )
        assignments = materialize(relabelled.selectExpr("node", "merged AS community"))

    assignments, modularity = _move_nodes(
        zone_graph, assignments, _FINAL_TOLERANCE, seed
    )
    communities = assignments.select(
        F.col("node").alias("locationid"),
        F.min("node").over(Window.partitionBy("community")).alias("community_id"),
        F.col("degree").alias("zone_trips"),
        F.lit(modularity).alias("modularity"),
    )
    return transfer_to_session(silver.sparkSession, communities)


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    return graph.selectExpr("node", "node AS community").distinct()


def _contract_graph(graph: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each community to a single node, turning its internal edges into a self-loop."""
    labelled = graph.join(assignments.toDF("node", "start"), "node").join(
        assignments.toDF("other", "end"), "other"
    )
    return materialize(
        labelled.groupBy("start", "end").sum("weight").toDF("node", "other", "weight")
    )


def _move_nodes(
    graph: DataFrame, initial_assignments: DataFrame, tolerance: float, seed: int
) -> tuple[DataFrame, float]:
    """Run the local moving phase. Return the assignments, with each node's `degree`, and their modularity.

    An iteration that fails to improve modularity is rolled back and retried with half the move probability.
    The best move is always applied, and on its own it always improves modularity, so the search terminates.
    """
    degrees = graph.groupBy("node").agg(F.sum("weight").alias("degree"))
    (total_weight,) = graph.selectExpr("sum(weight)").first()
    assignments = initial_assignments.join(degrees, "node")
    if not total_weight:
        return assignments, 0.0

    best_metrics = None
    move_probability = _MOVE_PROBABILITY
    # Zero-weight self-loops make each node's current community one of its candidates.
    with cached(
        graph.union(degrees.selectExpr("node", "node", "0L")).repartition("other")
    ) as edges:
        for iteration in itertools.count():
            scored_moves, metrics = checkpoint_with_metrics(
                _score_moves(edges, assignments, total_weight),
                modularity="sum(modularity)",
                promised="sum(gain)",
                keenest="max_by(node, (gain, node))",
            )
            if (
                best_metrics is None
                or metrics["modularity"] > best_metrics["modularity"]
            ):
                best_moves, best_metrics = scored_moves, metrics
            else:
                move_probability /= 2
            if best_metrics["promised"] <= max(
                tolerance * abs(best_metrics["modularity"]), 1e-9
            ):
                return (
                    best_moves.select("node", "community", "degree"),
                    best_metrics["modularity"],
                )
            is_sampled = f"abs(xxhash64(node, {iteration}, {seed}) / power(2, 63)) < {move_probability}"
            next_community = f"if({is_sampled} OR node = {best_metrics['keenest']}, target, community)"
            assignments = best_moves.selectExpr(
                "node", f"{next_community} AS community", "degree"
            )


def _score_moves(
    edges: DataFrame, assignments: DataFrame, total_weight: int
) -> DataFrame:
    """Return each node's `modularity` contribution, best `target` community and the `gain` from moving there."""
    neighbours = assignments.selectExpr(
        "node AS other",
        "community",
        "sum(degree) OVER (PARTITION BY community) AS volume",
    )
    candidates = (
        edges.join(neighbours.hint("shuffle_hash"), "other")
        .repartition("node")
        .groupBy("node", "community", "volume")
        .agg(
            F.expr("sum(if(node != other, weight, 0)) AS shared"),
            F.expr("sum(if(node = other, weight, 0)) AS inner"),
            F.expr("bool_or(node = other) AS is_own"),
        )
        .selectExpr("*", "sum(shared + inner) OVER (PARTITION BY node) AS degree")
        # Edge weight from the node to the community's other members, minus that expected under the null model.
        .selectExpr(
            "*",
            f"(shared - degree / {total_weight} * (volume - if(is_own, degree, 0))) / {total_weight} AS pull",
        )
    )
    return candidates.groupBy("node", "degree").agg(
        F.expr("max(community) FILTER (WHERE is_own) AS community"),
        F.expr(
            f"max(shared + inner - degree / {total_weight} * volume) FILTER (WHERE is_own) / {total_weight} AS modularity"
        ),
        F.expr("max_by(community, (pull, is_own, community)) AS target"),
        F.expr("2 * (max(pull) - max(pull) FILTER (WHERE is_own)) AS gain"),
    )
