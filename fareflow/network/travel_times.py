"""Shortest typical travel times between zones, including pairs without direct trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.network.graph import filter_inter_zone_trips
from fareflow.operators.joins import broadcast_if_small_by_count
from fareflow.operators.quantiles import MEDIAN, discrete_quantiles
from fareflow.workspace import materialize

ZONE_PAIR_KEYS = ["from_zone", "to_zone"]


def shortest_travel_times(silver: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return `travel_minutes`, `legs` and `direct_minutes` for each pair of zones connected by a path.

    Each edge (leg) is a route with at least `min_trips` trips, weighted by its median duration in minutes.
    Runs Bellman-Ford from all zones at once: each iteration extends only the paths improved by the
    previous one, by a single edge, until no path improves.
    """
    routes = discrete_quantiles(
        filter_inter_zone_trips(silver),
        ZONE_PAIR_KEYS,
        "trip_duration_minutes",
        {"direct_minutes": MEDIAN},
    )
    direct_routes = materialize(
        routes.filter(F.col("row_count") >= min_trips).drop("row_count")
    )
    edge_count = direct_routes.count()

    # Encode minutes and leg count in a single cost, so that min() breaks ties by fewest legs.
    cost_per_minute = edge_count + 1
    edges = direct_routes.select(
        *ZONE_PAIR_KEYS, (F.col("direct_minutes") * cost_per_minute + 1).alias("cost")
    )
    next_edges = broadcast_if_small_by_count(
        edges.toDF("to_zone", "next_zone", "leg_cost"), edge_count
    )
    num_partitions = silver.sparkSession.sparkContext.defaultParallelism
    best_paths = frontier = edges
    while not frontier.isEmpty():
        # The join fans out. Partitioning by origin lets partial aggregation reduce the rows before the shuffle.
        extended_paths = (
            frontier.repartition(num_partitions, "from_zone")
            .join(next_edges, "to_zone")
            .filter("from_zone != next_zone")
            .selectExpr(
                "from_zone",
                "next_zone AS to_zone",
                "cost + leg_cost AS cost",
                "NULL AS known",
            )
        )
        candidates = extended_paths.union(
            best_paths.selectExpr(*ZONE_PAIR_KEYS, "cost", "cost AS known")
        )
        best_paths = materialize(
            candidates.groupBy(*ZONE_PAIR_KEYS).agg(
                F.min("cost").alias("cost"), F.min("known").alias("known")
            )
        )
        frontier = best_paths.filter("cost IS DISTINCT FROM known")

    travel_times = best_paths.selectExpr(
        *ZONE_PAIR_KEYS,
        f"cost DIV {cost_per_minute} AS travel_minutes",
        f"CAST(cost % {cost_per_minute} AS INT) AS legs",
    )
    return travel_times.join(
        broadcast_if_small_by_count(direct_routes, edge_count), ZONE_PAIR_KEYS, "left"
    )
