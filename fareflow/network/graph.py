"""Zone graph construction and helpers for iterative graph algorithms."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareflow.workspace import materialize, scratch_folder

_ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # The edge count is bounded by the number of zone pairs, regardless of trip volume. At this size,
    # per-iteration codegen and constraint propagation across iterations cost more time than they save.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    # The session adds no artifacts, so it does not need an isolated class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}


def filter_inter_zone_trips(silver: DataFrame) -> DataFrame:
    """Keep trips with two different, non-null zone ids, renaming those columns to `from_zone` and `to_zone`."""
    trips = silver.withColumnsRenamed(
        {"pulocationid": "from_zone", "dolocationid": "to_zone"}
    )
    return trips.filter("from_zone != to_zone")


def build_trip_edges(silver: DataFrame) -> DataFrame:
    """Count `trips` per directed zone pair and return the edges in a new session tuned for iteration.

    The session uses one shuffle partition per core and no broadcast joins, so edges and scores stay
    co-partitioned. With adaptive query execution (AQE) off, any number of iterations runs as a single job.
    AQE's skew handling is not needed, because a node's degree is bounded by the number of zones.
    """
    session = silver.sparkSession.newSession()
    for key, value in _ITERATION_SETTINGS.items():
        session.conf.set(key, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", session.sparkContext.defaultParallelism
    )
    return transfer_to_session(
        session,
        filter_inter_zone_trips(silver)
        .groupBy("from_zone", "to_zone")
        .agg(F.count("*").alias("trips")),
    )


def transfer_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Copy `df` to another session through Parquet files on shared storage."""
    path = scratch_folder(df.sparkSession, "graph")
    df.write.parquet(path)
    return session.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and compute the named SQL aggregates in the same job."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(
            observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
        )
    )
    return checkpointed, observation.get
