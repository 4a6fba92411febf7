"""Named queries that run the network analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from fareflow.network.communities import find_communities
from fareflow.network.rank import rank_zones
from fareflow.network.travel_times import shortest_travel_times
from fareflow.sources.dataset import silver


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by weighted PageRank in the trip network."""
    return rank_zones(silver(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas whose trips mostly stay within the area."""
    return find_communities(silver(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical travel times between zones, including pairs without direct trips."""
    return shortest_travel_times(silver(spark, data_dir))
