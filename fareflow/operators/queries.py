"""Named queries that run individual operators on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from fareflow.operators.metrics import charge_components, daily_metrics
from fareflow.operators.versions import deduplicate_trips, diff_deliveries, net_refunds
from fareflow.operators.zones import with_zone_names
from fareflow.schema import TRIP_KEY
from fareflow.sources import dataset


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every clean trip with its pickup and dropoff zone names."""
    trips = dataset.silver(spark, data_dir).select(
        *TRIP_KEY, "trip_distance", "total_amount"
    )
    return with_zone_names(trips, dataset.zones(spark, data_dir), ends=("pu", "do"))


def gold_components_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's total into fare, tip, tolls and other charges."""
    return charge_components(daily_metrics(dataset.silver(spark, data_dir)))


def trip_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated or resent records to one row per clean trip."""
    return deduplicate_trips(dataset.silver(spark, data_dir))


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between a republished month and its original delivery."""
    return diff_deliveries(
        dataset.raw_trips(spark, data_dir), dataset.read_reissued_trips(spark, data_dir)
    )


def fare_refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fares before and after netting refunds. Reads raw trips because Silver drops refunds."""
    return net_refunds(dataset.raw_trips(spark, data_dir))
