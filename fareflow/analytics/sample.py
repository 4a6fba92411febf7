"""A small, weighted sample of Silver for notebooks and spot checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.sampling import stratified_sample
from fareflow.operators.zones import with_zone_names
from fareflow.schema import TRIP_KEY


def trip_sample(
    silver: DataFrame, zones: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample `per_stratum` trips per date and pickup borough, so low-volume strata are also represented."""
    strata = ["event_date", "pu_borough"]
    trip_cols = [*TRIP_KEY, "trip_distance", "fare_amount"]
    sampled = stratified_sample(
        with_zone_names(silver, zones).select(*strata, *trip_cols),
        strata,
        per_stratum,
        seed,
    )
    return sampled.select(
        *strata,
        "sample_no",
        *trip_cols,
        F.col("stratum_rows").alias("stratum_trips"),
        "sample_weight"
    )
