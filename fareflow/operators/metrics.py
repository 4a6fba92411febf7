"""Gold metric definitions, shared across all grains and by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import to_cents, to_dollars, exact_mean, sum_money
from fareflow.operators.editions import with_pickup_names_as_of
from fareflow.operators.zones import with_zone_names
from fareflow.schema import PICKUP_NAMES, require_columns

# Accuracy of `percentile_approx`: the relative rank error is at most 1 / accuracy.
DEFAULT_ACCURACY = 10_000

# Output column -> the Silver column it sums.
TOTALS = {
    "total_fare_amount": "fare_amount",
    "total_tip_amount": "tip_amount",
    "total_tolls_amount": "tolls_amount",
    "total_amount": "total_amount",
}

# Averaged Silver column -> (input decimal places, output decimal places).
MEANS = {
    "trip_distance": (2, 3),
    "trip_duration_minutes": (0, 2),
    "fare_per_mile": (3, 3),
}

MEASURES = (*TOTALS.values(), *MEANS)
GOLD_INPUTS = ("event_date", "pulocationid", *MEASURES)


def trip_metrics(
    silver: DataFrame, keys: Sequence[str], accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Compute the trip count, monetary totals, means and fare-per-mile percentiles for each group.

    Each task pre-aggregates to one row per group before the only shuffle, and both percentiles
    share one bounded-size sketch. Even a skewed group shuffles only sketches, never individual trips.
    """
    require_columns(silver, (*keys, *MEASURES), "Silver")
    percentiles = F.percentile_approx("fare_per_mile", [0.5, 0.95], accuracy)
    return silver.groupBy(*keys).agg(
        F.count("*").alias("trip_count"),
        *(sum_money(source).alias(name) for name, source in TOTALS.items()),
        *(
            F.round(exact_mean(source, input_scale), output_scale).alias(
                f"avg_{source}"
            )
            for source, (input_scale, output_scale) in MEANS.items()
        ),
        percentiles[0].alias("p50_fare_per_mile"),
        percentiles[1].alias("p95_fare_per_mile"),
    )


def daily_metrics(silver: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Compute trip metrics by pickup date."""
    return trip_metrics(silver, ["event_date"], accuracy)


def daily_totals(silver: DataFrame) -> DataFrame:
    """Compute only `trip_count` and `total_amount` by pickup date, for reconciling tables."""
    return silver.groupBy("event_date").agg(
        F.count("*").alias("trip_count"),
        sum_money("total_amount").alias("total_amount"),
    )


def zone_metrics(
    silver: DataFrame,
    zones: DataFrame,
    accuracy: int = DEFAULT_ACCURACY,
    *,
    by_id: bool = False,
) -> DataFrame:
    """Compute trip metrics by date and pickup zone. Ids with identical names are combined unless `by_id` is set."""
    require_columns(silver, GOLD_INPUTS, "Silver")
    keys = ["event_date", *PICKUP_NAMES, *(["pulocationid"] if by_id else [])]
    return trip_metrics(with_zone_names(silver, zones), keys, accuracy)


def zone_metrics_as_of(
    silver: DataFrame, editions: DataFrame, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Compute trip metrics by date and pickup zone, using the zone names effective on each date."""
    require_columns(silver, GOLD_INPUTS, "Silver")
    return trip_metrics(
        with_pickup_names_as_of(silver, editions),
        ["event_date", *PICKUP_NAMES],
        accuracy,
    )


def borough_metrics(
    silver: DataFrame, zones: DataFrame, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Compute metrics by date and pickup borough directly from trips, since zone percentiles cannot be rolled up."""
    require_columns(silver, GOLD_INPUTS, "Silver")
    return trip_metrics(
        with_zone_names(silver, zones), ["event_date", "pu_borough"], accuracy
    )


def charge_components(
    gold: DataFrame, keys: Sequence[str] = ("event_date",)
) -> DataFrame:
    """Break down each Gold row's total into fare, tip, tolls and other charges (taxes and surcharges)."""
    components = sum(
        F.zeroifnull(to_cents(name)) for name in TOTALS if name != "total_amount"
    )
    return gold.select(
        *keys,
        "trip_count",
        *TOTALS,
        to_dollars(components).alias("components_sum"),
        to_dollars(to_cents("total_amount") - components).alias("other_charges"),
    )
