"""Bronze-to-Silver cleaning. All transformations are row-level, so they need no shuffle and support streaming."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.clock import elapsed_minutes, month_label, month_start
from fareflow.functions.money import round_half_up
from fareflow.functions.rules import is_clean, reject_reason
from fareflow.schema import DROPOFF, PICKUP


def clean_trips(bronze: DataFrame, *, drop_nan: bool = False) -> DataFrame:
    """Keep the rows that pass all cleaning rules and add Silver's derived columns. Does not deduplicate.

    Spark orders NaN above every number, so a NaN distance or fare passes unless `drop_nan` is set.
    """
    trips = bronze.filter(is_clean())
    if drop_nan:
        trips = trips.filter(~F.isnan("trip_distance") & ~F.isnan("fare_amount"))
    return with_derived_columns(trips)


def with_derived_columns(trips: DataFrame) -> DataFrame:
    """Add the pickup date, the trip duration in whole minutes and the fare per mile rounded to three decimals."""
    return trips.withColumns(
        {
            "event_date": F.col(PICKUP).cast("date"),
            "trip_duration_minutes": elapsed_minutes(PICKUP, DROPOFF),
            "fare_per_mile": round_half_up(
                F.try_divide("fare_amount", "trip_distance"), 3
            ),
        }
    )


def get_rejected_trips(bronze: DataFrame) -> DataFrame:
    """Return exactly the rows that `clean_trips` filters out, each with its `reject_reason`."""
    return bronze.withColumn("reject_reason", reject_reason()).filter(
        "reject_reason IS NOT NULL"
    )


def get_late_arriving_trips(
    bronze: DataFrame, loaded_months: Collection[str]
) -> DataFrame:
    """Return otherwise valid trips from `loaded_months` that arrived in a later month's file."""
    pickup_date = F.col(PICKUP).cast("date")
    is_late = (pickup_date < month_start("ingest_month")) & month_label(
        pickup_date
    ).isin(list(loaded_months))
    return bronze.filter(is_clean(waived="wrong_month") & is_late)
