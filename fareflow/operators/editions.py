"""Versioned zone lookup: point-in-time joins and a type 2 slowly changing dimension (SCD) of zone names.

An edition is a full snapshot of the lookup: all rows with the same `valid_from`, effective until the next one.
Rows without a date are drafts and are ignored. Only the edition dates are collected to the driver.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.clock import date_literal
from fareflow.operators.joins import broadcast_if_small
from fareflow.operators.zones import NAME_COLUMNS, UNKNOWN, build_zone_dimension
from fareflow.schema import PICKUP_NAMES


def get_edition_dates(editions: DataFrame) -> list[date]:
    return sorted(
        day for (day,) in editions.select("valid_from").dropna().distinct().collect()
    )


def with_pickup_names_as_of(trips: DataFrame, editions: DataFrame) -> DataFrame:
    """Add the three pickup name columns from the edition effective on `event_date`, preserving the row count.

    The date alone determines the edition, so this is an equi-join on edition and zone id. Dates before
    the first edition, unmatched ids and null names all map to `UNKNOWN`.
    """
    edition_dates = get_edition_dates(editions)
    effective_edition = _step_function(
        F.col("event_date"), edition_dates, [None, *edition_dates]
    )
    zones = broadcast_if_small(
        _build_zones_by_edition(editions).toDF("_edition", "_zone_id", *PICKUP_NAMES)
    )
    joined = trips.join(
        zones,
        (effective_edition == F.col("_edition")) & F.expr("pulocationid = _zone_id"),
        "left",
    )
    return joined.drop("_edition", "_zone_id").fillna(UNKNOWN, PICKUP_NAMES)


def extend_history(history: DataFrame, editions: DataFrame) -> DataFrame:
    """Merge new editions into the SCD type 2 history, replacing everything from their earliest date onward.

    The history has one row per zone and run of consecutive editions with unchanged names, from `valid_from`
    (inclusive) to `valid_to` (exclusive, null if current). `version_no` numbers a zone's versions from 1.
    An edition that omits a zone closes its version, even if the zone later reappears unchanged.
    """
    edition_dates = get_edition_dates(editions)
    if not edition_dates:
        return history
    cutoff = date_literal(edition_dates[0])
    prior_history = history.filter(F.col("valid_from") < cutoff).withColumn(
        "valid_to", F.least("valid_to", cutoff)
    )
    next_start = _step_function(
        F.col("valid_from"), edition_dates, [*edition_dates, None]
    )
    periods = prior_history.drop("version_no").unionByName(
        _build_zones_by_edition(editions).withColumn("valid_to", next_start)
    )

    zone_window = Window.partitionBy("locationid").orderBy("valid_from")
    end_state, start_state = (
        F.struct(F.col(name).alias("day"), *NAME_COLUMNS)
        for name in ("valid_to", "valid_from")
    )
    flagged = periods.withColumn(
        "is_new", ~F.lag(end_state).over(zone_window).eqNullSafe(start_state)
    )
    versioned = flagged.withColumn(
        "version_no", F.count_if("is_new").over(zone_window).cast("int")
    )
    return versioned.groupBy("locationid", "version_no", *NAME_COLUMNS).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
    )


def _build_zones_by_edition(editions: DataFrame) -> DataFrame:
    return build_zone_dimension(
        editions.filter("valid_from IS NOT NULL"), within=["valid_from"]
    )


def _step_function(
    date_col: Column, boundaries: list[date], values: list[date | None]
) -> Column:
    """Build a binary search expression for `values[n]`, where n counts the ascending `boundaries` <= `date_col`."""
    if not boundaries:
        return date_literal(values[0]) if values[0] else F.lit(None).cast("date")
    middle = len(boundaries) // 2
    left = _step_function(date_col, boundaries[:middle], values[: middle + 1])
    right = _step_function(date_col, boundaries[middle + 1 :], values[middle + 1 :])
    return F.when(date_col >= date_literal(boundaries[middle]), right).otherwise(left)
