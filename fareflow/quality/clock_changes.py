"""Detect trips whose wall-clock duration is wrong because they span a daylight saving time (DST) transition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.clock import elapsed_minutes
from fareflow.schema import DROPOFF, PICKUP

CITY_TIME_ZONE = "America/Chicago"


def trips_across_clock_changes(
    trips: DataFrame, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Return trips whose true duration differs from dropoff minus pickup, with `wall_minutes` and `true_minutes`.

    A local time maps to two instants in a DST overlap and none in a DST gap. The true duration is the
    shortest non-negative candidate; rows without one are dropped. `clock_change` is `forward` if it is
    shorter than the wall-clock duration, otherwise `back`. The session time zone has no effect.
    """
    offsets = {
        column: _candidate_utc_offsets(column, time_zone)
        for column in (PICKUP, DROPOFF)
    }
    first_offset, *other_offsets = (
        offset for candidates in offsets.values() for offset in candidates
    )
    # Filter early: nearly all trips have a constant UTC offset around both pickup and dropoff.
    near_transition = trips.filter(
        (F.least(*other_offsets) != first_offset)
        | (F.greatest(*other_offsets) != first_offset)
    )
    utc_pickups, utc_dropoffs = (
        [_to_utc_if_valid(column, offset, time_zone) for offset in offsets[column]]
        for column in (PICKUP, DROPOFF)
    )
    durations = (
        F.when(end >= start, end - start)
        for start in utc_pickups
        for end in utc_dropoffs
    )
    with_duration = near_transition.withColumn(
        "_true", F.explode(F.array(F.least(*durations)))
    )
    return with_duration.filter(f"_true != {DROPOFF} - {PICKUP}").select(
        *trips.columns,
        F.expr(f"if(_true < {DROPOFF} - {PICKUP}, 'forward', 'back') AS clock_change"),
        elapsed_minutes(PICKUP, DROPOFF).alias("wall_minutes"),
        F.expr("_true DIV INTERVAL 1 MINUTE AS true_minutes"),
    )


def _to_local_time(utc: Column, time_zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)


def _candidate_utc_offsets(time_column: str, time_zone: str) -> list[Column]:
    """Return the UTC offsets in effect before and after any instant the local time could represent."""
    probes = (F.expr(f"{time_column} {sign} INTERVAL 1 DAY") for sign in "-+")
    return [_to_local_time(probe, time_zone) - probe for probe in probes]


def _to_utc_if_valid(time_column: str, offset: Column, time_zone: str) -> Column:
    """Convert a local time to UTC using `offset`, or return null if that offset was not in effect."""
    utc = F.col(time_column) - offset
    return F.when(_to_local_time(utc, time_zone) == F.col(time_column), utc)
