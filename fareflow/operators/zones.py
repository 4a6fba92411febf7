"""Build the zone dimension and enrich trips with zone names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcast_if_small

NAME_COLUMNS = ("borough", "zone_name", "service_zone")

# Default for names missing from the lookup. Distinct from the lookup's own placeholders, such as `unknown`.
UNKNOWN = "UNKNOWN"


def build_zone_dimension(lookup: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the lookup by non-null id and any `within` columns to prevent join fan-out.

    For duplicate ids, the row whose names sort first (nulls last) is kept, so the result does not
    depend on the lookup's row order.
    """
    dedup_window = Window.partitionBy(*within, "locationid").orderBy(
        *map(F.asc_nulls_last, NAME_COLUMNS)
    )
    ranked = lookup.filter("locationid IS NOT NULL").withColumn(
        "place", F.row_number().over(dedup_window)
    )
    return ranked.filter("place = 1").select(*within, "locationid", *NAME_COLUMNS)


def with_zone_names(
    trips: DataFrame, zones: DataFrame, ends: tuple[str, ...] = ("pu",)
) -> DataFrame:
    """Add `<prefix>_borough`, `<prefix>_zone` and `<prefix>_service_zone` for each prefix in `ends` (`pu`, `do`).

    `zones` must have one row per id. The trip count is preserved: null ids, unmatched ids
    and null names all map to `UNKNOWN`.
    """
    zones = broadcast_if_small(zones.select("locationid", *NAME_COLUMNS))
    for prefix in ends:
        name_columns = [f"{prefix}_borough", f"{prefix}_zone", f"{prefix}_service_zone"]
        joined = trips.join(
            zones.toDF("_zone_id", *name_columns),
            F.expr(f"{prefix}locationid = _zone_id"),
            "left",
        )
        trips = joined.drop("_zone_id").fillna(UNKNOWN, name_columns)
    return trips
