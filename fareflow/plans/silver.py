"""Bronze-to-Silver jobs: clean whole months, quarantine rejected rows, and merge late-arriving trips."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fareflow.operators.cleaning import (
    clean_trips,
    get_late_arriving_trips,
    get_rejected_trips,
    with_derived_columns,
)
from fareflow.operators.lineage import filter_latest_loads
from fareflow.operators.versions import anti_join_rows
from fareflow.schema import AUDIT_COLUMNS, PICKUP, TRIP_COLUMNS
from fareflow.slices import DateSlice, normalize_months, get_dates_in_months
from fareflow.sources.layers import bronze_table, quarantine_table, silver_table
from fareflow.workspace import materialize


def clean_months(
    spark: SparkSession,
    months: str | Iterable[str],
    bronze_path: str,
    silver_path: str,
    *,
    quarantine_path: str | None = None,
    restate: bool = False,
    latest_load_only: bool = False,
) -> None:
    """Clean one or more Bronze months and load them into Silver in a single Spark write.

    Only those months are read and only the dates written are overwritten, so the job is idempotent
    and never affects other months. Raises `FileNotFoundError` if a month is missing from Bronze.

    With `restate`, dates in those months that no longer have a valid trip are also cleared. With
    `quarantine_path`, rejected rows replace those quarantined by earlier runs for the same months.
    Use `latest_load_only` when Bronze retains every full load of a month.
    """
    months = normalize_months(months)
    dates = get_dates_in_months(months)
    source = bronze_table(spark, bronze_path)
    if missing_months := sorted(
        set(months) - set(source.partitions()) - source.emptied()
    ):
        raise FileNotFoundError(
            f"{bronze_path} has no month {', '.join(missing_months)}"
        )
    bronze = (
        filter_latest_loads(source.read(months))
        if latest_load_only
        else source.read(months)
    )
    trips = clean_trips(bronze)
    if dates:
        # The month rule already implies these bounds, but predicate pushdown needs them in this form.
        trips = trips.filter(DateSlice(min(dates), max(dates)).covers_time(PICKUP))
    if quarantine_path:
        quarantine_table(spark, quarantine_path).restate(
            get_rejected_trips(bronze), months
        )
    if restate:
        silver_table(spark, silver_path).restate(trips, dates)
    else:
        silver_table(spark, silver_path).overwrite(trips)


def merge_late_trips(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    months: Iterable[str] | None = None,
) -> set[date]:
    """Append valid trips that arrived in a later month's file to their Silver date partitions.

    Scans all of Bronze, or only `months` if given. Trips are deduplicated to their earliest load and
    inserted only if no Silver row matches on all trip columns, so the merge is idempotent. Existing
    files are not rewritten. Returns the dates with late-arriving trips, which should be refreshed
    in Gold.
    """
    bronze = bronze_table(spark, bronze_path)
    silver = silver_table(spark, silver_path)
    late_trips = get_late_arriving_trips(
        bronze.read(None if months is None else normalize_months(months)),
        bronze.partitions(),
    )
    lineage_columns = ["ingest_month", *AUDIT_COLUMNS]
    extra_columns = [
        name
        for name in late_trips.columns
        if name not in (*TRIP_COLUMNS, *lineage_columns)
    ]
    earliest = F.min_by(
        F.struct(*lineage_columns, *extra_columns), F.struct(*lineage_columns)
    ).alias("earliest")
    candidates = (
        late_trips.groupBy(*TRIP_COLUMNS)
        .agg(earliest)
        .select(*TRIP_COLUMNS, "earliest.*")
    )
    candidates = materialize(with_derived_columns(candidates))

    dates = silver.partitions_of(candidates)
    silver.append(anti_join_rows(candidates, silver.read(dates), TRIP_COLUMNS))
    return dates
