"""SCD Type 2 history of the zone dimension: each zone's names and their validity periods."""

from pyspark.sql import DataFrame, SparkSession

from fareflow.functions.clock import date_literal
from fareflow.operators.editions import get_edition_dates, extend_history
from fareflow.schema import BIGINT, DATE, INT, STRING, struct
from fareflow.sources.table import WriteLayout, PartitionedTable
from fareflow.workspace import materialize

HISTORY_SCHEMA = struct(
    locationid=BIGINT,
    version_no=INT,
    borough=STRING,
    zone_name=STRING,
    service_zone=STRING,
    valid_from=DATE,
    valid_to=DATE,
)


def read_zone_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Read the latest history snapshot, which is empty if no edition has been merged yet."""
    snapshots = _snapshot_table(spark, history_path)
    return snapshots.read(snapshots.partitions()[-1:], missing_ok=True).drop("as_of")


def merge_editions(editions: DataFrame, history_path: str) -> None:
    """Merge one or more dated editions into the stored history.

    Re-merging the latest edition is a no-op if it is unchanged, and replaces it otherwise. An older
    edition raises `ValueError` unless all later editions are also included.
    """
    spark = editions.sparkSession
    edition_dates = get_edition_dates(editions)
    if not edition_dates:
        return
    snapshots = _snapshot_table(spark, history_path)
    snapshot_dates = snapshots.partitions()
    if missing_dates := [
        day
        for day in snapshot_dates
        if day > edition_dates[0] and day not in edition_dates
    ]:
        raise ValueError(
            f"{history_path} already has the edition of {missing_dates[-1]}, which is later than {edition_dates[0]}"
        )
    existing = read_zone_history(spark, history_path)
    history = materialize(extend_history(existing, editions).to(HISTORY_SCHEMA))
    if (
        edition_dates[-1] not in snapshot_dates
        or not history.exceptAll(existing).union(existing.exceptAll(history)).isEmpty()
    ):
        snapshots.restate(
            history.withColumn("as_of", date_literal(edition_dates[-1])),
            edition_dates[-1:],
        )


def _snapshot_table(spark: SparkSession, history_path: str) -> PartitionedTable:
    """Return the table of history snapshots.

    Each merge writes the full history under its last edition date, so a failure leaves earlier snapshots intact.
    """
    return PartitionedTable(
        spark,
        history_path,
        struct(HISTORY_SCHEMA, as_of=DATE),
        "as_of",
        WriteLayout.SUMMARY,
    )
