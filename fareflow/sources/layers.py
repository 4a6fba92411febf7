"""Table definitions and storage paths for the Bronze, Silver and Gold layers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from fareflow import schema
from fareflow.operators.lineage import DEFAULT_SOURCE_SYSTEM
from fareflow.sources.table import WriteLayout, PartitionedTable

QUARANTINE_SCHEMA = schema.struct(schema.BRONZE_SCHEMA, reject_reason=schema.STRING)


@dataclass(frozen=True)
class Lake:
    """Storage paths used by a monthly run.

    `zones` points to the lookup CSV file or the stored dimension table; if unset, the run stops at Gold daily.
    If `quarantine` is set, the run also stores the rows rejected during cleaning.
    """

    landing: str
    bronze: str
    silver: str
    gold_daily: str
    gold_by_zone: str
    run_log: str
    zones: str | None = None
    quarantine: str | None = None
    source_system: str = DEFAULT_SOURCE_SYSTEM

    @classmethod
    def under(
        cls,
        root: str,
        *,
        landing: str | None = None,
        zones: str | None = None,
        quarantine: str | None = None,
    ) -> Self:
        """Build a `Lake` with the default directory layout under `root`."""
        return cls(
            landing=landing or f"{root}/landing",
            bronze=f"{root}/bronze/trips",
            silver=f"{root}/silver/trips",
            gold_daily=f"{root}/gold/daily",
            gold_by_zone=f"{root}/gold/by_pickup_zone",
            run_log=f"{root}/run_log",
            zones=zones,
            quarantine=quarantine,
        )


def bronze_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the Bronze table: all landed rows, typed and with audit columns, partitioned by ingest month."""
    return PartitionedTable(
        spark,
        path,
        schema.BRONZE_SCHEMA,
        "ingest_month",
        WriteLayout.AS_READ,
        evolving=True,
    )


def silver_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the Silver table: cleaned trips with derived columns, partitioned by pickup date."""
    return PartitionedTable(
        spark,
        path,
        schema.SILVER_SCHEMA,
        "event_date",
        WriteLayout.REBALANCED,
        evolving=True,
    )


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the quarantine table: Bronze rows rejected during cleaning, each with its reject reason."""
    return PartitionedTable(
        spark,
        path,
        QUARANTINE_SCHEMA,
        "ingest_month",
        WriteLayout.REBALANCED,
        evolving=True,
    )


def gold_daily_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, schema.GOLD_DAILY_SCHEMA, "event_date", WriteLayout.SUMMARY
    )


def gold_zone_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, schema.GOLD_ZONE_SCHEMA, "event_date", WriteLayout.SUMMARY
    )


def gold_borough_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, schema.GOLD_BOROUGH_SCHEMA, "event_date", WriteLayout.SUMMARY
    )
