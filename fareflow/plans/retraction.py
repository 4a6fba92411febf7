"""Delete records retracted by a meter vendor from every layer."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fareflow.plans.gold import catch_up_gold
from fareflow.schema import PICKUP
from fareflow.slices import Dates, DateSlice
from fareflow.sources.layers import Lake, bronze_table, quarantine_table, silver_table
from fareflow.sources.table import PartitionedTable


def retract_vendor(
    spark: SparkSession, lake: Lake, vendor: int, dates: DateSlice
) -> list[date]:
    """Delete all rows for `vendor` with a pickup in `dates`, regardless of ingest month.

    Only partitions with matching rows are rewritten, and any left empty are dropped. Gold is then
    refreshed within `dates`, and the restated dates are returned. Each step derives its work from the
    current table state, so a retraction is idempotent and safe to retry after a failure.

    Landing files are not modified, so re-ingesting a month restores the deleted records.
    """
    is_retracted = (F.col("vendorid") == vendor) & dates.covers_time(PICKUP)
    _delete_matching_rows(bronze_table(spark, lake.bronze), is_retracted)
    if lake.quarantine:
        _delete_matching_rows(quarantine_table(spark, lake.quarantine), is_retracted)
    _delete_matching_rows(silver_table(spark, lake.silver), is_retracted, dates)
    return catch_up_gold(spark, lake, dates)


def _delete_matching_rows(
    table: PartitionedTable, condition: Column, within: Dates = None
) -> None:
    if affected_partitions := table.partitions_of(table.read(within).filter(condition)):
        table.restate(
            table.read(affected_partitions).filter(~condition.eqNullSafe(True)),
            affected_partitions,
        )
