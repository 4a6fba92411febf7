"""Audit columns that record each row's load time and source."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.money import sum_money
from fareflow.operators.joins import broadcast_if_small
from fareflow.workspace import materialize

DEFAULT_SOURCE_SYSTEM = "yellow_cab"


def with_audit_columns(
    df: DataFrame,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Add `_ingested_at` (constant across the load), `_source_file` and `_source_system`.

    `df` must come from a single file scan, whose metadata supplies each row's file path.
    """
    return df.withColumns(
        {
            "_ingested_at": F.lit(loaded_at) if loaded_at else F.current_timestamp(),
            "_source_file": F.col("_metadata.file_path"),
            "_source_system": F.lit(source_system),
        }
    )


def load_history(bronze: DataFrame) -> DataFrame:
    """Return one row per month and load, numbered chronologically to distinguish repeated deliveries."""
    loads = bronze.groupBy("ingest_month", "_ingested_at").agg(
        F.count("*").alias("row_count"), sum_money("total_amount").alias("total_amount")
    )
    month_window = Window.partitionBy("ingest_month").orderBy("_ingested_at")
    return loads.select(
        "ingest_month",
        F.row_number().over(month_window).alias("load_no"),
        "_ingested_at",
        "row_count",
        "total_amount",
        F.sum("row_count").over(month_window).alias("rows_so_far"),
        F.lead("_ingested_at").over(month_window).isNull().alias("is_latest"),
    )


def filter_latest_loads(bronze: DataFrame) -> DataFrame:
    """Keep only each month's latest load, so that reloaded months are not double-counted."""
    latest_loads = materialize(
        bronze.groupBy("ingest_month").agg(F.max("_ingested_at").alias("_ingested_at"))
    )
    return bronze.join(
        broadcast_if_small(latest_loads), latest_loads.columns, "left_semi"
    ).to(bronze.schema)
