"""Maintain the zone dimension and restate Gold when zones are renamed, merged or split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.joins import upsert
from fareflow.plans.gold import build_gold_by_zone
from fareflow.schema import PICKUP_NAMES
from fareflow.sources.layers import gold_zone_table
from fareflow.sources.zone_lookup import (
    read_latest_edition,
    read_zone_csv,
    zone_editions,
)
from fareflow.workspace import materialize


def upsert_zones(revision: DataFrame, dimension_path: str) -> None:
    """Upsert `revision`, which has one row per ID, into the latest zones and write a new edition.

    Earlier editions are retained so the names used in older reports can still be looked up.
    """
    spark = revision.sparkSession
    editions = zone_editions(spark, dimension_path)
    merged = upsert(
        read_latest_edition(spark, dimension_path), revision, ["locationid"]
    )
    editions.overwrite(
        merged.withColumn("edition", F.lit(max(editions.partitions(), default=0) + 1))
    )


def restate_zone_names(
    spark: SparkSession,
    revision_path: str,
    dimension_path: str,
    silver_path: str,
    gold_path: str,
) -> DataFrame:
    """Upsert a revised lookup file and rebuild the Gold zone table with the updated names.

    Gold is rebuilt from Silver because aggregates for merged or split zones cannot be derived from
    the existing rows. Returns each new row's `trip_count` and `total_amount`, along with the
    `previous_trip_count` for the same date and names.
    """
    join_keys = ["event_date", *PICKUP_NAMES]
    gold = gold_zone_table(spark, gold_path)
    before = materialize(
        gold.read().select(*join_keys, F.col("trip_count").alias("previous_trip_count"))
    )
    upsert_zones(read_zone_csv(spark, revision_path), dimension_path)
    build_gold_by_zone(spark, silver_path, dimension_path, gold_path, restate=True)
    after = gold.read().select(*join_keys, "trip_count", "total_amount")
    return after.join(before, join_keys, "left").fillna(0, ["previous_trip_count"])
