"""Cross-layer reconciliation to verify that no trips are lost or duplicated between Bronze and Gold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.clock import month_label
from fareflow.functions.money import sum_money
from fareflow.operators.metrics import daily_totals
from fareflow.sources import layers
from fareflow.sources.table import PartitionedTable


def compute_layer_totals(spark: SparkSession, lake: layers.Lake) -> DataFrame:
    """Compute each layer's totals per Bronze month. Silver and both Gold trip counts match after a complete run."""

    def aggregate_by_month(table: PartitionedTable, **measures: Column) -> DataFrame:
        month = F.trunc("event_date", "month").alias("month")
        totals = (
            table.read(missing_ok=True)
            .groupBy(month)
            .agg(*(expr.alias(name) for name, expr in measures.items()))
        )
        return totals.select(month_label("month").alias("ingest_month"), *measures)

    bronze = layers.bronze_table(spark, lake.bronze).read(missing_ok=True)
    silver_totals = aggregate_by_month(
        layers.silver_table(spark, lake.silver), silver_rows=F.count("*")
    )
    gold_daily_totals = aggregate_by_month(
        layers.gold_daily_table(spark, lake.gold_daily),
        gold_days=F.count("*"),
        daily_trip_count=F.sum("trip_count"),
        total_amount=sum_money("total_amount"),
    )
    gold_zone_totals = aggregate_by_month(
        layers.gold_zone_table(spark, lake.gold_by_zone),
        zone_trip_count=F.sum("trip_count"),
    )
    monthly_totals = bronze.groupBy("ingest_month").agg(
        F.count("*").alias("bronze_rows")
    )
    for layer_totals in (silver_totals, gold_daily_totals, gold_zone_totals):
        monthly_totals = monthly_totals.join(layer_totals, "ingest_month", "left")
    count_columns = [
        "bronze_rows",
        "silver_rows",
        "gold_days",
        "daily_trip_count",
        "zone_trip_count",
    ]
    return monthly_totals.fillna(0, count_columns).select(
        "ingest_month", *count_columns, "total_amount"
    )


def reconcile_gold(silver: DataFrame, gold_daily: DataFrame) -> DataFrame:
    """Compare Silver and Gold trips and revenue per date, classifying Gold as ok, stale, missing or orphan."""
    silver_totals = daily_totals(silver).toDF(
        "event_date", "silver_trips", "silver_amount"
    )
    gold_totals = gold_daily.selectExpr(
        "event_date", "trip_count AS gold_trips", "total_amount AS gold_amount"
    )
    return silver_totals.join(gold_totals, "event_date", "full").selectExpr(
        "event_date",
        "zeroifnull(silver_trips) AS silver_trips",
        "zeroifnull(gold_trips) AS gold_trips",
        "silver_amount",
        "gold_amount",
        """CASE WHEN gold_trips IS NULL THEN 'missing'
                WHEN silver_trips IS NULL THEN 'orphan'
                WHEN silver_trips = gold_trips AND silver_amount <=> gold_amount THEN 'ok'
                ELSE 'stale' END AS status""",
    )


def with_zone_totals(gold_daily: DataFrame, gold_by_zone: DataFrame) -> DataFrame:
    """Add each date's `zone_rows` and `zone_trip_count` to Gold daily. The latter must equal `trip_count`."""
    zone_totals = gold_by_zone.groupBy("event_date").agg(
        F.count("*").alias("zone_rows"), F.sum("trip_count").alias("zone_trip_count")
    )
    return gold_daily.join(zone_totals, "event_date", "left").fillna(
        0, ["zone_rows", "zone_trip_count"]
    )


def compute_partition_totals(spark: SparkSession, lake: layers.Lake) -> DataFrame:
    """Compute `trips` and `total_amount` for each partition of Bronze, Silver and Gold daily."""

    def aggregate_by_partition(
        layer: str, table: PartitionedTable, trip_count: Column
    ) -> DataFrame:
        keys = F.lit(layer).alias("layer"), F.col(table.partition_column).cast(
            "string"
        ).alias("partition_value")
        return (
            table.read()
            .groupBy(*keys)
            .agg(
                trip_count.alias("trips"),
                sum_money("total_amount").alias("total_amount"),
            )
        )

    return (
        aggregate_by_partition(
            "bronze", layers.bronze_table(spark, lake.bronze), F.count("*")
        )
        .union(
            aggregate_by_partition(
                "silver", layers.silver_table(spark, lake.silver), F.count("*")
            )
        )
        .union(
            aggregate_by_partition(
                "gold",
                layers.gold_daily_table(spark, lake.gold_daily),
                F.sum("trip_count"),
            )
        )
    )
