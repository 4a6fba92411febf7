"""Revenue reports by zone, payment type and airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.money import to_cents, to_dollars, sum_money
from fareflow.operators.joins import broadcast_if_small
from fareflow.operators.zones import with_zone_names
from fareflow.schema import CARD, CASH, FLAT_AIRPORT_RATE

AIRPORT_SERVICE_ZONE = "Air Terminal"


def monthly_rollup(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and revenue by zone, borough, month and overall, with each row's share of its parent's trips."""
    location_totals = silver.groupBy("ingest_month", "pulocationid").agg(
        F.count("*").alias("trips"),
        F.sum(to_cents("total_amount")).alias("cents"),
        F.sum(F.rint(F.col("trip_distance") * 100)).alias("hundredths"),
    )
    # grouping_id() sets one bit for each rolled-up key.
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'all' END"
    )
    rollup = (
        with_zone_names(location_totals, zones)
        .rollup("ingest_month", "pu_borough", "pu_zone")
        .agg(
            grain.alias("grain"),
            F.sum("trips").alias("trip_count"),
            to_dollars(F.sum("cents")).alias("total_amount"),
            F.expr("sum(hundredths) / (100 * sum(trips))").alias("avg_trip_distance"),
        )
    )
    # A parent's trip count is the sum of its children's, so no join to the parent row is needed.
    parent_window = Window.partitionBy(
        "grain",
        F.expr("if(grain IN ('zone', 'borough'), ingest_month, NULL)"),
        F.expr("if(grain = 'zone', pu_borough, NULL)"),
    )
    share = F.when(
        F.col("grain") != "all",
        F.col("trip_count") / F.sum("trip_count").over(parent_window),
    )
    return rollup.select(
        "grain", *rollup.drop("grain").columns, share.alias("share_of_parent")
    )


def top_zones(silver: DataFrame, zones: DataFrame, places: int = 3) -> DataFrame:
    """Return the top pickup zones by revenue per borough and day, with their share of the borough's trips."""
    location_totals = silver.groupBy("event_date", "pulocationid").agg(
        F.count("*").alias("trips"), F.sum(to_cents("total_amount")).alias("cents")
    )
    zone_totals = (
        with_zone_names(location_totals, zones)
        .groupBy("event_date", "pu_borough", "pu_zone")
        .agg(
            F.sum("trips").alias("trip_count"),
            to_dollars(F.zeroifnull(F.sum("cents"))).alias("total_amount"),
        )
    )
    borough_window = Window.partitionBy("event_date", "pu_borough")
    ranked = zone_totals.select(
        "event_date",
        "pu_borough",
        F.row_number()
        .over(borough_window.orderBy(F.desc("total_amount"), "pu_zone"))
        .alias("place"),
        "pu_zone",
        "trip_count",
        "total_amount",
        (F.col("trip_count") / F.sum("trip_count").over(borough_window)).alias(
            "trip_share"
        ),
    )
    return ranked.filter(F.col("place") <= places)


def payment_mix(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute payment type counts and card tip metrics by month and borough. Cash tips are not recorded."""
    is_tip_eligible = F.expr(
        f"payment_type = {CARD} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    )
    tips, fares = (
        F.sum(F.when(is_tip_eligible, to_cents(column)))
        for column in ("tip_amount", "fare_amount")
    )
    return (
        with_zone_names(silver, zones)
        .groupBy("ingest_month", "pu_borough")
        .agg(
            F.expr(f"count_if(payment_type = {CARD})").alias("card_trips"),
            F.expr(f"count_if(payment_type = {CASH})").alias("cash_trips"),
            F.expr(f"count_if((payment_type IN ({CARD}, {CASH})) IS NOT TRUE)").alias(
                "other_trips"
            ),
            F.try_divide(
                F.count_if(is_tip_eligible & (F.col("tip_amount") > 0)),
                F.count_if(is_tip_eligible),
            ).alias("tipped_share"),
            F.try_divide(tips, fares).alias("tip_rate"),
        )
    )


def airport_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily trips, revenue and fees to and from each airport. Airport-to-airport trips count for both."""
    airports = zones.filter(F.col("service_zone") == AIRPORT_SERVICE_ZONE).select(
        "locationid"
    )
    endpoints = silver.selectExpr(
        "*",
        "stack(2, 'from', pulocationid, 'to', dolocationid) AS (direction, locationid)",
    )
    return (
        endpoints.join(broadcast_if_small(airports), "locationid", "left_semi")
        .groupBy("event_date", "locationid", "direction")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("ratecodeid") == FLAT_AIRPORT_RATE).alias(
                "flat_fare_trips"
            ),
            sum_money("total_amount").alias("total_amount"),
            sum_money("airport_fee").alias("total_airport_fee"),
            F.avg("trip_duration_minutes").alias("avg_minutes"),
        )
    )
