"""Source data audits covering rejected rows and anomalies that pass validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.clock import month_label, month_start
from fareflow.functions.money import to_cents, to_dollars, sum_money
from fareflow.functions.rules import VALIDATION_RULES, is_clean
from fareflow.schema import PICKUP, TRIP_KEY

# Charges that should sum to a trip's total amount.
ITEMISED_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def rule_impact(bronze: DataFrame) -> DataFrame:
    """Count the rows that fail each validation rule per month, and those that fail only that rule.

    The quarantine records only a row's first failure. `sole_cause_rows` and `sole_cause_amount` give
    the trips and revenue that Silver would gain if the rule were removed.
    """
    failure_flags = [
        F.expr(f"({rule}) IS NOT TRUE").alias(name)
        for name, rule in VALIDATION_RULES.items()
    ]
    failure_patterns = (
        bronze.groupBy("ingest_month", *failure_flags)
        .agg(F.count("*").alias("rows"), F.sum(to_cents("total_amount")).alias("cents"))
        .withColumn(
            "alone", sum(F.col(name).cast("int") for name in VALIDATION_RULES) == 1
        )
    )
    rule_results = failure_patterns.unpivot(
        ["ingest_month", "rows", "cents", "alone"],
        list(VALIDATION_RULES),
        "rule_name",
        "fails",
    )
    return rule_results.groupBy("ingest_month", "rule_name").agg(
        F.sum("rows").alias("checked_rows"),
        F.expr("sum(if(fails, rows, 0))").alias("failing_rows"),
        F.expr("sum(if(fails AND alone, rows, 0))").alias("sole_cause_rows"),
        to_dollars(F.expr("sum(cents) FILTER (WHERE fails AND alone)")).alias(
            "sole_cause_amount"
        ),
    )


def file_yield(bronze: DataFrame) -> DataFrame:
    """Count total and valid rows per source file, to trace bad data back to its source.

    `first_pickup` and `last_pickup` cover valid trips only, giving the file's date range in Silver.
    """
    validated = bronze.withColumn("clean_pickup", F.when(is_clean(), F.col(PICKUP)))
    return validated.groupBy(
        "ingest_month", F.col("_source_file").alias("source_file")
    ).agg(
        F.count("*").alias("row_count"),
        F.count("clean_pickup").alias("clean_rows"),
        (F.count("clean_pickup") / F.count("*")).alias("clean_share"),
        F.min("clean_pickup").alias("first_pickup"),
        F.max("clean_pickup").alias("last_pickup"),
    )


def rows_by_file_ending(bronze: DataFrame) -> DataFrame:
    """Summarize each month by file extension, such as `.csv` or `.csv.gz`, to check that none is missing."""
    file_stats = bronze.groupBy("ingest_month", "_source_file").agg(
        F.count("*").alias("row_count"),
        sum_money("total_amount").alias("total_amount"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    extension = F.regexp_extract(
        "_source_file", r"\.[^./]+(\.(gz|bz2|zst|lz4|snappy|deflate))?\z", 0
    )
    return file_stats.groupBy("ingest_month", extension.alias("file_ending")).agg(
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        sum_money("total_amount").alias("total_amount"),
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
    )


def repeat_inflation(silver: DataFrame) -> DataFrame:
    """Measure how much duplicate records overstate Gold's trip count and revenue for each date.

    Among a trip's duplicates, the record with the highest total is treated as correct.
    """
    trips = silver.groupBy("event_date", *TRIP_KEY).agg(
        F.count("*").alias("records"),
        F.sum(to_cents("total_amount")).alias("published"),
        F.max(to_cents("total_amount")).alias("charged"),
    )
    return trips.groupBy("event_date").agg(
        F.sum("records").alias("trip_count"),
        F.expr("sum(records - 1)").alias("surplus_trips"),
        to_dollars(F.sum("published")).alias("total_amount"),
        to_dollars(F.expr("sum(published - charged)")).alias("surplus_amount"),
    )


def misdated_trips(bronze: DataFrame) -> DataFrame:
    """Summarize rows whose pickup falls outside their ingest month, by ingest and pickup month."""
    pickup_month = F.trunc(F.col(PICKUP).cast("date"), "month").alias("claimed")
    monthly_stats = bronze.groupBy("ingest_month", pickup_month).agg(
        F.count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    ingested_count = F.sum("row_count").over(Window.partitionBy("ingest_month"))
    report = monthly_stats.select(
        "ingest_month",
        month_label("claimed").alias("pickup_month"),
        F.months_between("claimed", month_start("ingest_month"))
        .cast("int")
        .alias("month_offset"),
        "row_count",
        "first_pickup",
        "last_pickup",
        (F.col("row_count") / ingested_count).alias("share_of_delivery"),
    )
    return report.filter("pickup_month != ingest_month")


def total_amount_gaps(bronze: DataFrame) -> DataFrame:
    """Report how often and by how much totals differ from their itemised charges, per month and vendor."""
    group_keys = ["ingest_month", "vendorid"]
    diff_cents = to_cents("total_amount") - sum(
        F.zeroifnull(to_cents(charge)) for charge in ITEMISED_CHARGES
    )
    diff_counts = (
        bronze.filter("total_amount IS NOT NULL")
        .groupBy(*group_keys, diff_cents.alias("gap"))
        .count()
    )
    return diff_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(if(gap != 0, count, 0))").alias("mismatched_rows"),
        to_dollars(F.expr("sum(gap * count)")).alias("net_gap"),
        to_dollars(F.expr("max_by(gap, (count, -gap)) FILTER (WHERE gap != 0)")).alias(
            "commonest_gap"
        ),
    )


def find_unmatched_zone_ids(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return pickup and dropoff zone IDs that are missing from the lookup, including nulls."""
    group_keys = ["trip_end", "locationid"]
    trip_locations = bronze.selectExpr(
        "ingest_month",
        "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)",
    )
    # Pre-aggregate so the join processes counts per ID and month instead of every trip.
    unmatched = (
        trip_locations.groupBy(*group_keys, "ingest_month")
        .count()
        .join(lookup, "locationid", "left_anti")
    )
    return unmatched.groupBy(*group_keys).agg(
        F.sum("count").alias("row_count"),
        F.min("ingest_month").alias("first_month"),
        F.max("ingest_month").alias("last_month"),
    )
