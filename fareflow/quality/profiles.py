"""Monthly data profiles for detecting drift in the source feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from fareflow.functions.clock import month_label, month_start
from fareflow.operators.quantiles import with_cumulative_counts
from fareflow.schema import STRING, TRIP_SCHEMA, TIMESTAMP_NTZ
from fareflow.workspace import materialize

DRIFT_MEASURES = ("fare_amount", "trip_distance", "trip_duration_minutes")


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and numeric range of each trip column per month.

    A single scan counts rows by month, column and value. The shuffle key includes the value, so no
    task has to hold all the distinct values of a column.
    """
    stack_args = ", ".join(
        _unpivot_value_sql(index, field) for index, field in enumerate(TRIP_SCHEMA)
    )
    values = bronze.selectExpr(
        "ingest_month",
        f"stack({len(TRIP_SCHEMA)}, {stack_args}) AS (place, number, time, text)",
    )
    counts = values.groupBy(values.columns).count()
    is_null = F.expr("number IS NULL AND time IS NULL AND text IS NULL")
    column_name = F.lit(TRIP_SCHEMA.names)[F.col("place")].alias("column_name")
    return counts.groupBy("ingest_month", column_name).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def _unpivot_value_sql(index: int, field: StructField) -> str:
    """Build SQL for one `stack` row: the column index, then its value in the numeric, timestamp or string field."""
    numeric_sql = (
        f"CAST({field.name} AS DOUBLE)"
        if isinstance(field.dataType, NumericType)
        else "NULL"
    )
    timestamp_sql = field.name if field.dataType == TIMESTAMP_NTZ else "NULL"
    string_sql = field.name if field.dataType == STRING else "NULL"
    return f"{index}, {numeric_sql}, {timestamp_sql}, {string_sql}"


def distribution_drift(silver: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months for each measure."""
    group_keys = ["ingest_month", "measure_name"]
    values = silver.unpivot(
        "ingest_month", list(DRIFT_MEASURES), "measure_name", "value"
    )
    counts = materialize(values.groupBy(*group_keys, "value").count())
    # Emit each count twice: for its own month and as the next month's baseline.
    stacked = counts.withColumn(
        "next_month", month_label(F.add_months(month_start("ingest_month"), 1))
    ).selectExpr(
        "measure_name",
        "value",
        "stack(2, ingest_month, count, 0L, next_month, 0L, count) AS (ingest_month, now, before)",
    )
    paired_counts = stacked.groupBy(*group_keys, "value").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    cumulative_counts = with_cumulative_counts(
        paired_counts, group_keys, "value", ["now", "before"]
    )
    cdf_diff = F.abs(
        F.try_divide("now_so_far", "now_total")
        - F.try_divide("before_so_far", "before_total")
    )
    drift_stats = cumulative_counts.groupBy(*group_keys).agg(
        F.max("now_total").alias("trip_count"),
        F.max("before_total").alias("previous_trip_count"),
        F.max(cdf_diff).alias("drift"),
    )
    return drift_stats.filter("drift IS NOT NULL")
