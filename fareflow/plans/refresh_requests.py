"""Resolve a table of Gold refresh requests to date ranges and compute the data each would cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.clock import date_literal, explode_date_range
from fareflow.functions.money import sum_money
from fareflow.operators.metrics import daily_totals
from fareflow.operators.span import get_date_span
from fareflow.slices import DATE_PATTERN, MONTH_PATTERN, DateSlice
from fareflow.workspace import materialize


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve each request to its `slice_mode`, `first_date` and `last_date`.

    Precedence follows `DateSlice.from_options`, and a range with only one bound is ignored. A request
    whose selected values are malformed gets the mode `invalid` and null dates without failing the others.
    """

    def is_set(name: str) -> Column:
        return F.col(name) != ""

    def parse_date(name: str, pattern: str = DATE_PATTERN) -> Column:
        return F.when(
            F.col(name).rlike(rf"\A{pattern}\z"), F.col(name).try_cast("date")
        )

    def build_slice(mode: str, first: Column, last: Column) -> Column:
        return F.struct(
            F.lit(mode).alias("slice_mode"),
            first.alias("first_date"),
            last.alias("last_date"),
        )

    day = parse_date("event_date")
    month = parse_date("ingest_month", MONTH_PATTERN)
    resolved = (
        F.when(is_set("event_date"), build_slice("date", day, day))
        .when(
            is_set("start_date") & is_set("end_date"),
            build_slice("range", parse_date("start_date"), parse_date("end_date")),
        )
        .when(is_set("ingest_month"), build_slice("month", month, F.last_day(month)))
        .otherwise(
            build_slice(
                "all", date_literal(DateSlice.first), date_literal(DateSlice.last)
            )
        )
    )
    null_date = F.lit(None).cast("date")
    is_valid = F.expr("chosen.first_date IS NOT NULL AND chosen.last_date IS NOT NULL")
    validated = F.when(is_valid, F.col("chosen")).otherwise(
        build_slice("invalid", null_date, null_date)
    )
    return (
        requests.withColumn("chosen", resolved)
        .withColumn("chosen", validated)
        .select("request_id", "chosen.*")
    )


def compute_request_coverage(requests: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the day count, trip count and revenue per request. Overlapping requests are each counted in full.

    Silver is scanned once to compute daily totals. Each request is then exploded into the dates that
    overlap the data's date range, which turns the range join into an equi-join on the date.
    """
    daily = materialize(daily_totals(silver))
    span = get_date_span(daily)
    slices = resolve_requests(requests)
    overlap_dates = explode_date_range(
        F.greatest("first_date", date_literal(span.first)),
        F.least("last_date", date_literal(span.last)),
    )
    request_dates = slices.filter("slice_mode != 'invalid'").select(
        "request_id", overlap_dates.alias("event_date")
    )
    totals = (
        request_dates.join(daily, "event_date")
        .groupBy("request_id")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("trip_count").alias("trip_count"),
            sum_money("total_amount").alias("total_amount"),
        )
    )
    coverage = slices.select("request_id", "slice_mode").join(
        totals, "request_id", "left"
    )
    return coverage.fillna(0, ["day_count", "trip_count"])
