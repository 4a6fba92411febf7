"""Test that fast-path expressions agree with their reference implementations."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fareflow.functions.csv_fields import matches_fast_path, is_malformed_field
from fareflow.functions.money import round_half_up
from fareflow.schema import DOUBLE, INT, TIMESTAMP_NTZ, struct

EXTREMES = (
    "NaN",
    "Infinity",
    "-Infinity",
    "-0.0",
    "-0.0004",
    "1e308",
    "4.9e-324",
    "4503599627370.4965",
    "1e9",
)

# Synthetic field values, many of them intentionally malformed.
NUMBERS = [
    "".join(parts)
    for parts in product(
        ("", "-", "+", " "), ("", "0", "9" * 9, "9" * 10), ("", ".", ".5", "e")
    )
]
TIMES = [
    *(
        f"{year}-{month:02}-{day:02} 00:00:00"
        for year in (2023, 2024)
        for month in range(14)
        for day in range(33)
    ),
    *(
        f"2024-03-10 {time}"
        for time in (
            "02:30:00",
            "23:59:59",
            "24:00:00",
            "10:60:00",
            "10:00:60",
            "1:00:00",
        )
    ),
]


def test_round_half_up_matches_spark_round_on_ties_and_extremes(spark):
    quotients = spark.range(1_000_000).selectExpr(
        "(id % 2000 - 500) / 100 / ((id DIV 2000 + 1) / 100) AS value"
    )
    large_ties = spark.range(20_000).selectExpr(
        "power(10, id % 16) + (id + 0.5D) / 1000"
    )
    extremes = spark.createDataFrame(pa.table({"value": [*map(float, EXTREMES), None]}))
    actual = round_half_up("value", 3).cast("string")
    expected = F.round("value", 3).cast("string")
    assert (
        quotients.union(large_ties)
        .union(extremes)
        .filter(~actual.eqNullSafe(expected))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    ("kind", "texts", "cleared"),
    [(INT, NUMBERS, 3), (DOUBLE, NUMBERS, 15), (TIMESTAMP_NTZ, TIMES, 2 * 365 + 2)],
)
def test_malformed_fields_never_match_fast_path(spark, kind, texts, cleared):
    fields = spark.createDataFrame(pa.table({"text": texts}))
    fast_path_fields = fields.filter(matches_fast_path("text", struct(field=kind)))
    assert (
        fast_path_fields.filter(is_malformed_field(F.col("text"), kind)).collect() == []
    )
    assert fast_path_fields.count() == cleared
