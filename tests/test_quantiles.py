import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest

from fareflow.operators import joins
from fareflow.operators.quantiles import (
    continuous_quantiles,
    with_cumulative_counts,
    discrete_quantiles,
)

QUANTILES = {
    f"p{percent}": Fraction(percent, 100) for percent in (0, 1, 7, 25, 50, 95, 99, 100)
}


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = random.Random(3)
    return {
        None: [rng.gauss(0, 100) for _ in range(100)],
        "single": [4.0],
        "all equal": [2.5] * 500,
        "one band": [1 + rng.random() * 1e-9 for _ in range(300)],
        "hot value": [7.0] * 400 + [rng.lognormvariate(2, 1) for _ in range(800)],
        "extremes": [-math.inf, -1e300, -1e-300, 0.0, 5e-324, 1e300, math.inf],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        {"group": group, "value": value}
        for group, values in groups.items()
        for value in [*values, None]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records)).repartition(5)


def compute_exact_quantiles(values: list[float]) -> tuple:
    sorted_values = sorted(values)
    return len(values), *(
        sorted_values[max(math.ceil(q * len(values)), 1) - 1]
        for q in QUANTILES.values()
    )


@pytest.mark.parametrize("quantiles", [discrete_quantiles, continuous_quantiles])
def test_quantiles_match_full_sort(rows, groups, quantiles):
    result = {
        row[0]: row[1:]
        for row in quantiles(rows, ["group"], "value", QUANTILES).collect()
    }
    assert result == {
        group: compute_exact_quantiles(values) for group, values in groups.items()
    }


def test_quantiles_are_exact_when_buckets_cannot_be_broadcast(
    rows, groups, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    result = {
        row[0]: row[1:]
        for row in continuous_quantiles(rows, ["group"], "value", QUANTILES).collect()
    }
    assert result == {
        group: compute_exact_quantiles(values) for group, values in groups.items()
    }


def test_min_and_max_cover_entire_group_not_just_median_bucket(rows, groups):
    median = {"p50": QUANTILES["p50"]}
    result_df = continuous_quantiles(
        rows.selectExpr("*", "-value AS other"), ["group"], "value", median, ["other"]
    )
    expected = {group: (-max(values), -min(values)) for group, values in groups.items()}
    assert {
        row.group: (row.min_other, row.max_other) for row in result_df.collect()
    } == expected


def test_weights_are_equivalent_to_repeated_rows(rows, groups):
    result_df = discrete_quantiles(
        rows.groupBy("group", "value").count(),
        ["group"],
        "value",
        QUANTILES,
        weight="count",
    )
    expected = {
        group: compute_exact_quantiles(values) for group, values in groups.items()
    }
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_rejects_out_of_range_quantile(rows):
    with pytest.raises(ValueError, match="between 0 and 1"):
        discrete_quantiles(rows, ["group"], "value", {"p95": Fraction(95)})


def test_cumulative_counts_accumulate_across_buckets(rows, groups):
    counts_df = rows.filter("value IS NOT NULL").groupBy("group", "value").count()
    rows_by_group = defaultdict(list)
    for row in (
        with_cumulative_counts(counts_df, ["group"], "value", ["count"])
        .orderBy("value")
        .collect()
    ):
        assert row.count_total == len(groups[row.group])
        rows_by_group[row.group].append(row)
    assert rows_by_group.keys() == groups.keys()
    for group_rows in rows_by_group.values():
        assert [row.count_so_far for row in group_rows] == list(
            accumulate(row["count"] for row in group_rows)
        )
