"""Exact quantiles and cumulative counts that never sort a group's rows in one task.

The quantile at share p of n values is the value at ascending rank ceil(p * n). Shares are
fractions, so that ranks are found in integer arithmetic.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcast_if_small, join_null_safe
from fareflow.workspace import materialize

MEDIAN = Fraction(1, 2)

# The values in a band differ by at most 0.4%, and all doubles together fill under 400,000 bands.
_BANDS_PER_LOG_UNIT = 256


def discrete_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    shares: Mapping[str, Fraction],
    sums: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per group: `row_count`, one column per share, and the sum of each expression in `sums`.

    For a measure on a grid, such as minutes or cents. One scan counts the rows per value, and only
    a group's distinct values are sorted; their number stops growing however many trips there are.
    Rows with a null value are ignored. A row counts once, or as often as its `weight` column says.
    """
    sums = sums or {}
    row_count = F.sum(weight) if weight else F.count("*")
    counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(
            row_count.alias("_rows"),
            *(F.sum(term).alias(name) for name, term in sums.items()),
        )
    )
    so_far, whole = _build_window_specs(keys, value)
    ranked = counts.withColumns(
        {"_rank": F.sum("_rows").over(so_far), "_n": F.sum("_rows").over(whole)}
    )
    return ranked.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        *(
            _value_at_rank(_quantile_rank(share, "_n"), value).alias(name)
            for name, share in shares.items()
        ),
        *(F.sum(name).alias(name) for name in sums),
    )


def continuous_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    shares: Mapping[str, Fraction],
    extremes: Sequence[str] = (),
) -> DataFrame:
    """Per group: `row_count` and one column per share, for a measure whose values may all differ.

    Each further column in `extremes` adds the group's `min_<name>` and `max_<name>`, at no extra scan.

    A first scan counts the rows in narrow bands of values, which tells the band that holds each
    wanted rank. A second scan shuffles and sorts the distinct values of those few bands alone.
    Rows with a null value are ignored.
    """
    band_keys = [*keys, "_band"]
    ends = {
        f"{end.__name__}_{name}": (end, name)
        for name in extremes
        for end in (F.min, F.max)
    }
    banded = rows.filter(F.col(value).isNotNull()).select(
        *keys, value, *extremes, _band(value)
    )
    so_far, whole = _build_window_specs(keys, "_band")
    bands = banded.groupBy(*band_keys).agg(
        F.count("*").alias("count"),
        *(end(source).alias(name) for name, (end, source) in ends.items()),
    )
    bands = bands.withColumns(
        {
            "_before": F.sum("count").over(so_far) - F.col("count"),
            "_n": F.sum("count").over(whole),
        }
        | {name: end(name).over(whole) for name, (end, _) in ends.items()}
    )
    ranks = F.array(*(_quantile_rank(share, "_n") for share in shares.values()))
    holds_a_rank = F.exists(
        ranks, lambda rank: (rank - F.col("_before")).between(1, F.col("count"))
    )
    wanted = broadcast_if_small(materialize(bands.filter(holds_a_rank).drop("count")))

    counts = (
        join_null_safe(banded, wanted, band_keys)
        .groupBy(*band_keys, "_before", "_n", *ends, value)
        .count()
    )
    in_band, _ = _build_window_specs(band_keys, value)
    ranked = counts.withColumn("_rank", F.col("_before") + F.sum("count").over(in_band))
    return ranked.groupBy(*keys).agg(
        F.max("_n").alias("row_count"),
        *(
            _value_at_rank(_quantile_rank(share, "_n"), value).alias(name)
            for name, share in shares.items()
        ),
        *(F.max(name).alias(name) for name in ends),
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]
) -> DataFrame:
    """Add `<weight>_so_far`, through each value of a group, and the group's `<weight>_total`.

    `counts` has one row per group and value, and is read twice. Every band of values is summed on
    its own and then raised by the total of the bands below it, which spreads a group over many tasks.
    """
    band_keys = [*keys, "_band"]
    banded = counts.select("*", _band(value))
    so_far, whole = _build_window_specs(keys, "_band")
    bands = banded.groupBy(*band_keys).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = bands.select(
        *band_keys,
        *(
            (F.sum(weight).over(so_far) - F.col(weight)).alias(f"{weight}_so_far")
            for weight in weights
        ),
        *(F.sum(weight).over(whole).alias(f"{weight}_total") for weight in weights),
    )
    in_band, _ = _build_window_specs(band_keys, value)
    running = {
        f"{w}_so_far": F.col(f"{w}_so_far") + F.sum(w).over(in_band) for w in weights
    }
    return join_null_safe(banded, offsets, band_keys).withColumns(running).drop("_band")


def _band(value: str) -> Column:
    """A whole number that never falls as the value rises. NaN, the greatest double, gets the top band."""
    magnitude = f"signum({value}) * log1p(abs({value}))"
    return F.expr(
        f"floor(greatest(least({magnitude}, 710), -710) * {_BANDS_PER_LOG_UNIT})"
    ).alias("_band")


def _build_window_specs(
    keys: Sequence[str], order: str
) -> tuple[WindowSpec, WindowSpec]:
    """The rows of a group up to the current one, and all of them, under the same sort."""
    group = Window.partitionBy(*keys).orderBy(order)
    return (
        group.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )


def _quantile_rank(share: Fraction, size: str) -> Column:
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, got {share}")
    return F.expr(
        f"greatest(1, ({size} * {share.numerator} + {share.denominator - 1}) DIV {share.denominator})"
    )


def _value_at_rank(rank: Column, value: str) -> Column:
    return F.min(F.when(F.col("_rank") >= rank, F.col(value)))
