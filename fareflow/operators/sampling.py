"""Deterministic stratified sampling with equal probability for every row in a stratum, including duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcast_if_small, join_null_safe
from fareflow.workspace import materialize

# With this many bins per sampled row, about 2% of a stratum's distinct rows are shuffled.
_BINS_PER_DRAW = 50


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows from each stratum without replacement, or all rows if there are fewer.

    Adds `sample_no`, `stratum_rows` and `sample_weight`, the number of rows each sampled row
    represents. The sample depends only on row values and the seed, not on file layout or
    partitioning, so task retries produce the same result.

    Rows are assigned to bins by hash. The first scan counts rows per bin, which is enough to randomly
    allocate the sample across bins. The second scan samples rows from the few selected bins.
    """
    columns, bin_keys = df.columns, [*strata, "_bin"]
    hashed = df.withColumn("_hash", _hash_columns(columns, seed))
    binned = hashed.withColumn("_bin", F.pmod("_hash", F.lit(size * _BINS_PER_DRAW)))

    stratum_rows = F.sum("count").over(Window.partitionBy(*strata))
    bin_counts = binned.groupBy(*bin_keys).count()
    bin_counts = bin_counts.withColumns(
        {"stratum_rows": stratum_rows, "_hash": _hash_columns(bin_keys, seed)}
    )
    ranks = F.sort_array(F.collect_list("_turn")).alias("_turns")
    selected_bins = materialize(
        _sample_per_group(bin_counts, strata, size)
        .groupBy(*bin_keys, "stratum_rows")
        .agg(ranks)
    )

    candidates = join_null_safe(binned, broadcast_if_small(selected_bins), bin_keys)
    sampled = _sample_per_group(
        candidates.groupBy(candidates.columns).count(), bin_keys, size
    ).filter("_turn <= size(_turns)")
    return sampled.selectExpr(
        *columns,
        "element_at(_turns, _turn) AS sample_no",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {size}) AS sample_weight",
    )


def _hash_columns(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def _sample_per_group(counts: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Sample up to `size` rows per group, ranked by `_turn`; a row can be selected up to `count` times.

    Each copy of a row gets an exponential arrival time seeded by its `_hash`, and the earliest are
    selected. Only a row's first `size` arrival times are needed, so they are generated directly: with
    k copies remaining, the interval to the next arrival is an exponential variate divided by k.
    """
    uniform = "(shiftrightunsigned(xxhash64(_hash, i), 12) + 0.5D) / power(2, 52)"
    arrival_time = F.expr(
        f"aggregate(sequence(0L, _copy), 0D, (time, i) -> time - ln({uniform}) / (count - i))"
    )
    arrival_window = Window.partitionBy(*keys).orderBy("_waited", "_hash")
    return (
        counts.withColumn(
            "_copy", F.explode(F.expr(f"sequence(0L, least(count, {size}) - 1)"))
        )
        .withColumn("_waited", arrival_time)
        .select(*counts.columns, F.row_number().over(arrival_window).alias("_turn"))
        .filter(F.col("_turn") <= size)
    )
