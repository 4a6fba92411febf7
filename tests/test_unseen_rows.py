import pytest

from fareflow.operators import versions
from fareflow.operators.versions import anti_join_rows
from fareflow.schema import DOUBLE, struct
from tests.compare import collect_spark_metrics
from tests.rows import arrow_table, values

NAN = float("nan")


def make_pairs_df(spark, pairs: list[tuple]):
    return spark.createDataFrame(
        arrow_table(({"a": a, "b": b} for a, b in pairs), struct(a=DOUBLE, b=DOUBLE))
    )


@pytest.mark.parametrize(
    "max_hashes", [100, 8, 0], ids=["few rows", "few repeats", "many repeats"]
)
def test_anti_join_compares_values_when_hashes_collide(spark, monkeypatch, max_hashes):
    monkeypatch.setattr(versions, "MAX_BROADCAST_HASHES", max_hashes)
    # Spark's hash skips nulls, so (x, NULL) and (NULL, x) collide even though the rows differ.
    colliding_rows = [(1.0, None), (None, 1.0), (2.0, None), (None, 2.0)]
    df = make_pairs_df(
        spark,
        [
            *colliding_rows,
            (3.0, 3.0),
            (0.0, 4.0),
            (-0.0, 4.0),
            (-0.0, NAN),
            *[(NAN, 5.0)] * 3,
        ],
    )
    existing_df = make_pairs_df(
        spark, [(1.0, None), (1.0, None), (0.0, NAN), (9.0, 9.0), (9.0, 9.0)]
    )
    expected = [
        (None, 1.0),
        (None, 2.0),
        (0.0, 4.0),
        (2.0, None),
        (3.0, 3.0),
        (NAN, 5.0),
    ]
    assert repr(
        values(anti_join_rows(df, existing_df, distinct=True), "a", "b")
    ) == repr(expected)


def test_large_anti_join_shuffles_full_rows_only_for_duplicates(spark, monkeypatch):
    monkeypatch.setattr(versions, "MAX_BROADCAST_HASHES", 1000)
    exprs = [f"xxhash64(id, {i}) AS noise_{i}" for i in range(20)]
    df = spark.range(10_000).selectExpr(*exprs)
    existing_df = spark.range(9_900, 20_000).selectExpr(*exprs)
    counts = []
    metrics = collect_spark_metrics(
        spark,
        lambda: counts.append(
            anti_join_rows(df, existing_df, distinct=True).toArrow().num_rows
        ),
    )
    assert counts == [9_900]
    assert (
        metrics.shuffled_bytes
        < collect_spark_metrics(spark, df.distinct().toArrow).shuffled_bytes / 3
    )


def test_distinct_anti_join_rejects_column_subset(spark):
    df = make_pairs_df(spark, [(1.0, 2.0)])
    with pytest.raises(ValueError, match="all their columns"):
        anti_join_rows(df, df, ["a"], distinct=True)
