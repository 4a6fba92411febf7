from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareflow.llm import queries
from fareflow.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    drop_exact_duplicates,
    mark_exact_duplicates,
    split_duplicate_candidates,
)
from fareflow.sqltext import load_sql
from tests.compare import assert_matches_sql, physical_plan
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
)

EXACT_COPIES_SQL = load_sql(queries, "exact_copies")


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.exact_copies(spark, medium_data), medium_data, EXACT_COPIES_SQL
    )


@pytest.mark.parametrize("filter_words", [MAX_FILTER_WORDS, 1])
@pytest.mark.parametrize(
    "docs",
    [
        make_edge_case_docs() + [(n, f"text {n % 3 and n}") for n in range(100, 3100)],
        [],
    ],
)
def test_marks_edge_case_rows_and_hot_key_correctly_even_with_saturated_filter(
    spark, tmp_path, docs, filter_words
):
    docs_df = make_docs_df(spark, docs)
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    assert_matches_sql(
        mark_exact_duplicates(docs_df, filter_words), str(tmp_path), EXACT_COPIES_SQL
    )


def test_filter_has_no_false_negatives_and_most_unique_rows_skip_shuffle(spark):
    # Use enough rows for two slices. Each duplicated value appears once at each end, so different tasks see it.
    df = spark.range(600_000, numPartitions=5).selectExpr("id % 590000 AS value")
    unique_df, candidates_df = split_duplicate_candidates(df, F.xxhash64("value"))
    assert "Exchange hashpartitioning" not in physical_plan(unique_df)
    duplicates, false_positives = candidates_df.selectExpr(
        "count_if(value < 10000)", "count_if(value >= 10000)"
    ).first()
    assert duplicates == 20_000
    assert false_positives < 0.002 * 580_000
    assert unique_df.count() == 580_000 - false_positives


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = [
        (5, "a  b"),
        (3, "a\nb"),
        (None, "a b"),
        (4, " a b"),
        (6, "A b"),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    docs += [(10, "twice")] * 2 + [(None, "no id")] * 2
    deduped_df = drop_exact_duplicates(
        make_docs_df(spark, docs).withColumn("twice", F.create_map("row", "hash"))
    )
    expected = [
        (3, "a\nb"),
        (4, " a b"),
        (6, "A b"),
        (7, None),
        (9, " "),
        (10, "twice"),
        (None, "no id"),
    ]
    assert to_multiset(deduped_df.drop("twice")) == Counter(
        (*doc, *CONFLICTING_COLUMNS) for doc in expected
    )
    assert deduped_df.first().twice == {"row": "hash"}
