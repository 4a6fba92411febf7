import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fareflow.llm.queries import document_shards
from fareflow.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shard_tree,
    shard_for_key,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    read_docs,
)

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree: list[Shard], new_tree: list[Shard]) -> Counter:
    df = (
        spark.range(NUM_KEYS)
        .select(*(shard_for_key(F.col("id"), tree) for tree in (old_tree, new_tree)))
        .toDF("old", "new")
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in df.groupBy("old", "new").count().collect()
        }
    )


def assert_slots_are_contiguous(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assigns_every_document_a_slot_and_rebalances_only_to_new_shard(
    spark, medium_data
):
    rows = document_shards(spark, medium_data).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in sorted(read_docs(medium_data).items())
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_slots_are_contiguous(rows)


def test_distributes_rows_by_weight_regardless_of_tree_order(spark):
    tree = [Shard("a", "1", 0, 3), Shard("a", "1", 1), Shard("a", "2", 2, 2)]
    tree += [Shard("b", "1", 7, 4), Shard("c", "1", 4, 0)]
    fractions = {
        pair: count / NUM_KEYS
        for pair, count in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    assert fractions == pytest.approx(
        {(0, 0): 0.3, (1, 1): 0.1, (2, 2): 0.2, (7, 7): 0.4}, abs=0.008
    )


def test_adding_region_moves_proportional_share_of_keys(spark):
    transitions = count_shard_moves(
        spark, build_uniform_shard_tree(16), build_uniform_shard_tree(17)
    )
    moves = {
        (old, new): count for (old, new), count in transitions.items() if old != new
    }
    assert moves.keys() == {(old, 16) for old in range(16)}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(1 / 17, abs=0.004)


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    tree = build_uniform_shard_tree(24)
    reweighted = [replace(tree[0], weight=5), *tree[1:]]
    moves = [
        (tree[old].path(), tree[new].path())
        for old, new in count_shard_moves(spark, tree, reweighted)
        if old != new
    ]
    assert moves
    for old, new in moves:
        divergence_depth = next(
            depth for depth in (1, 2, 3) if old[:depth] != new[:depth]
        )
        assert new[:divergence_depth] == tree[0].path()[:divergence_depth]


def test_reweighting_within_rack_moves_rows_only_within_that_rack(spark):
    tree = build_uniform_shard_tree(16)
    reweighted = [replace(tree[0], weight=1.5), replace(tree[1], weight=0.5), *tree[2:]]
    assert {
        shard
        for pair in count_shard_moves(spark, tree, reweighted)
        if len(set(pair)) > 1
        for shard in pair
    } == {0, 1, 2, 3}


@pytest.mark.parametrize("docs", [make_edge_case_docs() * 20, []], ids=["odd", "none"])
def test_edge_case_docs_keep_columns_and_slots_regardless_of_partitioning(spark, docs):
    def shard_docs(num_partitions: int):
        df = make_docs_df(spark, docs, num_partitions).withColumns(
            {"slot": F.lit("old"), "stripe": F.lit("own")}
        )
        return assign_shards(
            df.withColumn("a.map", F.create_map("row", "hash")),
            build_uniform_shard_tree(3),
        )

    result_df = shard_docs(3)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "stripe",
        "a.map",
        "shard",
        "slot",
    ]
    assert to_multiset(result_df, "doc_id", "text", "row", "stripe") == Counter(
        (*doc, "row", "own") for doc in docs
    )
    assert len(to_multiset(result_df, "doc_id", "shard")) == len(
        {doc_id for doc_id, _ in docs}
    )
    assert to_multiset(result_df, "doc_id", "text", "shard", "slot") == to_multiset(
        shard_docs(7), "doc_id", "text", "shard", "slot"
    )
    assert_slots_are_contiguous(result_df.select("shard", "slot").collect())


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "1", 0, -1)], [Shard("a", "1", 0), Shard("b", "1", 0)]]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError, match="weights|unique"):
        shard_for_key(F.col("id"), tree)
