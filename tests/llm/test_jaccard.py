"""Test the distributed Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.llm import queries
from fareflow.llm.components import find_connected_components
from fareflow.llm.jaccard import join
from fareflow.llm.jaccard.bounds import Similarity
from fareflow.llm.jaccard.bundles import Bundle, build_prefix_index_entries
from fareflow.llm.jaccard.index import candidate_pairs
from fareflow.llm.jaccard.join import (
    JoinConfig,
    drop_near_duplicates,
    count_similarity_links,
    find_similarity_components,
)
from fareflow.llm.jaccard.shingles import SEGMENT_COUNTERS, ShingleOrder
from fareflow.sqltext import load_sql
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    Doc,
    to_multiset,
    make_docs_df,
    apply_random_edits,
    make_edge_case_docs,
    generate_text,
)

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=6
)


def shingle_sets(docs: list[Doc], width: int) -> dict[int, set]:
    sets = {}
    for doc_id, text in sorted(
        (doc_id, (text or "").encode()) for doc_id, text in docs if doc_id is not None
    ):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.lower())
        shingles = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        } - {()}
        sets[doc_id] = max(sets.get(doc_id, set()), shingles, key=len)
    return sets


def find_similar_pairs(
    sets: dict[int, set], threshold_pct: int
) -> list[tuple[int, int]]:
    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    return [
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if is_similar(sets[left], sets[right])
    ]


def label_connected_components(nodes, edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_components(docs: list[Doc], similarity: Similarity) -> Counter:
    sets = shingle_sets(docs, similarity.shingle_words)
    component_ids = label_connected_components(
        sets, find_similar_pairs(sets, similarity.percent)
    )
    return Counter(
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    )


def assign_random_ids(rng: random.Random, texts: list[str]) -> list[Doc]:
    return list(zip(rng.sample(range(100, 10**6), len(texts)), texts, strict=True))


def make_near_duplicate_corpus() -> list[Doc]:
    """Build a corpus with near-threshold pairs, a long chain, a large cluster and texts sharing only a passage."""
    rng = random.Random(6)
    texts = []
    for num_words in (1, 3, 4, 5, 8, 20, 50, 100, 300, 900):
        text = generate_text(rng, num_words)
        texts += [
            text,
            *(
                apply_random_edits(rng, text, rng.randint(0, 1 + num_words // 15))
                for _ in range(7)
            ),
        ]
        texts += [
            text[: len(text) * twentieths // 20] for twentieths in (10, 16, 17, 18)
        ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    cluster_text = generate_text(rng, 90)
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 4)) for _ in range(450)
    ]
    texts += [
        f"{cluster_text} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    docs = assign_random_ids(rng, texts)
    return (
        docs
        + make_edge_case_docs()
        + [(docs[70][0], "the same id with a shorter text"), (docs[0][0], cluster_text)]
    )


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.near_duplicate_components(spark, medium_data)
    assert_matches_sql(
        result, medium_data, load_sql(queries, "near_duplicate_components")
    )


@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        (Similarity(4, 85), JoinConfig()),
        (Similarity(5, 80), JoinConfig(bundle_docs=7)),
        (Similarity(2, 50), JoinConfig(bundle_docs=16)),
        (Similarity(1, 100), JoinConfig(bundle_docs=1)),
    ],
)
def test_components_match_brute_force_across_join_configs(spark, similarity, tuning):
    docs = make_near_duplicate_corpus()
    assert to_multiset(
        find_similarity_components(make_docs_df(spark, docs), similarity, tuning)
    ) == expected_components(docs, similarity)


def test_separates_overlapping_partially_connected_clusters(spark):
    rng = random.Random(11)
    words = generate_text(rng, 110).split()
    originals = [" ".join(words[start : start + 70]) for start in (0, 5, 12, 30, 40)]
    docs = assign_random_ids(
        rng,
        [
            apply_random_edits(rng, text, rng.randint(1, 2))
            for text in originals
            for _ in range(300)
        ],
    )
    components = find_similarity_components(
        make_docs_df(spark, docs), tuning=JoinConfig(bundle_docs=4)
    )
    assert to_multiset(components) == expected_components(docs, Similarity())


def test_counts_each_similarity_link_once(spark):
    docs = make_near_duplicate_corpus()
    sets = shingle_sets(docs, 5)
    degrees = Counter(
        doc_id for pair in find_similar_pairs(sets, 80) for doc_id in pair
    )
    expected = Counter(
        (doc_id, len(shingles), degrees[doc_id]) for doc_id, shingles in sets.items()
    )
    assert (
        to_multiset(
            count_similarity_links(
                make_docs_df(spark, docs), tuning=JoinConfig(bundle_docs=16)
            )
        )
        == expected
    )


def test_near_duplicates_connected_only_via_original_skip_pairwise_comparison(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(7), []
    words = generate_text(rng, 104).split()

    def make_near_duplicate(index: int) -> str:
        edit_positions = rng.sample(range(5, 100, 6), 2)
        return " ".join(
            f"new{index}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        )

    def spy_candidate_pairs(*args):
        pairs = candidate_pairs(*args)
        candidate_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(join, "candidate_pairs", spy_candidate_pairs)
    docs = assign_random_ids(
        rng, [" ".join(words), *map(make_near_duplicate, range(3000))]
    )
    components = find_similarity_components(
        make_docs_df(spark, docs), tuning=JoinConfig(bundle_docs=16)
    )
    assert to_multiset(components, "component_id") == {(min(docs)[0],): 3001}
    assert candidate_counts[0] < 300


def test_keeps_min_id_per_component_and_preserves_columns(spark):
    def make_text(num_words: int) -> str:
        return " ".join(map(str, range(num_words)))

    # A Jaccard similarity of 16/20 shingles is exactly at the threshold; 12/16 is below it.
    docs = [
        (4, make_text(24)),
        (2, make_text(20)),
        (3, make_text(16)),
        (None, make_text(24)),
        (5, None),
        (6, None),
        (4, make_text(24)),
    ]
    expected = [
        (2, make_text(20)),
        (3, make_text(16)),
        (None, make_text(24)),
        (5, None),
        (6, None),
    ]
    assert to_multiset(drop_near_duplicates(make_docs_df(spark, docs))) == Counter(
        (*doc, *CONFLICTING_COLUMNS) for doc in expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, " ")]], ids=["none", "no words"])
def test_corpus_without_shingles_has_no_similar_pairs(spark, docs):
    assert to_multiset(
        find_similarity_components(make_docs_df(spark, docs))
    ) == expected_components(docs, Similarity())


def test_counters_scale_with_corpus_up_to_limit_and_order_frequent_shingles_last(spark):
    text_expr = "concat_ws(' ', id, if(id % 3 = 0, 'common', NULL), if(id % 1000 = 0, 'uncommon', NULL)) AS text"
    order = ShingleOrder.of_corpus(
        spark.range(100_000).selectExpr(text_expr), 1, max_counters=3 * SEGMENT_COUNTERS
    )
    assert len(order.levels) == 3 * SEGMENT_COUNTERS
    rare, uncommon, common = order.sets(pa.array(["77", "uncommon", "common"]))[1]
    assert rare < uncommon < order.crowded <= common


@settings(max_examples=200, deadline=None)
@given(SETS_STRATEGY, SETS_STRATEGY)
def test_pivot_based_overlaps_match_exact_intersection_sizes(lefts, rights):
    left, right = (
        Bundle.of_sets(
            np.arange(len(sets)),
            [np.array(sorted(tokens)) for tokens in sets],
            Similarity(),
        )
        for sets in (lefts, rights)
    )
    assert [set(tokens) for tokens in left.sets()] == [
        lefts[doc_id] for doc_id in left.doc_ids
    ]
    assert left.overlaps(right).tolist() == [
        [len(lefts[a] & rights[b]) for b in right.doc_ids] for a in left.doc_ids
    ]


@pytest.mark.parametrize("crowded", [10**6, 3])
def test_index_prunes_most_pairs_without_false_negatives_even_with_split_posting_lists(
    spark, crowded
):
    rng = random.Random(9)
    similarity = Similarity(percent=70)
    sets = {
        label: set(rng.sample(range(24), rng.randint(1, 19))) for label in range(300)
    }
    rows = [
        (label, *map(int, entry))
        for label, tokens in sets.items()
        for entry in zip(
            *build_prefix_index_entries(
                [np.array(sorted(tokens))], similarity
            ).values(),
            strict=True,
        )
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2000")
    entries = session.createDataFrame(
        rows, "label long, token long, size long, position long"
    )
    candidates = to_multiset(
        candidate_pairs(entries, similarity, crowded, part_entries=40)
    )
    similar_pairs = find_similar_pairs(sets, 70)
    assert similar_pairs
    assert candidates >= Counter(similar_pairs)
    assert candidates.total() < 0.3 * len(list(combinations(sets, 2)))


def test_connected_components_label_chains_stars_and_loops_with_min_node(spark):
    rng = random.Random(10)
    edges = (
        [(node, node + 1) for node in range(100)]
        + [(999, node) for node in range(500, 700)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components = find_connected_components(
        spark.createDataFrame(edges * 2, "left long, right long")
    )
    assert to_multiset(components) == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
