import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fareflow.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    from_hex,
    merge_sketches_by_key,
    to_hex,
)
from tests.compare import physical_plan
from tests.llm.texts import (
    to_multiset,
    make_docs_df,
    apply_random_edits,
    make_edge_case_docs,
    generate_text,
)

SKETCHES = BottomK()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def estimate_similarities(
    spark, pairs: list[tuple[str | None, str | None]]
) -> list[tuple]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left, right = F.col("one"), F.col("other")
    metrics = (
        SKETCHES.resemblance(left, right),
        SKETCHES.containment(left, right),
        SKETCHES.distinct_shingles(left),
    )
    sketches_df = pairs_df.select(
        SKETCHES.sketch(left).alias("one"), SKETCHES.sketch(right).alias("other")
    )
    return [tuple(row) for row in sketches_df.select(*metrics).collect()]


def compute_exact_similarity(
    left_text: str, right_text: str
) -> tuple[float, float, int]:
    left = shingles(left_text)
    right = shingles(right_text)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, num_words) for num_words in (1, 4, 5, 6, 30, 120)]
    pairs = [
        (text, apply_random_edits(rng, text, edits))
        for text in texts
        for edits in (0, 1)
    ] + [("a b " * 900, "b a b a b")]
    assert estimate_similarities(spark, pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]


def test_estimates_for_long_texts_are_unbiased_and_within_error_bounds(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 2000) for _ in range(40)]
    pairs = [
        (text, text[: len(text) * i // 40] + generate_text(rng, 1500))
        for i, text in enumerate(texts)
    ]
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in zip(
            estimate_similarities(spark, pairs),
            (compute_exact_similarity(*pair) for pair in pairs),
            strict=True,
        )
    ]
    for metric_errors in zip(*errors, strict=True):
        assert abs(sum(metric_errors)) / len(pairs) < 0.03
        assert sum(error**2 for error in metric_errors) / len(pairs) < 1.5 / SKETCHES.k


def test_estimates_handle_empty_sets_and_inconclusive_sketches(spark):
    long_text = generate_text(random.Random(3), 40_000)
    pairs = [(None, " "), ("", "word"), ("word", None), ("word", long_text)]
    assert estimate_similarities(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(random.Random(4), 3000).split()
    chunks = [
        ("book", " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    chunks_df = spark.createDataFrame(
        chunks * 2 + [(None, "one line"), ("blank", "")], "hash string, text string"
    )
    sketches_df = chunks_df.withColumn(
        "sketch", F.when(F.col("text") != "", SKETCHES.sketch("text"))
    )
    full_df = spark.createDataFrame(
        [("book", " ".join(words)), (None, "one line"), ("blank", "")], chunks_df.schema
    )
    expected = dict(full_df.select("hash", SKETCHES.sketch("text")).collect())
    assert dict(merge_sketches_by_key(sketches_df, ["hash"]).collect()) == expected
    assert "WindowGroupLimit" in physical_plan(
        merge_sketches_by_key(sketches_df, ["hash"])
    )

    half_sketches = (
        SKETCHES.sketch(F.lit(" ".join(half))) for half in (words[:1504], words[1500:])
    )
    assert (
        spark.range(1).select(SKETCHES.merge(*half_sketches, F.lit(None))).first()[0]
        == expected["book"]
    )


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "none"])
def test_edge_case_sketches_are_computed_in_jvm_and_round_trip_through_hex(spark, docs):
    result = fingerprint_documents(make_docs_df(spark, docs))
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
    actual = result.select(
        "doc_id", F.size("sketch"), from_hex(to_hex(F.col("sketch"))) == F.col("sketch")
    )
    assert to_multiset(actual) == Counter(
        (doc_id, min(len(shingles(text)), SKETCHES.k), True) for doc_id, text in docs
    )
    assert result.select("sketch").distinct().count() == len(
        {frozenset(shingles(text)) for _, text in docs}
    )
