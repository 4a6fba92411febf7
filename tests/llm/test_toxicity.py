"""Toxicity classifier tests. All insults and sentences about identity groups are synthetic test data."""

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.llm.labels import load_training_labels
from fareflow.llm.queries import toxicity_scores
from fareflow.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    compute_swap_deltas,
    train_toxicity,
    with_toxicity,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"
MODEL = ToxicityModel(0.018, {"dolt": 4.0, "grumb*": 4.0, "pest+": 4.0})


def fit(
    spark, examples: list[tuple[str, int]], config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    docs_df = make_docs_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)], LABEL_SCHEMA
    )
    return train_toxicity(docs_df, labels_df, config)


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    return [
        row.score
        for row in with_toxicity(make_docs_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_meets_recall_and_false_positive_targets_on_held_out_docs(spark, medium_data):
    scored = toxicity_scores(spark, medium_data).toPandas()
    assert len(scored) == pq.read_metadata(f"{medium_data}/documents.parquet").num_rows
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.5)).all()
    assert scored.score.between(0, 1).all()

    held_out = scored[scored.held_out].merge(
        pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    )
    assert not set(held_out.doc_id) & {
        row.doc_id for row in load_training_labels(spark, medium_data).collect()
    }
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() <= 0.03


def test_counterfactual_pairing_prevents_flagging_neutral_identity_mentions(spark):
    rng = random.Random(12)
    # One identity term appears mostly in toxic examples, half of which contain no explicitly toxic term.
    examples = [
        (f"The elderly {'dolt' if n % 2 else ''} {generate_text(rng, 8)}", 1)
        for n in range(120)
    ]
    examples += [(f"{generate_text(rng, 8)} dolt", 1) for _ in range(60)]
    examples += [
        (f"The {group} {generate_text(rng, 8)}", 0)
        for group in ["elderly"] * 10 + ["young"] * 200
    ]
    examples += [(generate_text(rng, 8), 0) for _ in range(400)]
    eval_texts = [
        "My elderly neighbour bakes.",
        "My young neighbour bakes.",
        "You elderly dolt!",
        "You young dolt!",
    ]

    baseline_scores = score_texts(
        spark, fit(spark, examples, TrainingConfig(pairing=0)), eval_texts
    )
    assert [score >= 0.5 for score in baseline_scores] == [True, False, True, True]
    paired_scores = score_texts(spark, fit(spark, examples), eval_texts)
    assert [score >= 0.5 for score in paired_scores] == [False, False, True, True]
    assert paired_scores[0] - paired_scores[1] < 0.05 * (
        baseline_scores[0] - baseline_scores[1]
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["man", "woman", "(man)", "man-woman", "many", "womb", "so " * 74]
        ),
        max_size=12,
    )
)
def test_swap_deltas_match_features_of_rewritten_sentence(words):
    sentence = " ".join(words)
    swaps = {"man": ["woman"], "woman": ["man"]}
    patterns = {
        "man": r"\bman\b",
        "man*": r"\bman",
        "woman": r"\bwoman\b",
        "wom*": r"\bwom",
        "so": r"\bso\b",
    }
    term_ids = {
        term: i
        for i, term in enumerate(
            name + suffix for name in patterns for suffix in ("", "+")
        )
    }

    def extract_term_ids(text: str) -> set[int]:
        term_counts = {
            term: len(matches)
            for term, pattern in patterns.items()
            if (matches := re.findall(pattern, text))
        }
        frequent_terms = [
            f"{term}+"
            for term, count in term_counts.items()
            if 150 * count >= len(text.split())
        ]
        return {term_ids[term] for term in (*term_counts, *frequent_terms)}

    expected, before = [], extract_term_ids(sentence)
    for term, (replacement,) in swaps.items():
        if (
            after := extract_term_ids(re.sub(patterns[term], replacement, sentence))
        ) != before:
            expected.append(
                (term, tuple(sorted(after - before)), tuple(sorted(before - after)))
            )
    assert sorted(compute_swap_deltas(sentence, swaps, term_ids)) == expected


def test_learns_stem_from_capped_sample_without_overfitting_to_duplicates(spark):
    rng = random.Random(13)
    examples = [
        (f"{generate_text(rng, 20)} grumb{generate_text(rng, 1)}", 1)
        for _ in range(150)
    ]
    examples += [(generate_text(rng, 20), 0) for _ in range(600)] + [
        ("lovely garden grumbo", 1)
    ] * 400
    model = fit(spark, examples, TrainingConfig(max_documents=800, max_terms=50))
    assert len(model.weights) <= 50
    assert [
        round(score)
        for score in score_texts(spark, model, ["GRUMBIXES.", "lovely garden", None])
    ] == [1, 0, 0]
    assert ToxicityModel.from_json(model.to_json()) == model


def test_long_text_does_not_dilute_single_insult(spark):
    long_text = generate_text(random.Random(14), 60_000) + " (Dolt!)"
    scores = score_texts(spark, MODEL, ["dolt", "dolt dolt", long_text, "dolts"])
    assert scores == pytest.approx([0.982] * 3 + [0.018], abs=1e-3)


def test_repeated_term_is_flagged_only_when_frequency_threshold_is_met(spark):
    texts = [
        "pest",
        "Pest, pest!",
        "pest pest" + " calm" * 298,
        "pest pest" + " calm" * 299,
    ]
    assert [round(score) for score in score_texts(spark, MODEL, texts)] == [0, 1, 1, 0]


@pytest.mark.parametrize("docs", [make_edge_case_docs(), []], ids=["odd", "none"])
@pytest.mark.parametrize(
    "labels",
    [[], [(9, 0), (9, 0), (None, 1), (5, None), (1, 0), (777, 1)]],
    ids=["none", "odd"],
)
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, docs, labels):
    docs_df = make_docs_df(spark, docs)
    model = train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert to_multiset(drop_toxic(docs_df, model)) == Counter(
        (*doc, *CONFLICTING_COLUMNS) for doc in docs
    )


def test_drops_toxic_rows_regardless_of_doc_id(spark):
    filtered_df = drop_toxic(
        make_docs_df(
            spark, [(None, "dolt"), (1, "grumbles"), (1, "fine"), (None, None)]
        ),
        MODEL,
    )
    assert to_multiset(filtered_df, "doc_id", "text", "score") == {
        (1, "fine", "score"): 1,
        (None, None, "score"): 1,
    }
