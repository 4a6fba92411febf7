import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.test_packing import assert_contains_documents
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_docs_df,
    apply_random_edits,
    make_edge_case_docs,
    generate_text,
)
from tests.test_executor_loss import simulate_executor_loss


def write_labels(data_dir, labels: dict[int, int]) -> str:
    columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents_despite_executor_loss(
    spark, tmp_path, word_ids
):
    rng = random.Random(15)
    shared_passage = generate_text(rng, 60)
    clean = {
        doc_id: f"{generate_text(rng, 150)} {shared_passage}" for doc_id in range(200)
    }
    # The toxic text is synthetic test data.
    toxic = {
        doc_id: f"{generate_text(rng, 100)} dolt {generate_text(rng, 50)}"
        for doc_id in range(200, 260)
    }
    duplicates = {300 + i: clean[i % 7].replace(" ", "\n", i) for i in range(30)}
    near_duplicates = {
        400 + i: apply_random_edits(rng, clean[i % 11], 2) + " end" for i in range(30)
    }
    data_dir = write_labels(
        tmp_path, {doc_id: int(doc_id in toxic) for doc_id in range(0, 260, 2)}
    )

    remaining = clean | toxic | duplicates | near_duplicates
    docs_df = make_docs_df(spark, remaining.items())
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    for (name, stage), to_drop in zip(
        corpus_pipeline.STAGES, (toxic, duplicates, near_duplicates), strict=False
    ):
        filtered_df = stage(spark, docs_df, data_dir)
        simulate_executor_loss(spark)
        filtered_df.write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        remaining = {
            doc_id: text for doc_id, text in remaining.items() if doc_id not in to_drop
        }
        assert to_multiset(docs_df) == Counter(
            (*doc, *CONFLICTING_COLUMNS) for doc in remaining.items()
        )

    segments = corpus_pipeline.run(spark, data_dir).collect()
    assert_contains_documents(
        segments, {doc_id: [*word_ids(text), 1] for doc_id, text in clean.items()}
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    pq.write_table(
        make_docs_df(spark, make_edge_case_docs()).toArrow(),
        tmp_path / "documents.parquet",
    )
    first_segments = corpus_pipeline.run(
        spark, write_labels(tmp_path, {9: 0, 10: None})
    ).filter("start = 0")
    assert sorted(row.doc_id for row in first_segments.collect()) == [
        -(2**63),
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        2**63 - 1,
    ]


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    pq.write_table(make_docs_df(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, write_labels(tmp_path, {})).isEmpty()
