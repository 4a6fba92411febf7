"""Build packed training sequences from raw documents, with toxicity filtering and deduplication.

Each stage takes the SparkSession, the previous stage's output and the dataset directory. All stages but the
last only filter rows, preserving every input column and value. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fareflow.llm.encoding import resolve_tokenizer_path
from fareflow.llm.exact_dedup import drop_exact_duplicates
from fareflow.llm.jaccard.bounds import Similarity
from fareflow.llm.jaccard.join import drop_near_duplicates
from fareflow.llm.labels import load_training_labels
from fareflow.llm.packing import explode_segments, pack_documents
from fareflow.llm.queries import WORD_TOKENIZER
from fareflow.llm.toxicity import drop_toxic, train_toxicity
from fareflow.sources.dataset import read_table
from fareflow.workspace import scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset's labels. Null and empty texts get the lowest score."""
    return drop_toxic(
        docs,
        train_toxicity(
            read_table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
        ),
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Treat null as empty and ignore whitespace differences."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity on 5-word shingles. Rows with no id or no words are kept.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each document segment."""
    return explode_segments(
        pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet on shared storage."""
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
