"""CLI commands for the corpus jobs. Each reads Parquet and writes to a directory that must not already exist."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fareflow.cli import run_command, add_subcommands
from fareflow.llm.chat import format_conversations
from fareflow.llm.exact_dedup import drop_exact_duplicates
from fareflow.llm.fingerprints import BottomK, fingerprint_documents
from fareflow.llm.instructions import pack_conversations
from fareflow.llm.jaccard.bounds import Similarity
from fareflow.llm.jaccard.join import drop_near_duplicates
from fareflow.llm.packing import SequenceLimits, pack_documents
from fareflow.llm.sharding import assign_shards, build_uniform_shard_tree
from fareflow.llm.token_counts import SENTENCE_PATTERN, count_by_section
from fareflow.llm.token_files import write_token_files
from fareflow.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    train_toxicity,
)
from fareflow.sources.files import Folder

_MODEL_FILE = "model.json"

# Parameter name -> keyword arguments for argparse's `add_argument`.
OPTIONS = {
    "docs": {"help": "Parquet table with doc_id and text"},
    "labels": {"help": "Parquet table with doc_id and toxic, 0 or 1"},
    "turns": {"help": "Parquet table with conv_id, turn, role and text"},
    "output": {"help": "new folder for the result"},
    "model_path": {"help": "folder of the saved model"},
    "max_documents": {"type": int, "help": "most labelled documents to learn from"},
    "shingle_words": {"type": int, "help": "words in a shingle"},
    "percent": {
        "type": int,
        "help": "Jaccard similarity from which two documents link",
    },
    "tokenizer": {"help": "vocabulary file of the tokenizers library"},
    "ranks": {"help": "file of byte-level BPE ranks"},
    "end_id": {"type": int, "help": "id that ends each document"},
    "sections": {
        "help": "pattern whose matches are the sections; by default sentences"
    },
    "tokens": {"type": int, "help": "most tokens in a sequence"},
    "segments": {"type": int, "help": "most examples in a sequence"},
    "loss_tokens": {
        "type": int,
        "help": "most loss-bearing tokens in a sequence; by default all may be",
    },
    "shards": {"type": int, "help": "number of shards"},
}


def learn_toxicity(
    spark: SparkSession,
    docs: str,
    labels: str,
    model_path: str,
    max_documents: int = TrainingConfig.max_documents,
) -> None:
    """Train the toxicity classifier on labelled documents and save it."""
    folder = Folder(spark, _require_new_output_path(spark, model_path))
    model = train_toxicity(
        spark.read.parquet(docs),
        spark.read.parquet(labels),
        TrainingConfig(max_documents),
    )
    folder.write_bytes(_MODEL_FILE, model.to_json().encode())


def filter_toxic(spark: SparkSession, docs: str, model_path: str, output: str) -> None:
    """Drop documents that a saved model classifies as toxic."""
    output = _require_new_output_path(spark, output)
    if not (folder := Folder(spark, model_path)).exists(_MODEL_FILE):
        raise FileNotFoundError(f"no model at {model_path}")
    model = ToxicityModel.from_json(folder.read_bytes(_MODEL_FILE).decode())
    drop_toxic(spark.read.parquet(docs), model).write.parquet(output)


def dedup_exact(spark: SparkSession, docs: str, output: str) -> None:
    """Deduplicate documents by exact text match."""
    output = _require_new_output_path(spark, output)
    drop_exact_duplicates(spark.read.parquet(docs)).write.parquet(output)


def dedup_near(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    output = _require_new_output_path(spark, output)
    drop_near_duplicates(
        spark.read.parquet(docs), Similarity(shingle_words, percent)
    ).write.parquet(output)


def fingerprint(
    spark: SparkSession, docs: str, output: str, shingle_words: int = 5
) -> None:
    """Write a bottom-k sketch of each document."""
    output = _require_new_output_path(spark, output)
    fingerprint_documents(
        spark.read.parquet(docs), BottomK(shingle_words=shingle_words)
    ).write.parquet(output)


def count_tokens(
    spark: SparkSession,
    docs: str,
    ranks: str,
    output: str,
    sections: str = SENTENCE_PATTERN,
) -> None:
    """Count tokens per document and per section."""
    output = _require_new_output_path(spark, output)
    count_by_section(spark.read.parquet(docs), ranks, sections).write.parquet(output)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    output: str,
    tokens: int = SequenceLimits.tokens,
) -> None:
    """Tokenize documents and pack them into training sequences."""
    output = _require_new_output_path(spark, output)
    limits = SequenceLimits(tokens, loss_tokens=tokens)
    pack_documents(spark.read.parquet(docs), tokenizer, end_id, limits).write.parquet(
        output
    )


def format_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Format conversations as training text with loss spans."""
    output = _require_new_output_path(spark, output)
    format_conversations(spark.read.parquet(turns)).write.parquet(output)


def pack_chats(
    spark: SparkSession,
    turns: str,
    ranks: str,
    output: str,
    tokens: int = SequenceLimits.tokens,
    segments: int = SequenceLimits.segments,
    loss_tokens: int | None = None,
) -> None:
    """Format, tokenize and pack conversations with an assistant-only loss mask."""
    output = _require_new_output_path(spark, output)
    limits = SequenceLimits(
        tokens, segments, tokens if loss_tokens is None else loss_tokens
    )
    pack_conversations(spark.read.parquet(turns), ranks, limits).write.parquet(output)


def write_tokens(
    spark: SparkSession, docs: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Tokenize documents and write bit-packed token files, ordered by document id."""
    write_token_files(
        spark.read.parquet(docs),
        _require_new_output_path(spark, output),
        tokenizer,
        end_id,
    )


def shard(spark: SparkSession, docs: str, shards: int, output: str) -> None:
    """Assign each document a shard and a slot within it, and write the output partitioned by shard."""
    output = _require_new_output_path(spark, output)
    assign_shards(
        spark.read.parquet(docs), build_uniform_shard_tree(shards)
    ).write.parquet(output, partitionBy="shard")


COMMANDS = (
    learn_toxicity,
    filter_toxic,
    dedup_exact,
    dedup_near,
    fingerprint,
    count_tokens,
    pack,
    format_chats,
    pack_chats,
    write_tokens,
    shard,
)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m fareflow.llm", description="Text corpora for language models."
    )
    return run_command(add_subcommands(parser, COMMANDS, OPTIONS), argv)


def _require_new_output_path(spark: SparkSession, path: str) -> str:
    """Fail fast if the output path exists, since several operators do most of their work before the write."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"{path} exists already")
    return path
