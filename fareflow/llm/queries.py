"""Queries that run the corpus operators on a dataset's `documents` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.arrays import TOKEN_ID_DTYPE
from fareflow.llm.bpe import encode_texts, with_decoded
from fareflow.llm.corpus import select_id_and_text
from fareflow.llm.encoding import resolve_tokenizer_path
from fareflow.llm.exact_dedup import mark_exact_duplicates
from fareflow.llm.jaccard.bounds import Similarity
from fareflow.llm.jaccard.join import find_similarity_components
from fareflow.llm.labels import is_held_out, load_training_labels
from fareflow.llm.packing import explode_segments, pack_documents
from fareflow.llm.sharding import assign_shards, build_uniform_shard_tree, shard_for_key
from fareflow.llm.token_counts import count_by_section
from fareflow.llm.token_files import read_token_files, write_token_files
from fareflow.llm.toxicity import train_toxicity, with_toxicity
from fareflow.sources.dataset import read_table
from fareflow.workspace import scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
SHARDS = 16


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count and its connected component at Jaccard similarity >= 85%."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=4, percent=85),
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per sentence, attributing each token by its last character."""
    return count_by_section(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(BYTE_RANKS)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each segment."""
    return explode_segments(
        pack_documents(
            read_table(spark, data_dir, "documents"),
            resolve_tokenizer_path(WORD_TOKENIZER),
            end_id=1,
        )
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to bit-packed token files, then read back each document's offset, length and checksum."""
    path = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the labels of `held_out` documents."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = with_toxicity(
        docs, train_toxicity(docs, load_training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded text."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    decoded_df = with_decoded(
        encode_texts(read_table(spark, data_dir, "documents"), ranks_path), ranks_path
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded_df.select("doc_id", _n_tokens(), *digests)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after adding a 17th in a third region."""
    doc_stats_df = select_id_and_text(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    shard_after_scale_out = shard_for_key(
        F.col("doc_id"), build_uniform_shard_tree(SHARDS + 1)
    )
    return assign_shards(doc_stats_df, build_uniform_shard_tree(SHARDS)).withColumn(
        "grown_shard", shard_after_scale_out
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents and mark the one to keep in each group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def _n_tokens() -> Column:
    return F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens")
