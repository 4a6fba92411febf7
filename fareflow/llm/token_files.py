"""Distributed reads and writes of a corpus as a single stream of token ids in bit-packed files.

A dataset is a directory of token files (see `token_format`) plus a `manifest` Parquet table. Each
task attempt writes uniquely named files, and Spark commits manifest rows only from successful
attempts, so a lost executor can at worst leave orphaned files that readers ignore.

The directory must be accessible to both Spark and pyarrow under the same URI, e.g. a shared mount or HDFS.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.arrays import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    slice_by_budget,
    from_binary_array,
)
from fareflow.llm.corpus import select_id_and_text, get_shuffle_partitions
from fareflow.llm.encoding import make_partition_encoder, get_vocabulary_size
from fareflow.llm.tasks import SLICE_BYTES, Batches, Columns, map_partitions
from fareflow.llm.token_format import (
    TokenFileReader,
    TokenFileWriter,
    required_bit_width,
)
from fareflow.sources.files import Folder

_FILE_METADATA_SCHEMA = "task int, number int, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
# Caps the size of a writer's or reader's in-memory index, even when documents are very short.
_MAX_DOCS_PER_FILE = 2**20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 2**27,
) -> DataFrame:
    """Write each document's token ids, followed by `end_id`, in ascending `doc_id` order.

    Files roll over shortly after reaching `file_tokens` tokens; a document never spans files. Null or empty
    text is encoded as just `end_id`. All rows are written: duplicate ids are ordered by text and null
    ids sort last. Other columns are ignored. Raises `FileExistsError` if the dataset already exists.

    Returns the manifest: `file`, `start` (the file's global token offset), `n_tokens`, `n_docs`,
    `first_doc_id` and `last_doc_id`. The manifest is empty if `docs` is empty.
    """
    folder = Folder(docs.sparkSession, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} already holds a token dataset")
    uri = folder.uri()
    bit_width = required_bit_width(max(get_vocabulary_size(tokenizer_path), end_id + 1))
    encode = make_partition_encoder(tokenizer_path, end_id)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = encode(batches)
        for file_index, first_batch in enumerate(encoded_batches):
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.bin"
            )
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = TokenFileWriter(stream, bit_width)
                for batch in chain([first_batch], encoded_batches):
                    writer.add(batch["doc_id"], *from_binary_array(batch["ids"]))
                    if (
                        writer.n_tokens >= file_tokens
                        or writer.n_docs >= _MAX_DOCS_PER_FILE
                    ):
                        break
                writer.finish()
            yield {
                "task": [partition_id],
                "number": [file_index],
                "file": [file_name],
                "first_doc_id": first_batch["doc_id"][:1],
                "last_doc_id": batch["doc_id"][-1:],
                "n_docs": [writer.n_docs],
                "n_tokens": [writer.n_tokens],
            }

    # Sort before tokenizing: text is smaller than token ids, and range partitioning samples its input in an extra pass.
    doc_id_order = F.asc_nulls_last("doc_id")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(doc_id_order)
        .sortWithinPartitions(doc_id_order, "text")
    )
    files = map_partitions(sorted_docs, write_partition, _FILE_METADATA_SCHEMA)
    # The unpartitioned window runs in a single task, but only processes one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("task", "number")) - F.col(
        "n_tokens"
    )
    manifest = files.select(
        "file",
        start_offset.alias("start"),
        "n_tokens",
        "n_docs",
        "first_doc_id",
        "last_doc_id",
    )
    manifest.write.parquet(f"{path}/manifest")
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: `doc_id`, `start` (its global token offset) and `ids`."""
    uri = Folder(spark, path).uri()

    def read_partition(batches: Batches) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                reader = TokenFileReader(file)
                for doc_slice in slice_by_budget(
                    np.diff(reader.doc_offsets), SLICE_BYTES // TOKEN_ID_DTYPE.itemsize
                ):
                    offsets = reader.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                    token_ids = to_binary_array(
                        offsets - offsets[0], reader.read(offsets[0], offsets[-1])
                    )
                    yield {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "ids": token_ids,
                    }

    files = read_manifest(spark, path).select("file", "start")
    return map_partitions(
        files.repartition(get_shuffle_partitions(files)),
        read_partition,
        "doc_id long, start long, ids binary",
    )
