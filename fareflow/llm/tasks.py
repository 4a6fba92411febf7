"""Runs NumPy and Arrow code on DataFrame partitions in size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareflow.llm.arrays import slice_by_budget
from fareflow.sources.files import Folder
from fareflow.workspace import scratch_folder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Processing a text takes about 20x its size in memory, so Spark's batches are split further.
SLICE_BYTES = 4 * 1024 * 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`. It must yield mappings of column names to Arrow-convertible values."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_bytes` in `column`. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            # Arrow's allocator would otherwise retain several times the memory that a slice needs.
            pa.default_memory_pool().release_unused()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it need not be installed on them."""
    if spark.sparkContext in _shipped_contexts:
        return
    package = __name__.partition(".")[0]
    with zipfile.ZipFile(
        archive := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
    ) as zip_file:
        for name, source in _iter_source_files(resources.files(package), package):
            zip_file.writestr(name, source)
    folder = scratch_folder(spark, "code")
    Folder(spark, folder).write_bytes(f"{package}-tasks.zip", archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{package}-tasks.zip")
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
