"""Train/test split of a dataset's `labels` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources.dataset import read_table


def is_held_out() -> Column:
    """Flag 20% of documents as held out, using a checksum of the id so the split is stable as the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
