"""Shared helpers for normalising operator input and reading session configuration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("string"), F.lit("")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`, dropping all other columns to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), or_empty().alias("text")
    )


def normalise_spans(spans: Column | str, *labels: str) -> Column:
    """Project each span to the string fields `labels` plus long `start` and `end`. A null array becomes empty."""
    types = dict.fromkeys(labels, "string") | {"start": "long", "end": "long"}
    typed = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].cast(types[name]).alias(name) for name in types)
        ),
    )
    return F.coalesce(typed, F.array())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
