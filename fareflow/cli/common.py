"""Shared helpers for CLI commands."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fareflow.sources.zone_lookup import read_zones

PREVIEW_ROWS = 100


def write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write `df` as Parquet to a new directory at `output`, or show a preview if no path is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)


def write_or_show_all(
    results: Mapping[str, DataFrame], output: str | None = None
) -> None:
    """Write each result to `<output>/<name>`, or show previews if no path is given."""
    for name, df in results.items():
        print(name)
        write_or_show(df, output and f"{output}/{name}")


def load_required_zones(spark: SparkSession, path: str | None) -> DataFrame:
    """Load the zone dimension, raising if `path` is None. For commands that require --zones only in some modes."""
    if path is None:
        raise ValueError("this needs the zone lookup; give --zones")
    return read_zones(spark, path)
