"""Column expressions for money, wall-clock time, validation rules and CSV fields. All run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
