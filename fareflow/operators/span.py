"""The range of dates that a table covers, for reports that must also show dates without trips."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.slices import DateSlice

EMPTY_DATE_SLICE = DateSlice(date(1970, 1, 2), date(1970, 1, 1))


def get_date_span(df: DataFrame, column: str = "event_date") -> DateSlice:
    """Return the range from the minimum to the maximum date in `column`, or an empty slice if it has no dates."""
    min_date, max_date = df.agg(F.min(column), F.max(column)).first()
    return EMPTY_DATE_SLICE if min_date is None else DateSlice(min_date, max_date)
