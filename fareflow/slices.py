"""Date ranges for incremental runs.

Parameters are validated against their exact format before being passed to Spark, because its date
parsing is lenient: it would interpret `2024-01` as January 1 and refresh only that day.
"""

import calendar
import re
from collections.abc import Container, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
DATE_PATTERN = MONTH_PATTERN + "-[0-9]{2}"


def parse_date(text: str) -> date:
    """Parse a date in strict YYYY-MM-DD format."""
    if not re.fullmatch(DATE_PATTERN, text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"{text!r} is not in the calendar") from None


def parse_month(text: str) -> date:
    """Parse a month in strict YYYY-MM format and return its first day."""
    if not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"expected a month as YYYY-MM, got {text!r}")
    return date.fromisoformat(f"{text}-01")


def normalize_months(months: str | Iterable[str]) -> list[str]:
    """Validate and deduplicate one or more months, returning them in chronological order."""
    return sorted({months} if isinstance(months, str) else set(months), key=parse_month)


@dataclass(frozen=True)
class DateSlice:
    """An inclusive date range from `first` to `last`. A reversed range is empty; the default covers all dates."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def day(cls, event_date: str) -> Self:
        return cls.between(event_date, event_date)

    @classmethod
    def between(cls, start_date: str, end_date: str) -> Self:
        return cls(parse_date(start_date), parse_date(end_date))

    @classmethod
    def month(cls, ingest_month: str) -> Self:
        first_day = parse_month(ingest_month)
        return cls(
            first_day,
            first_day.replace(
                day=calendar.monthrange(first_day.year, first_day.month)[1]
            ),
        )

    @classmethod
    def from_options(
        cls,
        event_date: str | None = None,
        start_date: str | None = None,
        end_date: str | None = None,
        ingest_month: str | None = None,
        *,
        ignore_half_range: bool = False,
    ) -> Self:
        """Resolve job options in order of precedence: date, range, month, then all dates.

        Empty strings are treated as unset. A range with only one bound is rejected unless
        `ignore_half_range` is set, since one forgotten option would trigger a full rebuild.
        """
        if event_date:
            return cls.day(event_date)
        bounds = [bound for bound in (start_date, end_date) if bound]
        if len(bounds) == 2:
            return cls.between(*bounds)
        if bounds and not ignore_half_range:
            raise ValueError("a date range needs both its start and its end")
        return cls.month(ingest_month) if ingest_month else cls()

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def day_count(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=offset) for offset in range(self.day_count())
        ]

    def covers(self, date_column: str = "event_date") -> Column:
        """Build a date filter for this range. On a partition column, it enables partition pruning."""
        return F.expr(
            f"{date_column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        )

    def covers_time(self, timestamp_column: str) -> Column:
        """Build a range filter on a TIMESTAMP_NTZ column, using simple bounds to allow predicate pushdown."""
        start = f"TIMESTAMP_NTZ '{self.first}'"
        end = f"TIMESTAMP_NTZ '{self.last}' + INTERVAL 1 DAY"
        return F.expr(f"{timestamp_column} >= {start} AND {timestamp_column} < {end}")


# The dates a job should process: a `DateSlice`, a set of dates, or None for all dates.
Dates = Container[date] | None


def get_dates_in_months(months: Iterable[str]) -> set[date]:
    """Return all calendar dates in the given months."""
    return {day for month in months for day in DateSlice.month(month).days()}
