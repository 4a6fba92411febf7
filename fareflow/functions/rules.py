"""Trip validation rules shared by cleaning, quarantine and monitoring."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.schema import DROPOFF, PICKUP

# Reject reason -> SQL predicate that a valid trip must satisfy. A null result counts as a failure.
# Order matters: a trip that fails several rules is reported under the first.
VALIDATION_RULES = {
    "null_pickup": f"{PICKUP} IS NOT NULL",
    "null_dropoff": f"{DROPOFF} IS NOT NULL",
    "bad_distance": "trip_distance > 0",
    "bad_fare": "fare_amount >= 0",
    "wrong_month": f"trunc(CAST({PICKUP} AS DATE), 'month') = try_cast(ingest_month AS DATE)",
    "short_duration": f"{DROPOFF} - {PICKUP} >= INTERVAL 1 MINUTE",
}


def is_clean(waived: str | None = None) -> Column:
    """Return true if a trip passes every validation rule, skipping the one named by `waived`."""
    return reduce(
        operator.and_,
        (F.expr(rule) for reason, rule in VALIDATION_RULES.items() if reason != waived),
    )


def reject_reason() -> Column:
    """Return the name of the first rule a trip fails, or null if the trip is valid."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {cases} END")
