"""Report Silver constraint violations and enforce the constraints before publishing Gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.metrics import GOLD_INPUTS
from fareflow.schema import DROPOFF, PICKUP, require_columns

# Check name -> violation condition. A comparison with null is not a violation. These are defined
# separately from the cleaning rules and run on the stored columns, so they can catch cleaning bugs.
VIOLATION_CONDITIONS = {
    "null_pickup": f"{PICKUP} IS NULL",
    "null_dropoff": f"{DROPOFF} IS NULL",
    "nonpositive_distance": "trip_distance <= 0",
    "negative_fare": "fare_amount < 0",
    "nonpositive_duration": "trip_duration_minutes <= 0",
}


class ConstraintViolationError(ValueError):
    """Raised when Silver violates a constraint.

    `violating_rows` is the number of invalid rows, and `violations` holds the count per check.
    """

    def __init__(self, violating_rows: int, violations: dict[str, int]):
        self.violating_rows = violating_rows
        self.violations = violations
        details = ", ".join(f"{name}: {count}" for name, count in violations.items())
        super().__init__(f"{violating_rows} Silver rows break a constraint ({details})")


def build_constraint_report(trips: DataFrame) -> DataFrame:
    """Return one row per check with `violations` and `checked_rows`, without raising on invalid rows."""
    checks = _count_violations(trips).unpivot(
        "checked_rows", list(VIOLATION_CONDITIONS), "check_name", "violations"
    )
    return checks.select("check_name", "violations", "checked_rows")


def validate_silver(silver: DataFrame) -> None:
    """Raise if `silver` lacks required columns or violates a constraint. Columns are checked before any scan.

    Gold does not need the pickup and dropoff times, so they are validated only if present.
    """
    require_columns(silver, GOLD_INPUTS, "Silver")
    missing_columns = {PICKUP, DROPOFF} - {name.lower() for name in silver.columns}
    checks = {
        name: condition
        for name, condition in VIOLATION_CONDITIONS.items()
        if missing_columns.isdisjoint(condition.split())
    }
    counts = _count_violations(silver, checks).first()
    if counts.violating_rows:
        raise ConstraintViolationError(
            counts.violating_rows,
            {name: counts[name] for name in checks if counts[name]},
        )


def _count_violations(
    trips: DataFrame, checks: dict[str, str] = VIOLATION_CONDITIONS
) -> DataFrame:
    """Aggregate all violation counts into one row in a single scan."""
    return trips.agg(
        F.count("*").alias("checked_rows"),
        F.count_if(F.expr(" OR ".join(checks.values()))).alias("violating_rows"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in checks.items()
        ),
    )
