"""Exact aggregation and rounding of taximeter values.

Amounts are stored as doubles, and a floating-point sum depends on the order in which tasks finish.
Doubles do add integers exactly up to 2**53, about ninety trillion dollars in cents, so values are
scaled to integer units before summing. This is much cheaper than casting to decimal and cannot
overflow on a corrupt value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions import as_column


def to_cents(amount: Column | str) -> Column:
    """Convert dollars to a whole number of cents."""
    return F.rint(as_column(amount) * 100)


def to_dollars(amount_in_cents: Column | str) -> Column:
    return as_column(amount_in_cents) / 100


def sum_money(amount: Column | str) -> Column:
    """Sum amounts to the cent, ignoring nulls. Returns null if all values in the group are null."""
    return to_dollars(F.sum(to_cents(amount)))


def exact_mean(column: Column | str, decimals: int) -> Column:
    """Compute an order-independent mean of values with at most `decimals` decimal places."""
    value, scale = as_column(column), 10**decimals
    return F.try_divide(F.sum(F.rint(value * scale)), F.count(value) * scale)


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round a double like Spark's `round`, at a fraction of the per-row cost.

    `round` converts every value to a decimal string. That only affects the result near a tie or at
    the limit of double precision, so all other values are rounded with floating-point arithmetic.
    """
    scaled = as_column(value) * 10**decimals
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(scaled) < 1e12)
    # Adding zero normalizes -0.0 to 0.0, matching `round`.
    return F.when(use_fast_path, nearest / 10**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )
