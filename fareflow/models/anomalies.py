"""Anomaly scoring for meter faults and fraud that static rules cannot detect.

A $60 fare is normal for an airport trip but anomalous for a short one, so each signal is evaluated
within a peer group of comparable trips. Each group's baseline is its median and an IQR-based spread,
both of which are robust to outliers in the training data.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.operators.joins import broadcast_if_small_by_count
from fareflow.operators.quantiles import MEDIAN, discrete_quantiles
from fareflow.schema import TRIP_KEY
from fareflow.workspace import materialize


@dataclass(frozen=True)
class Signal:
    """A log-scale metric, its peer group keys, and the anomaly reasons for low and high outliers."""

    value: str
    among: str
    too_low: str
    too_high: str


# Four distance buckets. The first and last are open-ended so that faulty readings never get their
# own bucket, where they would look normal.
_LENGTH_CLASS = "least(greatest(floor(ln(trip_distance)), -1), 2)"

SIGNALS = {
    "speed": Signal(
        "ln(trip_distance / (trip_duration_minutes + 0.5D))",
        _LENGTH_CLASS,
        "meter_left_running",
        "impossible_speed",
    ),
    "price": Signal(
        "log1p(fare_amount) - log1p(trip_distance)",
        f"ratecodeid, {_LENGTH_CLASS}",
        "undercharged",
        "overcharged",
    ),
    "length": Signal(
        "log1p(trip_distance)",
        "pulocationid, dolocationid",
        "too_short_for_route",
        "detour",
    ),
    "tip": Signal(
        "log1p(tip_amount / (fare_amount + 5))",
        "payment_type",
        "negative_tip",
        "inflated_tip",
    ),
}

# Prior strength: a group with this many trips is shrunk halfway toward the global baseline.
PRIOR_TRIPS = 10
# Lower bound on the spread, so a 10% difference scores only about 1 even in near-constant groups.
MIN_SPREAD = 0.1
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def train_anomaly_model(
    silver: DataFrame, model_path: str, prior_trips: float = PRIOR_TRIPS
) -> None:
    """Compute and save each signal's `centre` and `spread` per peer group, plus a global baseline (null `peers`).

    Trips are deduplicated so that a meter sending many duplicates cannot skew the baselines.
    Each group's baseline is shrunk toward the global one, which has a weight of `prior_trips` trips.
    The model has a few rows per route, regardless of trip count. `model_path` must not already exist.
    """
    peer_key_exprs = [
        f"xxhash64({signal.among}) AS {name}_peers" for name, signal in SIGNALS.items()
    ]
    value_exprs = [
        f"rint(({signal.value}) * 50) / 50 AS {name}_value"
        for name, signal in SIGNALS.items()
    ]
    stack_args = ", ".join(f"'{name}', {name}_peers, {name}_value" for name in SIGNALS)
    counts = (
        silver.selectExpr(*TRIP_KEY, *peer_key_exprs, *value_exprs)
        .distinct()
        .selectExpr(f"stack({len(SIGNALS)}, {stack_args}) AS (signal, peers, value)")
        .groupBy("signal", "peers", "value")
        .count()
        .withColumn("peers", F.expr("explode(array(peers, NULL))"))
    )
    quartiles = {"lower": Fraction(1, 4), "centre": MEDIAN, "upper": Fraction(3, 4)}
    group_quartiles = discrete_quantiles(
        counts, ["signal", "peers"], "value", quartiles, weight="count"
    )
    group_stats = materialize(
        group_quartiles.withColumn(
            "spread",
            F.greatest(F.expr("upper - lower") / _NORMAL_IQR, F.lit(MIN_SPREAD)),
        )
    )
    global_stats = group_stats.filter("peers IS NULL").selectExpr(
        "signal", "centre AS all_centre", "spread AS all_spread"
    )
    group_weight = F.col("row_count") / (F.col("row_count") + prior_trips)
    smoothed_cols = (
        (group_weight * F.col(name) + (1 - group_weight) * F.col(f"all_{name}")).alias(
            name
        )
        for name in ("centre", "spread")
    )
    baselines = group_stats.join(
        broadcast_if_small_by_count(global_stats, len(SIGNALS)), "signal"
    )
    baselines.select("signal", "peers", *smoothed_cols).write.parquet(model_path)


def score_anomalies(
    silver: DataFrame, model_path: str, threshold: float = 6.0
) -> DataFrame:
    """Add `anomaly_score`, `anomaly_reason` and `is_anomaly` using the saved model.

    The score is the largest absolute robust z-score across a trip's signals, and the reason
    identifies that signal and its direction.
    """
    baselines = silver.sparkSession.read.parquet(model_path)
    baseline_count = baselines.count()
    global_stats = {
        row.signal: (row.centre, row.spread)
        for row in baselines.filter("peers IS NULL").collect()
    }
    scored, signal_scores = silver, []
    for name, signal in SIGNALS.items():
        signal_baselines = baselines.filter(F.col("signal") == name).selectExpr(
            *(
                f"{column} AS {name}_{column}"
                for column in ("peers", "centre", "spread")
            )
        )
        join_condition = F.expr(f"xxhash64({signal.among}) = {name}_peers")
        scored = scored.join(
            broadcast_if_small_by_count(signal_baselines, baseline_count),
            join_condition,
            "left",
        )
        centre, spread = map(F.lit, global_stats.get(name, (None, None)))
        z_score = (
            F.expr(signal.value) - F.coalesce(f"{name}_centre", centre)
        ) / F.coalesce(f"{name}_spread", spread)
        reason = F.when(z_score < 0, signal.too_low).otherwise(signal.too_high)
        signal_scores.append(
            F.struct(
                F.abs(F.zeroifnull(z_score)).alias("anomaly_score"),
                reason.alias("anomaly_reason"),
            )
        )
    with_max_score = scored.withColumn("worst", F.greatest(*signal_scores)).select(
        *silver.columns, "worst.*"
    )
    return with_max_score.withColumn("is_anomaly", F.col("anomaly_score") >= threshold)
