"""Trip duration model with prediction intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.models import linear

FEATURES = linear.FeatureSpec(
    label="ln(trip_duration_minutes)",
    categories=linear.LOCATION_TIME_FEATURES,
    numbers=linear.DISTANCE_SPLINE_FEATURES,
)
OUTPUTS = ("predicted_minutes", "low_minutes", "high_minutes")


def train_duration_model(
    silver: DataFrame,
    model_path: str,
    coverage: float = 0.8,
    doubtful_mph: float = linear.OUTLIER_SPEED_MPH,
) -> None:
    """Train and save a model that predicts duration from distance, zones and pickup time.

    Traffic has a multiplicative effect on duration, so residuals are computed in log space. Their median
    corrects the prediction's bias, and their quantiles give a prediction interval with the requested `coverage`.
    """
    with linear.examples(silver, FEATURES, doubtful_mph) as train_df:
        model = linear.fit_robust_regression(train_df, FEATURES)
        residual_quantiles = _compute_residual_quantiles(
            model.transform(train_df), [0.5, (1 - coverage) / 2, (1 + coverage) / 2]
        )
    output_exprs = {
        name: f"exp(prediction + {residual!r}D)"
        for name, residual in zip(OUTPUTS, residual_quantiles, strict=True)
    }
    linear.save(model, FEATURES, output_exprs, model_path)


def predict_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_minutes`, `low_minutes` and `high_minutes` using the saved model."""
    return linear.apply_saved_model(trips, model_path).select(*trips.columns, *OUTPUTS)


def _compute_residual_quantiles(
    predictions: DataFrame, probabilities: list[float]
) -> list[float]:
    """Compute residual quantiles from a weighted histogram with 0.2% bins, so only bin totals are shuffled."""
    residual_bin = F.expr("rint((label - prediction) * 500) / 500").alias("error")
    histogram = predictions.groupBy(residual_bin).agg(
        F.round(100 * F.sum("weight")).cast("long").alias("hundredths")
    )
    return histogram.agg(
        F.percentile("error", probabilities, F.col("hundredths"))
    ).first()[0]
