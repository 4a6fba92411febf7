"""Fare prediction from features available before a trip starts."""

from pyspark.sql import DataFrame

from fareflow.models import linear
from fareflow.schema import FLAT_AIRPORT_RATE

# Log-transform the label so that outlier fares of thousands of dollars have little influence on the fit.
# Distance features apply only to metered trips and are zeroed for the flat airport rate.
FEATURES = linear.FeatureSpec(
    label="log1p(fare_amount)",
    categories={**linear.LOCATION_TIME_FEATURES, "rate": "ratecodeid"},
    numbers={
        name: f"if(ratecodeid = {FLAT_AIRPORT_RATE}, 0, {expr})"
        for name, expr in linear.DISTANCE_SPLINE_FEATURES.items()
    },
)


def train_fare_model(
    silver: DataFrame, model_path: str, doubtful_mph: float = linear.OUTLIER_SPEED_MPH
) -> None:
    """Train and save a model that predicts fares from distance, rate code, zones and pickup time."""
    with linear.examples(silver, FEATURES, doubtful_mph) as train_df:
        model = linear.fit_robust_regression(train_df, FEATURES)
    linear.save(
        model,
        FEATURES,
        {"predicted_fare": "greatest(expm1(prediction), 0)"},
        model_path,
    )


def quote_fares(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_fare` using the saved model."""
    return linear.apply_saved_model(trips, model_path).select(
        *trips.columns, "predicted_fare"
    )
