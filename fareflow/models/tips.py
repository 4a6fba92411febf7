"""Classifier that predicts whether a card trip gets a generous tip (at least 20% of the fare)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.money import to_cents
from fareflow.models import linear
from fareflow.schema import CARD

FEATURES = linear.FeatureSpec(
    label="generous",
    categories={
        **linear.LOCATION_TIME_FEATURES,
        "vendor": "vendorid",
        "rate": "ratecodeid",
        "party": "passenger_count",
    },
    numbers={"log_fare": "log1p(fare_amount)", "log_miles": linear.LOG_MILES},
)


def label_card_trips(silver: DataFrame) -> DataFrame:
    """Filter to card trips, the only ones with recorded tips, and add the boolean `generous` label."""
    card_trips = silver.filter(
        f"payment_type = {CARD} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    )
    return card_trips.withColumn(
        "generous", to_cents("tip_amount") * 5 >= to_cents("fare_amount")
    )


def train_tip_model(
    silver: DataFrame, model_path: str, doubtful_mph: float = linear.OUTLIER_SPEED_MPH
) -> None:
    """Train and save the tip classifier, using only features available before payment."""
    with linear.examples(label_card_trips(silver), FEATURES, doubtful_mph) as train_df:
        model = linear.fit(train_df, FEATURES, LogisticRegression(tol=1e-4))
    linear.save(model, FEATURES, {}, model_path)


def predict_tips(trips: DataFrame, model_path: str) -> DataFrame:
    """Score trips with the saved model, adding `generous_probability`."""
    probability = vector_to_array(F.col("probability"))[1].alias("generous_probability")
    return linear.apply_saved_model(trips, model_path).select(
        *trips.columns, probability
    )
