"""Shared linear model utilities for the fare, duration and tip models.

Training does not shuffle trip rows: tasks emit only their distinct categories and partial
aggregates. Inputs are not clipped or sampled; physically implausible readings are
downweighted to near zero instead.

A saved model is a complete MLlib pipeline from trip columns to prediction, so any Spark job can load it.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.schema import PICKUP, TRIP_KEY
from fareflow.workspace import cached

# L2 regularization strength: the coefficient of a category with this many trips is shrunk by about half.
SHRINKAGE_TRIPS = 10

# Sample weight is 1/2 at this speed and 1/17 at twice this speed. Faulty distances are high-leverage
# points: at full weight they would distort the fit without showing up in the residuals.
OUTLIER_SPEED_MPH = 100.0
# A log-scale residual of this size also halves a trip's weight.
OUTLIER_RESIDUAL = 1.0
# Caps the combined weight of one trip's duplicate records at this fraction of the total record count.
MAX_DUPLICATE_SHARE = 0.01

LOG_MILES = "ln(trip_distance)"

# Linear spline in log distance, with knots at about 0.4, 1, 3, 7, 20 and 55 miles.
DISTANCE_SPLINE_FEATURES = {"log_miles": LOG_MILES} | {
    f"bend_{i}": f"greatest({LOG_MILES} - ({knot}), 0)"
    for i, knot in enumerate(range(-1, 5))
}

LOCATION_TIME_FEATURES = {
    "pickup_zone": "pulocationid",
    "dropoff_zone": "dolocationid",
    "hour_and_day_type": f"hour({PICKUP}) + if(weekday(CAST({PICKUP} AS DATE)) >= 5, 24, 0)",
}


@dataclass(frozen=True)
class FeatureSpec:
    """SQL expressions over trip columns for the label and named features. `numbers` must never evaluate to null."""

    label: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str]

    def columns(self) -> list[str]:
        categorical_exprs = [
            f"ifnull(CAST({expr} AS STRING), 'null') AS {name}"
            for name, expr in self.categories.items()
        ]
        return categorical_exprs + [
            f"{expr} AS {name}" for name, expr in self.numbers.items()
        ]


@contextmanager
def examples(
    trips: DataFrame, features: FeatureSpec, doubtful_mph: float = OUTLIER_SPEED_MPH
) -> Iterator[DataFrame]:
    """Yield a DataFrame of features, `label` and `weight`, cached for multi-pass training. Drops null and NaN rows."""
    mph = "trip_distance * 60 / (trip_duration_minutes + 0.5D)"
    train_df = trips.selectExpr(
        *features.columns(),
        f"CAST({features.label} AS DOUBLE) AS label",
        f"1 / (1 + power({mph} / {doubtful_mph!r}D, 4)) AS weight",
        f"xxhash64({', '.join(TRIP_KEY)}) AS trip",
    )
    with cached(train_df.dropna().filter("weight > 0")) as train_df:
        yield train_df.withColumn(
            "weight", F.col("weight") * _duplicate_weight_factor(train_df)
        )


def _duplicate_weight_factor(df: DataFrame) -> Column:
    """Return a weight factor enforcing `MAX_DUPLICATE_SHARE`. A frequent-items sketch picks the few trips to count."""
    candidates = df.freqItems(["trip"], MAX_DUPLICATE_SHARE).first()[0]
    max_count = max(MAX_DUPLICATE_SHARE * df.count(), 1)
    heavy_hitters = (
        df.filter(F.col("trip").isin(candidates))
        .groupBy("trip")
        .count()
        .filter(F.col("count") > max_count)
    )
    return F.coalesce(
        *(
            F.when(F.col("trip") == trip, max_count / count)
            for trip, count in heavy_hitters.collect()
        ),
        F.lit(1.0),
    )


def fit(
    train_df: DataFrame,
    features: FeatureSpec,
    estimator: LinearRegression | LogisticRegression,
) -> PipelineModel:
    """Fit with one regularized coefficient per category. Null is its own category; unseen categories have no effect."""
    if not (trip_count := train_df.count()):
        raise ValueError("there are no trips to train on")
    categorical_cols = list(features.categories)
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    stages = [
        StringIndexer(
            inputCols=categorical_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *features.numbers], outputCol="features"
        ),
        estimator.setParams(
            weightCol="weight",
            regParam=SHRINKAGE_TRIPS / trip_count,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def fit_robust_regression(train_df: DataFrame, features: FeatureSpec) -> PipelineModel:
    """Fit a linear regression, then refit with large residuals downweighted to limit the influence of faulty labels."""
    initial_model = fit(train_df, features, LinearRegression())
    *feature_stages, regression_model = initial_model.stages
    robust_weight = 1 / (
        1 + F.pow((F.col("label") - F.col("prediction")) / OUTLIER_RESIDUAL, 2)
    )
    reweighted_df = initial_model.transform(train_df).select(
        "features", "label", (F.col("weight") * robust_weight).alias("weight")
    )
    estimator = LinearRegression(
        weightCol="weight",
        regParam=regression_model.getRegParam(),
        standardization=False,
    )
    return PipelineModel([*feature_stages, estimator.fit(reweighted_df)])


def save(
    model: PipelineModel,
    features: FeatureSpec,
    output_exprs: Mapping[str, str],
    model_path: str,
) -> None:
    """Save a pipeline that computes `features`, applies `model` and adds `output_exprs`. The path must not exist."""

    def build_sql_stages(columns: list[str]) -> list[SQLTransformer]:
        return (
            [SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")]
            if columns
            else []
        )

    output_cols = [f"{expr} AS {name}" for name, expr in output_exprs.items()]
    PipelineModel(
        [
            *build_sql_stages(features.columns()),
            *model.stages,
            *build_sql_stages(output_cols),
        ]
    ).save(model_path)


def apply_saved_model(trips: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and apply it to `trips` row by row, without a shuffle."""
    return PipelineModel.load(model_path).transform(trips)
