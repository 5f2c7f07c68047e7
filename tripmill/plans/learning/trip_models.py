"""Trip-level models on the fact table: duration regression and generous tip classification.

Every feature has a small, fixed cardinality. Trips with identical features are therefore
pre-aggregated into one weighted example, so training costs one aggregation regardless of the number
of trips. Scoring needs no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, least, lit, ln

from tripmill.functions.labels import VENDOR_NAMES
from tripmill.sources.scratch import stash

# Fact table columns required by each model.
_COMMON_INPUT_COLUMNS = ("trip_id", "service_type", "pickup_datetime", "pickup_borough")
DURATION_INPUT_COLUMNS = (
    *_COMMON_INPUT_COLUMNS,
    "dropoff_borough",
    "trip_distance",
    "trip_duration_minutes",
)
TIP_INPUT_COLUMNS = (
    *_COMMON_INPUT_COLUMNS,
    "vendor_id",
    "passenger_count",
    "payment_type",
    "fare_amount",
    "tip_amount",
)

MAX_DURATION_MINUTES = 180
PLAUSIBLE_TRIP_FILTER = f"""trip_duration_minutes BETWEEN 1 AND {MAX_DURATION_MINUTES}
                     AND trip_distance > 0 AND trip_distance <= 100"""

# Cash tips aren't recorded, so only card trips have reliable labels.
CARD_TRIP_FILTER = "payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0"
GENEROUS_TIP_CONDITION = "5 * tip_amount >= fare_amount"

# Regularization strength: shrink a category's coefficient as if this many extra trips showed no effect.
PRIOR_TRIPS = 2

# Fallback predictions for an empty training set.
DEFAULT_MINUTES = 15.0
DEFAULT_PROBABILITY = 0.5


@dataclass(frozen=True)
class Features:
    """SQL expressions for categorical features (may be null or unseen) and finite numeric features."""

    categories: Mapping[str, str]
    numbers: Mapping[str, str]

    def of(self, trips: DataFrame, *extra_exprs: str) -> DataFrame:
        categorical_exprs = (
            f"concat_ws('=', '{name}', {expr}) AS {name}"
            for name, expr in self.categories.items()
        )
        numeric_exprs = (
            f"double({expr}) AS {name}" for name, expr in self.numbers.items()
        )
        return trips.selectExpr(*extra_exprs, *categorical_exprs, *numeric_exprs)

    @property
    def names(self) -> list[str]:
        return [*self.categories, *self.numbers]


_LOG_MILES = "rint(20 * ln(greatest(trip_distance, 0.1))) / 20"
DURATION_FEATURES = Features(
    {
        "service": "service_type",
        "origin": "pickup_borough",
        "crosses_boroughs": "pickup_borough != dropoff_borough",
        "hour": "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)",
    },
    {"log_miles": _LOG_MILES, "bend": f"pow({_LOG_MILES}, 2)"},
)
TIP_FEATURES = Features(
    {
        "service": "service_type",
        "origin": "pickup_borough",
        "hour": "hour(pickup_datetime)",
        "vendor": f"if(vendor_id IN {tuple(VENDOR_NAMES)}, vendor_id, NULL)",
        "party": "if(passenger_count BETWEEN 0 AND 6, passenger_count, NULL)",
    },
    {"log_fare": "rint(5 * ln(least(greatest(fare_amount, 1), 500))) / 5"},
)


def train_duration_model(fact_df: DataFrame) -> PipelineModel | None:
    """Fit a linear regression on log duration, since traffic has a multiplicative effect."""
    train_df = (
        DURATION_FEATURES.of(
            fact_df.filter(PLAUSIBLE_TRIP_FILTER), "trip_duration_minutes"
        )
        .groupBy(*DURATION_FEATURES.names)
        .agg(avg(ln("trip_duration_minutes")).alias("label"), count("*").alias("count"))
    )
    return _fit(train_df, DURATION_FEATURES, LinearRegression(solver="normal"))


def predict_durations(model: PipelineModel | None, fact_df: DataFrame) -> DataFrame:
    """Return the actual and predicted duration in minutes for each plausible trip."""
    actual_expr = "trip_duration_minutes AS actual_minutes"
    trips = DURATION_FEATURES.of(
        fact_df.filter(PLAUSIBLE_TRIP_FILTER), "trip_id", actual_expr
    )
    predicted_minutes = lit(DEFAULT_MINUTES)
    if model:
        trips = model.transform(trips)
        predicted_minutes = least(exp("prediction"), lit(MAX_DURATION_MINUTES))
    return trips.select(
        "trip_id", "actual_minutes", predicted_minutes.alias("predicted_minutes")
    )


def train_tip_model(fact_df: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for whether a card trip's tip is at least 20% of the fare."""
    labelled_df = TIP_FEATURES.of(
        fact_df.filter(CARD_TRIP_FILTER), f"double({GENEROUS_TIP_CONDITION}) AS label"
    )
    train_df = labelled_df.groupBy(*labelled_df.columns).count()
    return _fit(train_df, TIP_FEATURES, LogisticRegression(family="binomial", tol=1e-4))


def predict_generous_tips(model: PipelineModel | None, fact_df: DataFrame) -> DataFrame:
    """Return the actual label and predicted probability of a generous tip for each card trip."""
    trips = TIP_FEATURES.of(
        fact_df.filter(CARD_TRIP_FILTER),
        "trip_id",
        f"{GENEROUS_TIP_CONDITION} AS generous",
    )
    probability = lit(DEFAULT_PROBABILITY)
    if model:
        trips = model.transform(trips)
        probability = vector_to_array(col("probability"))[1]
    return trips.select("trip_id", "generous", probability.alias("probability"))


def _fit(
    train_df: DataFrame, features: Features, estimator: Estimator
) -> PipelineModel | None:
    """Fit a linear estimator to `label`, weighted by `count`. Return None if `train_df` is empty."""
    train_df = stash(train_df)
    trip_count = train_df.agg(F.sum("count")).first()[0]
    if not trip_count:
        return None
    categorical_cols = list(features.categories)
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "vector")
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        VectorAssembler(
            inputCols=[*features.numbers, *vector_cols], outputCol="features"
        ),
        estimator.setParams(
            weightCol="count", regParam=PRIOR_TRIPS / trip_count, standardization=False
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)
