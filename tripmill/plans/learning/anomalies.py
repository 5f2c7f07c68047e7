"""Detect contextual anomalies: trips whose values are individually plausible but inconsistent.

Twelve miles is a normal distance, but not between neighbouring zones. Each value is therefore
compared with a peer group: distance with trips on the same route, and each of distance, duration
and fare with trips that are similar in the others. Baselines use the group's median and quartiles,
which are robust to a few outliers. Many identical errors can form their own peer group, but not
for the feature that excludes the faulty value from its grouping keys.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    lit,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tripmill.operators.joins import lookup_join
from tripmill.operators.ranking import exact_percentiles
from tripmill.sources.scratch import stash

# Fact table columns required for scoring.
ANOMALY_INPUT_COLUMNS = (
    "trip_id",
    "service_type",
    "rate_code_id",
    "pickup_datetime",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "dropoff_zone",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
)

MIN_PEER_GROUP_SIZE = 20
ANOMALY_THRESHOLD = 6.0

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Flat fares have zero spread. With this floor, a difference of 0.1 has a z-score of at most 1.
MIN_SPREAD = 0.1
# Quartiles are computed from a histogram with this bin width, about 2%.
BIN_WIDTH = 0.02

# Derived low-cardinality attributes that define peer groups along with the fact table columns.
PEER_ATTRIBUTES = {
    "hour": "hour(pickup_datetime)",
    "tariff": "if(rate_code_id BETWEEN 1 AND 6, rate_code_id, NULL)",
    "distance_band": "rint(4 * asinh(trip_distance))",
    "duration_band": "rint(2 * asinh(trip_duration_minutes))",
    "fare_band": "rint(4 * asinh(fare_amount))",
}


@dataclass(frozen=True)
class AnomalyFeature:
    """A feature's source column, SQL expression and peer grouping keys, most specific first."""

    name: str
    column: str
    value: str
    peers: tuple[str, ...]

    def groups(self) -> list[Column]:
        """Return a hash key per peer group. Null flags are added because xxhash64 skips nulls."""
        return [
            xxhash64(lit(f"{self.name} {level}"), *group_cols, *map(isnull, group_cols))
            for level, group_cols in enumerate([*map(str.split, self.peers), []])
        ]


# Like a log transform, asinh turns ratios into differences, but also accepts 0 and negatives. Duration
# and fare are normalized per mile, so they stay comparable when a distance band has too few peers.
ANOMALY_FEATURES = (
    AnomalyFeature(
        "route",
        "trip_distance",
        "asinh(trip_distance)",
        ("pickup_zone dropoff_zone", "pickup_borough dropoff_borough"),
    ),
    AnomalyFeature(
        "distance",
        "trip_distance",
        "asinh(trip_distance)",
        ("tariff fare_band duration_band", "duration_band"),
    ),
    AnomalyFeature(
        "duration",
        "trip_duration_minutes",
        "asinh(trip_duration_minutes) - asinh(trip_distance)",
        ("distance_band hour", "distance_band"),
    ),
    AnomalyFeature(
        "fare",
        "fare_amount",
        "asinh(fare_amount) - asinh(trip_distance)",
        (
            "service_type tariff distance_band duration_band",
            "tariff distance_band",
            "tariff",
        ),
    ),
)


def fit_peer_baselines(fact_df: DataFrame) -> DataFrame:
    """Compute `median` and `spread` in one pass for each peer `group` that meets the minimum size."""
    group_value_pairs = [
        struct(
            group_key.alias("group"),
            (rint(col(feature.name) / BIN_WIDTH) * BIN_WIDTH).alias("value"),
        )
        for feature in ANOMALY_FEATURES
        for group_key in feature.groups()
    ]
    binned_df = _with_peer_attributes(fact_df).select(inline(array(*group_value_pairs)))
    quartiles = {
        "low": Fraction(1, 4),
        "median": Fraction(1, 2),
        "high": Fraction(3, 4),
    }
    spread = greatest((col("high") - col("low")) / IQR_PER_STDDEV, lit(MIN_SPREAD))
    return (
        exact_percentiles(binned_df, ["group"], "value", quartiles)
        .filter(col("row_count") >= MIN_PEER_GROUP_SIZE)
        .select("group", "median", spread.alias("spread"))
    )


def score_trips(fact_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each trip with a robust z-score per feature, a combined score and the main reason.

    A null feature has a null z-score and doesn't contribute to the combined score.
    """
    trips = _with_peer_attributes(fact_df)
    baselines = stash(baselines)
    for feature in ANOMALY_FEATURES:
        z_score = lit(None)
        for group_key in feature.groups():
            group_z_score = (col(feature.name) - col("median")) / col("spread")
            trips = (
                lookup_join(trips.withColumn("group", group_key), baselines, ["group"])
                .withColumn(
                    f"{feature.name}_deviation", coalesce(z_score, group_z_score)
                )
                .drop(*baselines.columns)
            )
            z_score = col(f"{feature.name}_deviation")
    abs_z_scores = {
        f.name: coalesce(F.abs(f"{f.name}_deviation"), lit(0.0))
        for f in ANOMALY_FEATURES
    }
    score = sqrt(sum(z * z for z in abs_z_scores.values()))
    top_feature = greatest(
        *(struct(abs_z_scores[name], lit(name).alias("name")) for name in abs_z_scores)
    )
    return trips.select(
        "trip_id",
        "service_type",
        "pickup_datetime",
        *dict.fromkeys(feature.column for feature in ANOMALY_FEATURES),
        *(f"{name}_deviation" for name in abs_z_scores),
        score.alias("anomaly_score"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
        when(score > ANOMALY_THRESHOLD, top_feature["name"]).alias("main_reason"),
    )


def _with_peer_attributes(fact_df: DataFrame) -> DataFrame:
    column_exprs = {
        feature.name: feature.value for feature in ANOMALY_FEATURES
    } | PEER_ATTRIBUTES
    return fact_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
