"""Machine learning jobs. Each reads a directory of input tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmill.functions.times import TimeWindow, timestamp_ntz_literal
from tripmill.plans.learning import anomalies, trip_models
from tripmill.plans.learning.forecast import forecast_demand
from tripmill.plans.learning.tariffs import fit_tariffs
from tripmill.plans.learning.zone_clusters import (
    cluster_profiles,
    build_hourly_profiles,
)
from tripmill.plans.reports.demand import with_pickup_borough
from tripmill.plans.warehouse.staging import staged_trips
from tripmill.plans.warehouse.trips import derive_fact
from tripmill.sources.datasets import Dataset, Inputs, raw_trips
from tripmill.sources.scratch import stash

TRAINING_CUTOFF = date(2020, 7, 1)
DEMAND_HISTORY = TimeWindow.of_days(date(2019, 1, 1), date(2020, 12, 3))


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each service's standard tariff as a base fare plus per-mile and per-minute rates."""
    return fit_tariffs(raw_trips(Dataset(spark, data_dir)))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a trip duration model on features known at pickup, and score trips from `cutoff` on."""
    train_df, test_df = _train_test_split(
        Dataset(spark, data_dir), trip_models.DURATION_INPUT_COLUMNS, cutoff
    )
    return trip_models.predict_durations(
        trip_models.train_duration_model(train_df), test_df
    )


def generous_tip_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a classifier for card tips of at least 20% of the fare, and score trips from `cutoff` on."""
    train_df, test_df = _train_test_split(
        Dataset(spark, data_dir), trip_models.TIP_INPUT_COLUMNS, cutoff
    )
    return trip_models.predict_generous_tips(
        trip_models.train_tip_model(train_df), test_df
    )


def borough_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history: TimeWindow = DEMAND_HISTORY,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast each borough's daily yellow pickups from its history, alongside the actual counts."""
    data = Dataset(spark, data_dir)
    pickups = with_pickup_borough(raw_trips(data, ["yellow"]), data["taxi_zone_lookup"])
    return forecast_demand(pickups, history, horizon_days)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations by their hourly demand profiles."""
    return cluster_profiles(build_hourly_profiles(raw_trips(Dataset(spark, data_dir))))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for anomalous combinations of route, distance, duration and fare."""
    trips = stash(
        derive_fact(Dataset(spark, data_dir), anomalies.ANOMALY_INPUT_COLUMNS)
    )
    return anomalies.score_trips(trips, anomalies.fit_peer_baselines(trips))


def _train_test_split(
    data: Inputs, columns: Collection[str], cutoff: date
) -> list[DataFrame]:
    """Split trips into pickups before and from `cutoff`. Each raw row is shuffled for only one split."""
    staged_df = staged_trips(data)
    is_train = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    return [
        derive_fact(data, columns, staged_df.filter(condition))
        for condition in (is_train, ~is_train)
    ]
