import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from tests.support import at, collect_sorted_rows, run_sql, sql_rows, table_frame
from tripmill.functions.times import TimeWindow
from tripmill.plans.learning import anomalies, queries, sql
from tripmill.plans.learning.forecast import forecast_demand
from tripmill.plans.learning.tariffs import fit_tariffs
from tripmill.plans.learning.zone_clusters import cluster_profiles
from tripmill.plans.warehouse.trips import derive_fact
from tripmill.sources.datasets import Dataset, create_literal_df, raw_trips


def test_tariffs_match_numpy_least_squares(spark, sample_dir):
    expected = []
    training = run_sql(sql.STANDARD_RATE_TRIPS, sample_dir).to_pandas()
    for taxi_type, trips in training.groupby("taxi_type"):
        coefficients, (rss,), *_ = np.linalg.lstsq(
            trips[["base", "miles", "duration"]], trips.fare
        )
        fit_stats = map(pytest.approx, [*coefficients, np.sqrt(rss / len(trips))])
        expected.append((taxi_type, len(trips), *fit_stats))
    assert collect_sorted_rows(queries.fare_model(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "rides", [[(1, 5)], [(0.1, 3), (0.1, 9)], [(0.1, 1), (0.3, 3), (0.7, 7)]]
)
def test_tariff_is_null_for_collinear_features(spark, rides):
    trips = [
        {
            "ratecodeid": 1,
            "fare_amount": 3.0 + minutes,
            "trip_distance": miles,
            "tpep_pickup_datetime": at("2020-01-01"),
            "tpep_dropoff_datetime": at("2020-01-01") + timedelta(minutes=minutes),
        }
        for miles, minutes in rides * 3
    ]
    data = {"yellow_tripdata": table_frame(spark, "yellow_tripdata", trips)}
    tariffs = fit_tariffs(raw_trips(data, ["yellow"]))
    assert collect_sorted_rows(tariffs) == [("yellow", len(trips), *[None] * 4)]


def test_duration_model_scores_every_plausible_holdout_trip(spark, data_dir):
    scored = collect_sorted_rows(queries.trip_duration_model(spark, data_dir))
    assert [row[:2] for row in scored] == sql_rows(sql.LATER_DURATIONS, data_dir)
    assert all(0 <= minutes <= 180 for *_, minutes in scored)


def test_duration_model_mae_is_under_half_of_constant_baseline(spark, sample_dir):
    scored = queries.trip_duration_model(spark, sample_dir).toPandas()
    mae = (scored.predicted_minutes - scored.actual_minutes).abs().mean()
    assert (
        mae
        < 0.5 * (scored.actual_minutes - scored.actual_minutes.median()).abs().mean()
    )


def test_tip_model_scores_every_holdout_card_trip(spark, data_dir):
    scored = collect_sorted_rows(queries.generous_tip_model(spark, data_dir))
    assert [row[:2] for row in scored] == sql_rows(sql.LATER_TIPS, data_dir)
    assert all(0 <= probability <= 1 for *_, probability in scored)


def test_tip_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored = queries.generous_tip_model(spark, sample_dir).toPandas()
    mean_rank = scored.probability.rank()[scored.generous].mean()
    roc_auc = (mean_rank - (scored.generous.sum() + 1) / 2) / (~scored.generous).sum()
    assert roc_auc > 0.7
    assert scored.probability.mean() == pytest.approx(scored.generous.mean(), abs=0.03)


@pytest.mark.parametrize(
    "query", [queries.trip_duration_model, queries.generous_tip_model]
)
def test_prediction_is_constant_without_training_data(spark, odd_dir, query):
    scored = query(spark, odd_dir, cutoff=date(1900, 1, 1))
    assert len({row[-1] for row in scored.collect()}) == 1


def test_forecast_covers_each_borough_and_beats_seasonal_naive_baseline(
    spark, data_dir
):
    demand = {
        (name, day): trips for name, day, trips in sql_rows(sql.DAILY_DEMAND, data_dir)
    }
    cutoff = date(2020, 12, 4)
    boroughs = sorted({borough for borough, day in demand if day < cutoff})
    expected_keys = [
        (borough, cutoff + timedelta(n)) for borough in boroughs for n in range(28)
    ]

    forecast = collect_sorted_rows(queries.borough_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (*key, demand.get(key, 0)) for key in expected_keys
    ]
    assert all(row[3] >= 0 for row in forecast)
    if sum(row[2] for row in forecast) >= 500:
        naive_keys = [
            (name, cutoff + timedelta(n % 7 - 7))
            for name in boroughs
            for n in range(28)
        ]
        naive_error = sum(
            abs(row[2] - demand.get(key, 0)) for row, key in zip(forecast, naive_keys)
        )
        assert sum(abs(row[2] - row[3]) for row in forecast) < naive_error


def test_forecast_does_not_leak_future_data(spark):
    history = TimeWindow.of_days(date(2020, 1, 1), date(2020, 1, 28))
    training = [("North", at("2020-01-01") + timedelta(n)) for n in range(28)]
    holdout = [("North", at("2020-01-29"))] * 50 + [("New", at("2020-01-29"))]
    schema = "pickup_borough string, pickup_datetime timestamp_ntz"
    forecast = forecast_demand(
        create_literal_df(spark, training + holdout, schema), history, 1
    )
    assert collect_sorted_rows(forecast) == [
        ("North", date(2020, 1, 29), 50, pytest.approx(1))
    ]


@pytest.mark.parametrize(
    "trips_on_day, expected",
    [
        ("if(id = 50, 100000, 400)", 400),
        ("if(id < 49, 400, 100)", 100),
        ("if(id < 49, 400, 0)", 0),
    ],
    ids=["flood of copies", "slump", "standstill"],
)
def test_forecast_ignores_spikes_but_tracks_level_shifts(spark, trips_on_day, expected):
    pickups = spark.range(56).selectExpr(
        "'North' AS pickup_borough",
        "TIMESTAMP_NTZ '2020-01-01' + INTERVAL 1 DAY * id AS pickup_datetime",
        f"explode(array_repeat(1, {trips_on_day}))",
    )
    history = TimeWindow.of_days(date(2020, 1, 1), date(2020, 2, 25))
    forecast = collect_sorted_rows(
        forecast_demand(pickups, history, 7), "forecast_trips"
    )
    assert [trips for (trips,) in forecast] == pytest.approx([expected] * 7, abs=2)


def test_zone_clusters_converge_and_reduce_variance(spark, sample_dir):
    counts = (
        run_sql(sql.PICKUP_HOURS, sample_dir)
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20].sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    clusters = (
        queries.zone_profile_clusters(spark, sample_dir)
        .toPandas()
        .sort_values("location_id")
    )
    assert list(clusters.location_id) == list(counts.index)
    assert list(clusters.trips) == list(counts.sum(axis=1))
    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters.cluster_id == n].mean(axis=0) for n in range(4)]
    )
    min_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1)
    assert list(clusters.centre_distance) == pytest.approx(list(min_distances))
    assert (min_distances**2).sum() < 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, shapes):
    rows = list(
        enumerate([float(value), 1.0] for value in range(shapes) for _ in range(5))
    )
    clusters = collect_sorted_rows(
        cluster_profiles(
            create_literal_df(spark, rows, "id int, profile array<double>")
        )
    )
    assert {row[1:] for row in clusters} == {
        (cluster_id, 0.0) for cluster_id in range(shapes)
    }


@pytest.mark.parametrize(
    "column", ["trip_distance", "trip_duration_minutes", "fare_amount"]
)
def test_injected_anomalies_are_detected(spark, sample_dir, column):
    trips = derive_fact(Dataset(spark, sample_dir), anomalies.ANOMALY_INPUT_COLUMNS)
    is_typical = "trip_distance BETWEEN 1 AND 3 AND trip_duration_minutes > 4 AND fare_amount > 5"
    ids = [row[0] for row in collect_sorted_rows(trips.where(is_typical), "trip_id")]
    is_injected = col("trip_id").isin(random.Random(1).sample(ids, 100))
    perturbed_trips = trips.withColumn(
        column, when(is_injected, 8).otherwise(1) * trips[column]
    )

    scored = anomalies.score_trips(
        perturbed_trips, anomalies.fit_peer_baselines(perturbed_trips)
    )
    flag_rates = dict(
        collect_sorted_rows(
            scored.groupBy(is_injected).agg(avg(col("is_anomaly").cast("int")))
        )
    )
    assert flag_rates[True] > 0.8 and flag_rates[False] < 0.05


def test_every_trip_has_finite_anomaly_score(spark, data_dir):
    scores = collect_sorted_rows(
        queries.trip_anomaly_scores(spark, data_dir), "trip_id", "anomaly_score"
    )
    assert [row[:1] for row in scores] == sql_rows(sql.TRIP_IDS, data_dir)
    assert all(0 <= score < float("inf") for _, score in scores)
