"""Cluster pickup locations by hourly demand, e.g. into commuter and nightlife areas."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    map_from_entries,
    sqrt,
    struct,
    zip_with,
)

from tripmill.sources.scratch import stash

CLUSTERS = 4
MIN_TRIPS = 20

# K-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = range(10)


def build_hourly_profiles(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Build a `profile` of hourly pickup shares for each location with at least `min_trips` trips."""
    hourly_counts = (
        trips.dropna(subset=["pulocationid", "pickup_datetime"])
        .selectExpr("pulocationid AS location_id", "hour(pickup_datetime) AS hour")
        .groupBy("location_id", "hour")
        .count()
    )
    profile_expr = "transform(sequence(0, 23), hour -> coalesce(by_hour[hour], 0) / trips) AS profile"
    return (
        hourly_counts.groupBy("location_id")
        .agg(
            F.sum("count").alias("trips"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
        )
        .filter(col("trips") >= min_trips)
        .selectExpr("location_id", "trips", profile_expr)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Replace each `profile` with its k-means cluster ID and its distance to the centroid."""
    features_df = stash(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    num_clusters = min(num_clusters, features_df.select("profile").distinct().count())
    passthrough_cols = [name for name in profiles.columns if name != "profile"]
    if num_clusters < 2:
        return features_df.selectExpr(
            *passthrough_cols, "0 AS cluster_id", "0D AS centre_distance"
        )
    for seed in SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=300, tol=1e-9).fit(
            features_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    centroid = lit([centroid.tolist() for centroid in model.clusterCenters()])[
        col("prediction")
    ]
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return model.transform(features_df).select(
        *passthrough_cols,
        col("prediction").alias("cluster_id"),
        distance.alias("centre_distance")
    )
