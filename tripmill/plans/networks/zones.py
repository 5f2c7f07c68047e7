"""Graph analytics on the zone network. One aggregation reduces the trips to a small edge list."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripmill.functions.times import whole_seconds_between
from tripmill.operators.graphs import pagerank, shortest_paths
from tripmill.operators.joins import lookup_join
from tripmill.operators.ranking import exact_percentiles
from tripmill.sources.scratch import stash

# Durations outside this range are more likely meter errors than real travel times.
VALID_DURATION_RANGE_SECONDS = (60, 10_800)


def compute_zone_pagerank(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Compute each zone's PageRank in the trip graph and its inbound and outbound trip counts."""
    interzone_trips = _filter_interzone_trips(trips, zone_lookup)
    edges = stash(
        interzone_trips.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    nodes = zone_lookup.selectExpr("locationid AS node", "zone")
    trip_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, came, went)"
        )
        .groupBy("node")
        .agg(F.sum("came").alias("trips_in"), F.sum("went").alias("trips_out"))
    )
    return (
        nodes.join(pagerank(nodes, edges), "node")
        .join(trip_counts, "node", "left")
        .fillna(0, ["trips_in", "trips_out"])
        .withColumnRenamed("node", "location_id")
    )


def find_fastest_paths(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Find the fastest paths between zones, weighting each observed route by median duration."""
    seconds = whole_seconds_between("pickup_datetime", "dropoff_datetime")
    with_duration = _filter_interzone_trips(trips, zone_lookup).withColumn(
        "seconds", seconds
    )
    valid_trips = with_duration.filter(
        col("seconds").between(*VALID_DURATION_RANGE_SECONDS)
    )
    edge_key = ["source", "target"]
    edges = stash(
        exact_percentiles(valid_trips, edge_key, "seconds", {"cost": Fraction(1, 2)})
    )
    direct_routes = edges.selectExpr(*edge_key, "cost AS direct_seconds")
    return (
        shortest_paths(edges)
        .join(direct_routes, edge_key, "left")
        .selectExpr(
            "source AS from_location_id",
            "target AS to_location_id",
            "cost AS best_seconds",
            "hops AS legs",
            "direct_seconds",
        )
    )


def _filter_interzone_trips(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    trips = trips.withColumnsRenamed(
        {"pulocationid": "source", "dolocationid": "target"}
    )
    for endpoint in ("source", "target"):
        known_zones = zone_lookup.select(col("locationid").alias(endpoint))
        trips = lookup_join(trips, known_zones, [endpoint], "left_semi")
    return trips.filter("source != target")
