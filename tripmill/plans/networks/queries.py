"""Graph analysis jobs. Each reads a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.networks import bases, zones
from tripmill.sources.datasets import Dataset, raw_trips


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the passenger flow graph."""
    data = Dataset(spark, data_dir)
    return zones.compute_zone_pagerank(raw_trips(data), data["taxi_zone_lookup"])


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shortest-path travel times between zones, including pairs with no direct trips."""
    data = Dataset(spark, data_dir)
    return zones.find_fastest_paths(raw_trips(data), data["taxi_zone_lookup"])


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group for-hire bases that share vehicles, directly or transitively."""
    return bases.build_affiliation_groups(Dataset(spark, data_dir)["fhv_tripdata"])
