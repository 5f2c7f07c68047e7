"""Graph of for-hire bases, with an edge wherever one base dispatches another's vehicle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, upper, when

from tripmill.operators.graphs import connected_components
from tripmill.sources.scratch import stash

# Matches a valid base number, ignoring case and space padding. There are at most 100,000 of them.
BASE_NUMBER_PATTERN = r"\A *[Bb][0-9]{5} *\z"


def build_affiliation_groups(fhv_trips: DataFrame) -> DataFrame:
    """Return each base with its connected component's lowest base number, size and dispatched trips."""
    dispatching_base = _normalize_base_number("dispatching_base_num")
    affiliated_base = _normalize_base_number("affiliated_base_number")
    edges = stash(
        fhv_trips.groupBy(
            dispatching_base.alias("source"), affiliated_base.alias("target")
        ).count()
    )
    nodes = (
        edges.selectExpr("stack(2, source, count, target, 0L) AS (node, dispatched)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("dispatched").alias("dispatched"))
    )
    members = stash(nodes.join(connected_components(nodes, edges), "node"))
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("dispatched").alias("group_trips"),
    )
    base_components = members.selectExpr("node AS base_num", "component")
    return base_components.join(component_stats, "component").drop("component")


def _normalize_base_number(column: str) -> Column:
    return when(col(column).rlike(BASE_NUMBER_PATTERN), upper(trim(column)))
