"""Graph algorithms on DataFrames: nodes have a `node` column, edges a `source` and a `target`.

Iterations checkpoint their state to shared storage, which truncates lineage and limits recomputation
after executor loss to one step. Edges must be pre-aggregated to one row per node pair. This bounds
skew: a hub has no more rows than there are nodes, regardless of its trip volume.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, when

from tripmill.functions.money import sum_or_zero
from tripmill.operators.joins import lookup_join
from tripmill.operators.ranking import share_of_total
from tripmill.operators.sizing import ensure_min_parallelism
from tripmill.operators.unions import union_by_name
from tripmill.sources.scratch import stash

ENDPOINT_COLUMNS = ("source", "target")
ITERATIONS_PER_JOB = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each node's PageRank `score`, weighting edges by `weight`. Scores sum to 1.

    Dangling nodes (no outgoing edges) distribute their score uniformly over all nodes. Iteration
    stops once the total absolute change in scores is within `tolerance`.
    """
    nodes, num_nodes = nodes.select("node"), nodes.count()
    if not num_nodes:
        return nodes.withColumn("score", lit(0.0))
    transitions = stash(
        edges.select(
            "source", "target", share_of_total("weight", "source").alias("share")
        )
    )
    source_nodes = transitions.selectExpr("source AS node", "true AS linked").distinct()
    total_mass = 1.0
    outgoing_mass = source_nodes.count() / num_nodes
    delta = 1.0
    state = nodes.withColumn("score", lit(1 / num_nodes))
    while delta > tolerance:
        scores = prev_scores = state.select(
            "node", (col("score") / total_mass).alias("score")
        )
        # Distribute teleport and dangling mass uniformly. Computed once per job, not per iteration.
        base_scores = nodes.withColumn(
            "score", lit((1 - damping * outgoing_mass / total_mass) / num_nodes)
        )
        for _ in range(ITERATIONS_PER_JOB):
            contributions = transitions.join(
                scores.withColumnRenamed("node", "source"), "source"
            ).selectExpr("target AS node", f"{damping}D * share * score AS score")
            scores = (
                contributions.union(base_scores)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        state = stash(
            union_by_name(
                [scores, prev_scores.withColumnRenamed("score", "before"), source_nodes]
            )
            .groupBy("node")
            .agg(*(F.max(name).alias(name) for name in ("score", "before", "linked")))
        )
        total_mass, outgoing_mass, delta = state.agg(
            F.sum("score"),
            sum_or_zero(when(col("linked"), col("score"))),
            F.sum(F.abs(col("score") - col("before"))),
        ).first()
    return state.select("node", (col("score") / total_mass).alias("score"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `cost` for each reachable pair of distinct nodes, with its fewest `hops`.

    Costs must be positive integers. Each iteration extends the newly improved paths by one hop,
    until convergence. `edges` is scanned several times, so it should be materialized.
    """
    # Shortest-path hops never exceed the edge count, so (cost, hops) packs into one sortable weight.
    scale = edges.count() + 1
    weighted_edges = edges.selectExpr(
        *ENDPOINT_COLUMNS, f"bigint(cost) * {scale} + 1 AS weight"
    )
    paths = weighted_edges.filter("source != target").withColumn("improved", lit(True))
    while not paths.filter("improved").isEmpty():
        # Prune edges superseded by a cheaper multi-hop path; they can't be on any shortest path.
        direct_paths = paths.filter(f"weight % {scale} = 1")
        next_hops = direct_paths.selectExpr(
            "source AS target", "target AS next", "weight AS step"
        )
        extended_paths = ensure_min_parallelism(paths.filter("improved")).join(
            next_hops, "target"
        )
        candidate_paths = extended_paths.selectExpr(
            "source", "next", "weight + step", "NULL"
        )
        paths = stash(
            paths.selectExpr(*ENDPOINT_COLUMNS, "weight", "weight AS known")
            .union(candidate_paths.filter("source != next"))
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.min("weight").alias("weight"), F.min("known").alias("known"))
            .selectExpr(
                *ENDPOINT_COLUMNS, "weight", "weight IS DISTINCT FROM known AS improved"
            )
        )
    return paths.selectExpr(
        *ENDPOINT_COLUMNS,
        f"weight div {scale} AS cost",
        f"int(weight % {scale}) AS hops",
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected `component`, treating edges as undirected.

    Uses randomized contraction: each iteration rehashes the nodes and maps each one to the
    minimum-hash node among itself and its neighbours. This shrinks any graph by a constant factor
    on average, so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    edges = stash(symmetric_edges.filter("source != target").distinct())
    mappings = [nodes.select("node", col("node").alias("component"))]
    for seed in count():
        if edges.isEmpty():
            break
        sort_keys = (
            expr(f"struct(xxhash64({endpoint}, {seed}), {endpoint} AS node)")
            for endpoint in ENDPOINT_COLUMNS
        )
        representative = F.min(least(*sort_keys))["node"].alias("component")
        mappings.append(
            stash(edges.groupBy(col("source").alias("node")).agg(representative))
        )
        for endpoint in ENDPOINT_COLUMNS:
            mapped_edges = lookup_join(
                edges.withColumnRenamed(endpoint, "node"),
                mappings[-1],
                ["node"],
                "inner",
            )
            edges = mapped_edges.withColumnRenamed("component", endpoint).select(
                *ENDPOINT_COLUMNS
            )
        edges = stash(edges.filter("source != target").distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels
