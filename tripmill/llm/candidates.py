"""Near-duplicate clustering from hash buckets, without enumerating the pairs in a bucket.

Buckets are merged into groups, so an item's payload is shuffled once per group rather than once per
bucket. A group too large for one task is split into blocks, and each task compares one tile of at
most two blocks. A tile emits each item's component root, so its output is no larger than its input.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tripmill.llm.arrays import run_starts
from tripmill.operators.graphs import connected_components
from tripmill.operators.joins import lookup_join, join_aggregates
from tripmill.sources.scratch import stash

# Maximum number of cells in a membership matrix. Counts up to this limit are exact in float32.
_MATRIX_CELLS = 1 << 22


def candidate_groups(entries: DataFrame) -> DataFrame:
    """Return (`group`, `id`) rows such that any two items that collide in a bucket share a group.

    Each entry has an `id`, a `bucket` and a `home` flag, which is false if the item only probes the
    bucket. A bucket is assigned to the group of its best-connected item, whose ID is the group ID.
    This groups near duplicates around their most representative member.
    """
    sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.max("home").alias("held")
    )
    collisions = join_aggregates(
        entries.hint("merge"), sizes.filter("size > 1 AND held"), "bucket"
    )
    connectivity = F.sum("size").over(Window.partitionBy("id"))
    members = stash(collisions.select("id", "bucket", connectivity.alias("reach")))
    leader = F.min(struct(-col("reach"), "id"))["id"]
    leaders = members.groupBy("bucket").agg(leader.alias("group"))
    return join_aggregates(members, leaders, "bucket").select("group", "id").distinct()


def block_counts(
    members: DataFrame, block_fraction: Column, name: str = "blocks"
) -> DataFrame:
    """Count the blocks each `group` needs when each member occupies `block_fraction` of a block."""
    return members.groupBy("group").agg(
        ceil(F.sum(block_fraction)).cast("int").alias(name)
    )


def assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("id"), col(num_blocks_col)).cast("int")


def all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of sets using membership matrix products."""
    sizes = [len(members) for members in sets]
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_start = run_starts(values[order])
    is_shared = ~(is_start & np.roll(is_start, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_start[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    width = columns.max(initial=-1) + 1
    chunk_size = _MATRIX_CELLS // len(sets)
    for offset in range(0, width, chunk_size):
        chunk = slice(*np.searchsorted(columns, [offset, offset + chunk_size]))
        membership = np.zeros((len(sets), min(chunk_size, width - offset)), np.float32)
        membership[rows[chunk], columns[chunk] - offset] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def local_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def resolve_components(links: DataFrame) -> DataFrame:
    """Map each `id` to the `smallest` ID in its component, given its materialized `root` per tile.

    Every root must also appear as an `id`. Contracting each ID into its smallest root leaves few
    edges, which keeps the connected components step cheap.
    """
    parents = stash(links.groupBy("id").agg(F.min("root").alias("node")))
    edges = lookup_join(
        links.select("id", "root"), parents.toDF("id", "source"), ["id"]
    )
    edges = lookup_join(edges, parents.toDF("root", "target"), ["root"])
    components = connected_components(parents.select("node").distinct(), edges)
    labels = join_aggregates(parents, components, "node")
    min_ids = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    return join_aggregates(labels, min_ids, "component").select("id", "smallest")
