"""Prune the windows of frequent min-hashes to avoid comparing all pairs of near-duplicates.

Near-duplicates share common shingles and differ in rare ones. An earlier window that contains all
the common shingles around a later one is its representative: in that context, the later window can
only be a better source for a probe that shares one of its rare shingles. It is therefore moved from
its min-hash group to one small group per bundle of rare shingles, where such probes still match it.
Shingles that are unique to one document, or common throughout a group, produce no candidate pairs
this way, so no rows are emitted for them on either side of the join.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from tripmill.llm.arrays import Ragged, run_starts
from tripmill.llm.bundles import ALL_BITS, BUNDLES_TYPE, bundled, with_shingle_ids
from tripmill.operators.joins import join_aggregates
from tripmill.sources.scratch import stash

# Approximate number of context shingles in each block of windows that a task prunes.
BLOCK_SHINGLES = 1 << 19

# At or below either threshold, comparing all pairs for a min-hash is cheaper than pruning.
PROBE_COUNT_THRESHOLD = 8
PARTNER_COUNT_THRESHOLD = 64

_WINDOW_COLUMNS = ["key", "doc_id", "center"]
_PROBE_COLUMNS = ["group", "bits", *_WINDOW_COLUMNS, "first", "last"]
_PARTNER_COLUMNS = ["group", "bits", *_WINDOW_COLUMNS, "stands_in"]
_PRUNED_SCHEMA = (
    "group long, key long, doc_id long, center int, spread long, blocks long, stands_in boolean, "
    f"rare {BUNDLES_TYPE}, common array<long>"
)
_OWN_GROUP_EXPR = f"struct(group, {ALL_BITS}L AS bits)"
_RARE_GROUPS_EXPR = (
    "transform(rare, x -> struct(xxhash64(group, x.bundle) AS group, x.bits AS bits))"
)


class PruningConfig(NamedTuple):
    """Parameters for selecting representative windows.

    A representative must contain the common shingles within `reach` of a window, allowing them to
    lie up to `drift` positions further out. A run can bridge a gap of at most `widest_gap` shingles
    in its source, and can always bridge one of `safe_gap`. The first `early` windows of a block are
    never pruned. Groups with more than `crowd` windows are pruned again.
    """

    reach: int
    drift: int
    safe_gap: int
    widest_gap: int
    early: int
    crowd: int


def unpruned_group_columns() -> dict[str, Column]:
    """Return the columns that make a window match every other window in its min-hash group."""
    return {
        "group": col("key"),
        "bits": lit(ALL_BITS).cast("long"),
        "stands_in": lit(False),
    }


def prune_groups(
    probes: DataFrame, partners: DataFrame, spans: DataFrame, config: PruningConfig
) -> tuple[DataFrame, DataFrame]:
    """Return probes and partners with a `group` join key, pruning large min-hash groups.

    Each probe matches every partner with the same `key`, or that partner's representative. Probes
    must be a subset of partners. `spans` provides the `hashes` of the surrounding shingles.
    Two rows in a group match if their `bits` overlap. `stands_in` flags the partners that
    represent other windows.
    """
    combined = partners.withColumn("probing", lit(False)).unionByName(
        probes.withColumn("probing", lit(True))
    )
    is_large = expr(
        f"count_if(probing) > {PROBE_COUNT_THRESHOLD} AND count_if(NOT probing) > {PARTNER_COUNT_THRESHOLD}"
    )
    key_stats = combined.groupBy("key").agg(
        is_large.alias("large"), F.max("probing").alias("sought")
    )
    combined = join_aggregates(
        combined, key_stats.filter("sought").drop("sought"), "key"
    )
    combined = stash(combined.withColumns(unpruned_group_columns()))
    probe_dfs = [combined.filter("probing AND NOT large").select(_PROBE_COLUMNS)]
    partner_dfs = [
        combined.filter("NOT probing AND NOT large").select(_PARTNER_COLUMNS)
    ]
    if not combined.filter("large").isEmpty():
        windows = stash(_with_context_shingles(combined.filter("large"), spans, config))
        for pass_probes, pass_partners in _pruning_passes(windows, config):
            probe_dfs.append(pass_probes.select(_PROBE_COLUMNS))
            partner_dfs.append(pass_partners.select(_PARTNER_COLUMNS))
    return reduce(DataFrame.union, probe_dfs), reduce(DataFrame.union, partner_dfs)


def _pruning_passes(
    windows: DataFrame, config: PruningConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Prune iteratively, yielding the probes and partners of the groups finalized in each pass."""
    partners = windows.withColumns(unpruned_group_columns())
    probes = partners.filter("probing")
    has_probes = True
    while True:
        pruned = stash(_prune_blocks(partners, config, has_probes))
        has_probes = False
        groups_expr = f"inline(nvl({_RARE_GROUPS_EXPR}, array({_OWN_GROUP_EXPR})))"
        regrouped_partners = stash(
            pruned.selectExpr(groups_expr, *_WINDOW_COLUMNS, "spread", "stands_in")
        )
        group_sizes = stash(
            regrouped_partners.groupBy("group", "key").agg(
                count("*").alias("size"), F.max("spread").alias("spread")
            )
        )
        # Prune large groups from multiple blocks again, as long as each pass halves their size.
        needs_pruning = (col("size") > config.crowd) & (
            2 * col("size") <= col("spread")
        )
        matched_probes = stash(
            _expand_probe_groups(probes, _shingles_common_to_all_blocks(pruned)).join(
                group_sizes, ["group", "key"]
            )
        )
        if matched_probes.filter(needs_pruning).isEmpty():
            yield matched_probes, regrouped_partners
            return

        large_groups = stash(
            matched_probes.filter(needs_pruning).select("group", "key").distinct()
        )
        yield matched_probes.filter(~needs_pruning), regrouped_partners.join(
            large_groups, ["group", "key"], "left_anti"
        )
        contexts = windows.join(large_groups, "key", "left_semi")
        members = regrouped_partners.join(large_groups, ["group", "key"]).groupBy(
            "group", *_WINDOW_COLUMNS
        )
        partners = stash(
            members.agg(F.max("stands_in").alias("stands_in")).join(
                contexts, _WINDOW_COLUMNS
            )
        )
        probes = stash(
            matched_probes.filter(needs_pruning)
            .select("group", *_WINDOW_COLUMNS)
            .distinct()
            .join(contexts, _WINDOW_COLUMNS)
        )


def _shingles_common_to_all_blocks(pruned: DataFrame) -> DataFrame:
    """Return the shingles `common` in every block of each `group`. No partner is keyed on them."""
    block_shingles = pruned.filter("common IS NOT NULL")
    exploded = block_shingles.filter("blocks > 1").select(
        "group", "blocks", explode("common").alias("name")
    )
    in_all_blocks = (
        exploded.groupBy("group", "blocks", "name").count().filter("count = blocks")
    )
    merged = in_all_blocks.groupBy("group").agg(collect_list("name").alias("common"))
    return stash(
        block_shingles.filter("blocks = 1").select("group", "common").union(merged)
    )


def _expand_probe_groups(probes: DataFrame, common_shingles: DataFrame) -> DataFrame:
    """Explode each probe into its own `group` and the rare-shingle groups a partner may be in."""
    joined = probes.join(common_shingles.hint("merge"), "group", "left")
    rare_bundles = arrow_udf(bundled, BUNDLES_TYPE)(
        expr("array_except(near, nvl(common, array()))")
    )
    groups_expr = f"inline(array_append({_RARE_GROUPS_EXPR}, {_OWN_GROUP_EXPR}))"
    return joined.withColumn("rare", rare_bundles).selectExpr(
        groups_expr, *_WINDOW_COLUMNS, "first", "last"
    )


def _with_context_shingles(
    windows: DataFrame, spans: DataFrame, config: PruningConfig
) -> DataFrame:
    """Deduplicate windows and add their `near` shingles, plus the margins `before` and `after`."""
    by_window = windows.repartition("doc_id").groupBy(*_WINDOW_COLUMNS, "first", "last")
    distinct_windows = by_window.agg(F.max("probing").alias("probing"))

    def slice_expr(name: str, start: str, end: str) -> str:
        start, end = (f"greatest({position} - low, 0)" for position in (start, end))
        return f"slice(hashes, {start} + 1, {end} - {start}) AS {name}"

    start = f"center - {config.reach}"
    end = f"greatest(center, last) + {config.reach + 1}"
    span_columns = "holder", "low", "high", "hashes"
    overlap = expr("doc_id = holder AND low <= last AND first <= high")
    matched_spans = spans.toDF(*span_columns).join(
        windows.hint("merge"), overlap, "left_semi"
    )
    encoded_spans = with_shingle_ids(stash(matched_spans.toDF(*spans.columns))).toDF(
        *span_columns
    )
    joined = distinct_windows.join(encoded_spans.hint("merge"), overlap)
    contexts = joined.selectExpr(
        *distinct_windows.columns,
        slice_expr("before", f"{start} - {config.drift}", start),
        slice_expr("near", start, end),
        slice_expr("after", end, f"{end} + {config.drift}"),
    )
    return contexts.withColumn("shingles", size("near") + 2 * config.drift)


def _prune_blocks(
    windows: DataFrame, config: PruningConfig, has_probes: bool
) -> DataFrame:
    """Split each group into blocks and prune each block independently.

    Windows that have a representative get their `rare` shingles, and one row per block lists the
    `common` shingles. `spread` is the size of the `group` if it spans multiple `blocks`, else 0.
    """

    def prune(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("center", "ascending")])
        # If all probes are in this block, a shingle found in only one window cannot form a pair.
        min_frequency = 2 if has_probes and not block["spread"][0].as_py() else 1
        is_representative, rare, common = _prune_block(block, config, min_frequency)
        is_representative = pa.array(is_representative | block["stands_in"].to_numpy())
        common = pa.array([common, *[None] * (len(block) - 1)], pa.list_(pa.int64()))
        columns = {
            name: block[name]
            for name in ("group", *_WINDOW_COLUMNS, "spread", "blocks")
        }
        return pa.table(
            columns
            | {"stands_in": is_representative, "rare": bundled(rare), "common": common}
        )

    num_blocks = ceil(F.sum("shingles") / BLOCK_SHINGLES)
    multi_block_size = when(num_blocks > 1, count("*")).otherwise(0)
    group_sizes = windows.groupBy("group").agg(
        num_blocks.alias("blocks"), multi_block_size.alias("spread")
    )
    block_id = pmod(xxhash64("group", "blocks", "doc_id", "center"), "blocks").alias(
        "block"
    )
    bucketed = join_aggregates(windows, group_sizes, "group").select(
        "group",
        block_id,
        *_WINDOW_COLUMNS,
        "spread",
        "blocks",
        "stands_in",
        "before",
        "near",
        "after",
    )
    by_block = bucketed.repartition("group", "block").groupBy("group", "block")
    return by_block.applyInArrow(prune, _PRUNED_SCHEMA)


class _Marks(NamedTuple):
    """A block's shingle occurrences: window `row`, ID `number`, position `place`, `near` flag."""

    row: np.ndarray
    number: np.ndarray
    place: np.ndarray
    near: np.ndarray

    def take(self, selector: np.ndarray) -> "_Marks":
        return _Marks(*(column[selector] for column in self))


def _prune_block(
    block: pa.Table, config: PruningConfig, min_frequency: int
) -> tuple[np.ndarray, pa.ListArray, np.ndarray]:
    """Return a mask of representatives, each window's rare shingles, and the common shingles.

    The list of rare shingles is null for windows that are not pruned.
    """
    occurrences, hashes = _encode_window_shingles(block, config)
    frequencies = np.bincount(occurrences.number)
    is_common = frequencies > max(isqrt(len(block)), config.early)
    common = occurrences.take(is_common[occurrences.number])
    common = common._replace(number=(np.cumsum(is_common) - 1)[common.number])
    representatives = _find_representatives(common, len(block), config)
    is_retained = representatives == np.arange(len(block))
    is_pairable = ~is_common & (frequencies >= min_frequency)
    rare = occurrences.take(
        is_pairable[occurrences.number]
        & occurrences.near
        & ~is_retained[occurrences.row]
    )
    offsets = np.searchsorted(rare.row, np.arange(len(block) + 1)).astype(np.int32)
    rare_shingles = pa.ListArray.from_arrays(
        offsets, hashes.take(rare.number), mask=pa.array(is_retained)
    )
    return (
        np.bincount(representatives, minlength=len(block)) > 1,
        rare_shingles,
        hashes.to_numpy()[is_common],
    )


def _encode_window_shingles(
    block: pa.Table, config: PruningConfig
) -> tuple[_Marks, pa.Array]:
    """Return each window's distinct shingles, `near` ones first, and the ID-to-hash dictionary."""
    lists = (block[name].combine_chunks() for name in ("near", "before", "after"))
    parts = [Ragged(part.values.to_numpy(), part.offsets.to_numpy()) for part in lists]
    rows = [part.owners() for part in parts]
    positions = [
        np.arange(len(row_ids)) - part.bounds[row_ids]
        for part, row_ids in zip(parts, rows)
    ]
    positions[1] -= parts[1].sizes()[rows[1]]
    positions[2] += parts[0].sizes()[rows[2]]
    encoded = pa.array(
        np.concatenate([part.values for part in parts])
    ).dictionary_encode()
    row_ids = np.concatenate(rows)
    shingle_ids = encoded.indices.to_numpy()
    is_near = np.arange(len(row_ids)) < len(rows[0])
    composite_keys = row_ids << 32 | shingle_ids
    order = np.argsort(composite_keys, kind="stable")
    is_first = np.zeros(len(row_ids), bool)
    is_first[order] = run_starts(composite_keys[order])
    return (
        _Marks(row_ids, shingle_ids, np.concatenate(positions), is_near).take(is_first),
        encoded.dictionary,
    )


def _find_representatives(
    occurrences: _Marks, num_windows: int, config: PruningConfig
) -> np.ndarray:
    """Return the index of each window's representative, or its own index if it has none.

    A representative is an earlier window that contains all its `near` shingles without wider gaps.
    """
    required = occurrences.take(occurrences.near)
    gap_widths = np.diff(required.place) - 1
    gaps_by_row = defaultdict(list)
    gap_indices = np.flatnonzero(
        (np.diff(required.row) == 0)
        & (gap_widths > 0)
        & (gap_widths <= config.widest_gap)
    )
    gap_columns = (
        required.row[gap_indices],
        required.number[gap_indices],
        required.number[gap_indices + 1],
        gap_widths[gap_indices],
    )
    for row, left, right, width in zip(*(column.tolist() for column in gap_columns)):
        gaps_by_row[row].append((left, right, max(width, config.safe_gap)))

    order = np.argsort(occurrences.row, kind="stable")
    offsets = np.searchsorted(occurrences.row[order], np.arange(num_windows + 1))

    @cache
    def get_positions(row: int) -> dict[int, int]:
        indices = order[offsets[row] : offsets[row + 1]]
        return dict(
            zip(
                occurrences.number[indices].tolist(),
                occurrences.place[indices].tolist(),
            )
        )

    def satisfies_gap_limits(candidate: int, row: int) -> bool:
        return all(
            0 < get_positions(candidate)[b] - get_positions(candidate)[a] <= max_gap + 1
            for a, b, max_gap in gaps_by_row[row]
        )

    retained = []
    representatives = []
    missing_bits = [~bitset for bitset in _to_bitsets(occurrences, num_windows)]
    for row, required_bits in enumerate(_to_bitsets(required, num_windows)):
        matches = (
            candidate
            for candidate in retained
            if not required_bits & missing_bits[candidate]
            and satisfies_gap_limits(candidate, row)
        )
        representatives.append(row if row < config.early else next(matches, row))
        if representatives[row] == row:
            retained.append(row)
    return np.array(representatives)


def _to_bitsets(occurrences: _Marks, num_windows: int) -> list[int]:
    """Encode each window's shingle IDs as an integer bitset."""
    membership = np.zeros((num_windows, occurrences.number.max(initial=0) + 1), bool)
    membership[occurrences.row, occurrences.number] = True
    return [
        int.from_bytes(row, "little")
        for row in np.packbits(membership, 1, bitorder="little")
    ]
