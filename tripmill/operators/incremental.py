"""Incremental updates to stored tables.

Each operation publishes a single atomic commit and is idempotent. Only files containing affected
rows are rewritten. When rows are matched by key, the key must determine the table's partition.
`rebalance` is passed to `Table.write` for the incoming rows.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmill.functions.times import TimeWindow
from tripmill.operators.joins import broadcast_if_small, is_broadcastable, salted_join
from tripmill.sources.scratch import stash
from tripmill.sources.tables import (
    Contents,
    TableMetadata,
    Partition,
    Table,
    get_source_files,
    partition_of,
)

Transform = Callable[[DataFrame], DataFrame]

# A partition is compacted once it has this many folders below this size.
COMPACTION_MIN_FOLDERS = 16
SMALL_FOLDER_BYTES = 128 * 1024 * 1024


def high_water_mark(table: Table) -> datetime | None:
    """Return the maximum value of the partitioning column, scanning only the latest partition."""
    stored = table.contents()
    partition_dates = stored.partitions - {None}
    if not partition_dates:
        return None
    return (
        table.read(stored.only({max(partition_dates)}))
        .agg(F.max(table.partitioning.column))
        .first()[0]
    )


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    notes: TableMetadata | None = None,
    rebalance: bool = True,
) -> set[Partition]:
    """Upsert `rows` on a unique key, replacing matched rows and inserting the rest.

    New columns are added to the table schema and are null in untouched rows. Unchanged rows don't
    trigger a file rewrite. Returns the partitions of `rows`.
    """
    return _merge_rows(
        table, rows, key, lambda existing_df, incoming_df: incoming_df, notes, rebalance
    )


def merge(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    choose: Transform,
    notes: TableMetadata | None = None,
    rebalance: bool = True,
) -> None:
    """Merge `rows` on a unique key, using `choose` to keep one row when the key already exists.

    Incoming rows that are discarded or unchanged don't trigger a file rewrite.
    """
    _merge_rows(
        table,
        rows,
        key,
        lambda existing_df, incoming_df: choose(existing_df.union(incoming_df)),
        notes,
        rebalance,
    )


def upsert_aggregates(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    aggregate: Transform,
    notes: TableMetadata,
) -> None:
    """Add aggregates to the stored totals by unique key. Use `notes` to prevent double counting."""
    stored = table.contents()
    incoming = table.write(rows)
    matches_df = _find_matching_keys(table, stored, incoming, key)
    matched_files = frozenset() if matches_df is None else get_source_files(matches_df)
    conflicting = incoming.only({partition_of(dirname(file)) for file in matched_files})

    def merge_totals(existing_df: DataFrame) -> DataFrame:
        return aggregate(
            existing_df.unionByName(table.read(conflicting), allowMissingColumns=True)
        )

    table.publish(
        _rewrite_files(
            table, stored + incoming - conflicting, matched_files, merge_totals
        ),
        notes,
    )


def delete_insert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    notes: TableMetadata | None = None,
) -> None:
    """Delete every stored row whose key occurs in `rows`, then insert all of `rows`.

    Duplicate keys are allowed on both sides. A key containing a null never matches.
    """
    stored = table.contents()
    incoming = table.write(rows)
    keys_df = table.read(incoming.only(stored.partitions)).select(*key).distinct()
    candidates = stored.only(incoming.partitions)
    matched_files = table.holding(
        candidates,
        lambda df: salted_join(df.select(*key, "_file"), keys_df, key, "left_semi"),
    )
    retained = _rewrite_files(
        table,
        stored,
        matched_files,
        lambda df: salted_join(df, keys_df, key, "left_anti"),
    )
    table.publish(retained + incoming, notes)


def replace_window(
    table: Table, rows: DataFrame, column: str, window: TimeWindow
) -> None:
    """Overwrite the stored rows whose `column` is in `window` with the `rows` in that window.

    Fully covered partitions are dropped without being read. Only boundary partitions are scanned.
    """
    if table.partitioning and table.partitioning.column != column:
        raise ValueError(f"{table.path} is not partitioned by {column}")
    in_window = window.holds(column)

    def exclude_window(df: DataFrame) -> DataFrame:
        return df.filter(~in_window | col(column).isNull())

    stored = table.contents()
    overlapping = table.overlapping(window)
    partition_dates = overlapping.partitions - {None}
    covered = overlapping.only(
        {day for day in partition_dates if window.covers(table.partitioning.span(day))}
    )
    matched_files = table.holding(
        overlapping - covered, lambda df: df.filter(in_window)
    )
    retained = _rewrite_files(table, stored - covered, matched_files, exclude_window)
    table.publish(retained + table.write(rows.filter(in_window)))


def compact(table: Table, crowd: int = COMPACTION_MIN_FOLDERS) -> None:
    """Compact the small folders in each partition with at least `crowd` of them. Data is unchanged.

    Every load adds a few late-arriving rows to many old partitions, so without compaction reads
    would get slower with each load. Large folders are never rewritten.
    """

    def select_fragmented(contents: Contents) -> Contents:
        folder_counts = Counter(map(partition_of, contents.folders))
        return contents.only(
            {partition for partition, count in folder_counts.items() if count >= crowd}
        )

    def rebalance_if_unpartitioned(rows: DataFrame) -> DataFrame:
        return rows if table.partitioning else rows.hint("rebalance")

    stored = table.contents()
    to_compact = select_fragmented(
        table.smaller_than(select_fragmented(stored), SMALL_FOLDER_BYTES)
    )
    if to_compact:
        table.publish(
            stored
            - to_compact
            + table.write(rebalance_if_unpartitioned(table.read(to_compact)))
        )


def refresh_derived(
    derived: Table,
    source: Table,
    transform: Transform,
    force_partitions: Collection[Partition] = (),
) -> set[Partition]:
    """Recompute the partitions of `derived` whose rows in `source` changed, and return them.

    Each derived partition must depend only on source rows from the same day or month. The last
    processed source version is recorded in the table metadata, so the next refresh catches up after
    a failure. Source partitions in `force_partitions` are always treated as changed.
    """
    last_version = derived.notes().get("source_version", 0)
    current_version = source.version()
    previous = source.contents(last_version)
    current = source.contents(current_version)
    source_partitions = {*previous.partitions, *current.partitions, *force_partitions}
    partition_map = {
        part: part and derived.partitioning.of_day(part) for part in source_partitions
    }
    changed_folders = current.folders ^ previous.folders | set(
        map(dirname, current.retired ^ previous.retired)
    )
    stale = {
        partition_map[part]
        for part in (*map(partition_of, changed_folders), *force_partitions)
    }
    if stale or not derived.exists():
        rows = transform(
            source.read(
                current.only(
                    {part for part in partition_map if partition_map[part] in stale}
                )
            )
        )
        derived.replace_partitions(rows, stale, {"source_version": current_version})
    return stale


def _find_matching_keys(
    table: Table, stored: Contents, incoming: Contents, key: Sequence[str]
) -> DataFrame | None:
    """Return stored keys found in `incoming`, with their `_file`, or None if no partitions overlap."""
    candidates = stored.only(incoming.partitions)
    if not candidates:
        return None
    # Rows in new partitions can't match. The rest are late-arriving rows, which are usually few.
    late_keys_df = table.read(incoming.only(stored.partitions)).select(*key)
    existing_keys_df = table.with_file(table.read(candidates)).select(*key, "_file")
    return existing_keys_df.join(broadcast_if_small(late_keys_df), [*key], "left_semi")


def _merge_rows(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    resolve_conflicts: Callable[[DataFrame, DataFrame], DataFrame],
    notes: TableMetadata | None,
    rebalance: bool,
) -> set[Partition]:
    """Merge `rows`, using `resolve_conflicts` to choose between existing and incoming matches.

    The initial join reads only the key columns. If the matched keys are small enough to broadcast,
    unchanged rows in rewritten files are copied without a shuffle.
    """
    stored = table.contents()
    incoming = table.write(rows, rebalance)
    result, key = stored + incoming, list(key)
    matches_df = _find_matching_keys(table, stored, incoming, key)
    if matches_df is not None and (
        matched_files := get_source_files(matches_df := stash(matches_df))
    ):
        can_broadcast = is_broadcastable(matches_df.select(*key))

        def join_on_key(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
            keys_df = keys_df.select(*key).hint(
                "broadcast" if can_broadcast else "merge"
            )
            return rows.join(keys_df, key, how).select(*rows.columns)

        conflicting = (result - stored).only(
            {partition_of(dirname(file)) for file in matched_files}
        )
        incoming_df = table.read(conflicting)
        existing_df = join_on_key(
            table.read_files(matched_files, result.schema), matches_df, "left_semi"
        )
        resolved_df = resolve_conflicts(
            existing_df, join_on_key(incoming_df, matches_df, "left_semi")
        )
        updates_df = stash(
            resolved_df.select(*incoming_df.columns).subtract(existing_df)
        )
        stale_files = get_source_files(join_on_key(matches_df, updates_df, "left_semi"))
        result = table.without(result - conflicting, stale_files)
        result += table.write(
            join_on_key(incoming_df, matches_df, "left_anti").union(updates_df)
        )
        if stale_files:
            unchanged_df = join_on_key(
                table.read_files(stale_files, result.schema), updates_df, "left_anti"
            )
            result += table.write(unchanged_df, rebalance=not can_broadcast)
    table.publish(result, notes)
    return incoming.partitions


def _rewrite_files(
    table: Table, stored: Contents, files: frozenset[str], transform: Transform
) -> Contents:
    """Rewrite `files` with `transform` applied and return the updated table contents."""
    if not files:
        return stored
    return table.without(stored, files) + table.write(
        transform(table.read_files(files, stored.schema))
    )
