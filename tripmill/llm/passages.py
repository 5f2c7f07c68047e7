"""Detect exact and near-duplicate passages across documents using compact windows.

Texts are tokenized into word shingles. For each of several hash functions, a text is reduced to its
compact windows, and each window is paired with the first window in the corpus that has the same
min-hash. An interval join finds candidate spans that enough hash functions align with the same
source location. Candidates are then verified against the actual shingles.

Pairing with only the first window avoids a quadratic blowup for passages shared by millions of
documents. However, that window may share just a phrase and mask a longer match between two later
windows. Min-hashes with unmatched windows are therefore resolved exactly, by fingerprinting the
word n-grams that their windows cover. Windows that could still contain a near duplicate are then
joined with earlier windows of the same min-hash, in tiles of bounded size. Large groups of near
duplicates are pruned to a few representatives; the other members are compared only with windows
that share one of their edits.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.functions import quoted
from tripmill.llm.alignment import similar_spans
from tripmill.llm.arrays import Ragged, run_starts, mix64
from tripmill.llm.bundles import explode_shingles
from tripmill.llm.candidates import block_counts, all_block_ids, assign_block
from tripmill.llm.columns import unused_column_name
from tripmill.llm.compact_windows import compact_windows
from tripmill.llm.stand_ins import PruningConfig, prune_groups, unpruned_group_columns
from tripmill.llm.words import (
    select_texts_with_id,
    shingles,
    split_words,
    chunk_text_batches,
)
from tripmill.operators.joins import broadcast_if_small, join_aggregates
from tripmill.session import session_setting
from tripmill.sources.scratch import stash

# Maximum offset difference, in words, for windows to align with the same source location.
MAX_DRIFT = 16

# Target number of windows per block. A tile joins two blocks of the same group.
WINDOWS_PER_BLOCK = 256

# Windows per min-hash to try before the full join. These resolve most heavily duplicated passages.
EARLY_PARTNERS = 8

# Target size of the Arrow batches sent to Python. Several copies of each batch are held off-heap.
BATCH_BYTES = 1 << 21

# Span bounds are shingle indices, inclusive at both ends.
_MATCH_SCHEMA = (
    "doc_id long, first int, last int, source_id long, source_first int, source_last int, "
    "similarity double, verbatim boolean"
)


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for duplicate passage detection.

    A passage needs at least `min_words` words and a shingle similarity to its source of at least
    `threshold`. A span becomes a candidate for verification if `min_votes` of the `hashes` hash
    functions align it with the same source location.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 4
    min_votes: int = 2

    def __post_init__(self) -> None:
        if (
            self.min_words <= self.shingle_words
            or not 1 <= self.min_votes <= self.hashes
        ):
            raise ValueError(
                "passages must be longer than shingles, and votes at most the hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> float:
        """Minimum intersection size for two sets of `width` shingles to reach the threshold."""
        return 2 * self.threshold / (1 + self.threshold) * self.width


def find_duplicate_passages(
    docs: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the passages that each document shares with a source document of a smaller id.

    Each row has `doc_id`, `start_word` and `end_word`, the same three columns for the source, and
    the Jaccard `similarity` of the two spans. Word indices are zero-based and end-exclusive. Words
    are split on ASCII whitespace, with A to Z lowercased. Every sequence of `min_words` words that
    appears verbatim in an earlier document is covered by a passage. Near duplicates are found with
    high probability.

    Repeats within one document aren't reported. Null and short texts have no passages. Duplicate
    rows count once, rows without an id are dropped, and other columns are ignored.
    """
    texts = select_texts_with_id(docs)
    with _bounded_resources(docs.sparkSession):
        shared_windows = stash(
            _filter_shared_keys(stash(_build_windows(texts, config)))
        )
        verified = stash(
            _verify_candidates(
                texts,
                stash(_find_candidates(_pair_with_source(shared_windows), config)),
                config,
            )
        )
        matches = verified.union(
            stash(_resolve_exact_matches(texts, shared_windows, verified, config))
        )
        matches = _add_missed_near_duplicates(texts, shared_windows, matches, config)
    return _drop_contained_matches(matches).select(
        "doc_id",
        col("first").alias("start_word"),
        (col("last") + config.shingle_words).alias("end_word"),
        col("source_id").alias("source_doc_id"),
        col("source_first").alias("source_start_word"),
        (col("source_last") + config.shingle_words).alias("source_end_word"),
        "similarity",
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove each passage and its trailing whitespace from `text`.

    All rows are returned, and source documents keep their copy of the passage.
    """

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = texts.to_pylist()
        for row in np.flatnonzero(spans.is_valid()):
            text_bytes = np.frombuffer((results[row] or "").encode(), np.uint8)
            word_starts = np.append(
                split_words(texts.slice(row, 1)).starts - 1, len(text_bytes)
            )
            keep_mask = np.ones(len(text_bytes), bool)
            for span in spans[row].as_py():
                keep_mask[slice(*word_starts.take(span, mode="clip"))] = False
            results[row] = results[row] and text_bytes[keep_mask].tobytes().decode()
        return pa.array(results, pa.string())

    spans_col = unused_column_name(docs, "spans")
    spans_agg = collect_set(array("start_word", "end_word")).alias(spans_col)
    spans_by_doc = broadcast_if_small(stash(passages.groupBy("doc_id").agg(spans_agg)))
    cleaned = docs.join(spans_by_doc, "doc_id", "left").withColumn(
        "text", remove_spans("text", spans_col)
    )
    return cleaned.select(*map(quoted, docs.columns))


@contextmanager
def _bounded_resources(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, enable shuffle cleanup and allow shuffled hash joins.

    Each step materializes its result, so earlier shuffle files are not needed. A join skips its
    sort if no partition of its smaller side exceeds the advisory partition size.
    """
    advisory_partition_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_partition_size,
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(session_setting(spark, name, value))
        yield


def _build_windows(texts: DataFrame, config: SearchConfig) -> DataFrame:
    """Build the compact windows of each text under every hash function.

    `key` is the min-hash, adjusted so that `key % config.hashes` identifies the hash function.
    Minimum-length passages with that min-hash start between `first` and `last` and contain
    `center`.
    """

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            tokens, bounds = shingles(chunk["text"], config.shingle_words)
            for hash_index in range(config.hashes):
                hashes = mix64(tokens + np.uint64(hash_index))
                center, first, last = _start_ranges(
                    Ragged(hashes, bounds), config.width
                )
                row = np.searchsorted(bounds, center, side="right") - 1
                key = (hashes[center] >> 2).astype(np.int64)
                positions = (
                    (pos - bounds[row]).astype(np.int32)
                    for pos in (center, first, last)
                )
                yield pa.record_batch(
                    [
                        key - key % config.hashes + hash_index,
                        chunk["doc_id"].take(row),
                        *positions,
                    ],
                    ["key", "doc_id", "center", "first", "last"],
                )

    return texts.mapInArrow(
        build_batches, "key long, doc_id long, center int, first int, last int"
    )


def _start_ranges(
    hashes: Ragged, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's center and the first and last start of a `width`-shingle span in it.

    Adjacent windows with the same min-hash, such as those of a repeated line, are merged.
    """
    windows = compact_windows(hashes, width)
    center, left, right = np.array(windows)[:, np.argsort(windows.center)]
    first = np.maximum(left, center - width + 1)
    last = np.minimum(center, right - width + 1)
    is_group_start = run_starts(hashes.values[center]) | (first != np.roll(last, 1) + 1)
    return (
        center[is_group_start],
        first[is_group_start],
        last[np.roll(is_group_start, -1)],
    )


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs in multiple documents, adding the smallest id as `source_id`."""
    id_bounds = df.groupBy("key").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest_id")
    )
    shared_keys = id_bounds.where("source_id < latest_id").drop("latest_id")
    return join_aggregates(df, shared_keys, "key")


def _pair_with_source(df: DataFrame) -> DataFrame:
    """Return the rows of later documents with the `offset` from their `center` to the source's."""
    anchors = (
        df.where("doc_id = source_id")
        .groupBy("key")
        .agg(F.min("center").alias("anchor"))
    )
    pairs = join_aggregates(df.where("doc_id > source_id"), anchors, "key")
    return pairs.withColumn("offset", col("anchor") - col("center"))


def _find_candidates(
    pairs: DataFrame, config: SearchConfig, is_representative: Column | bool = False
) -> DataFrame:
    """Find spans that enough hash functions align with the same source span (the interval join).

    Windows of one hash function never overlap, so a sweep line can count open intervals as votes.
    A representative's span is flagged with `trim`, because the windows it represents may match
    only part of it.
    """
    trim = lit(is_representative).alias("trim")
    intervals = pairs.select("doc_id", "source_id", "first", "last", "offset", trim)
    by_offset = Window.partitionBy("doc_id", "source_id").orderBy("offset")
    exceeds_drift = (
        col("offset") - lag("offset").over(by_offset) > MAX_DRIFT
    ).eqNullSafe(True)
    aligned = intervals.withColumn(
        "place", F.sum(exceeds_drift.cast("int")).over(by_offset)
    )

    alignment_keys = "doc_id", "source_id", "place"
    endpoints_expr = "stack(2, first, 1, last + 1, -1) AS (at, step)"
    events = aligned.selectExpr(*alignment_keys, "offset", "trim", endpoints_expr)
    by_position = Window.partitionBy(*alignment_keys).orderBy(
        "at", desc("step"), "offset"
    )
    cumulative = by_position.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vote_counts = events.withColumn("votes", F.sum("step").over(cumulative))
    qualifying_events = vote_counts.where(
        f"greatest(votes, votes - step) >= {config.min_votes}"
    )
    # Merge across short gaps in the votes, since the passages on either side still overlap.
    gap = col("at") - lag("at").over(by_position)
    is_span_start = expr(f"step = 1 AND votes = {config.min_votes}") & (
        gap > config.min_words
    )
    span_events = qualifying_events.withColumn(
        "stretch", count_if(is_span_start).over(cumulative)
    )
    first = F.min("at")
    last = F.max("at") + config.width - 2
    spans = span_events.groupBy(*alignment_keys, "stretch").agg(
        first.alias("first"),
        last.alias("last"),
        greatest(first + F.min("offset"), lit(0)).alias("source_first"),
        (last + F.max("offset")).alias("source_last"),
        F.max("trim").alias("trim"),
    )
    return spans.drop("place", "stretch")


def _read_spans(texts: DataFrame, spans: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct span with the `hashes` of the word n-grams that start within it."""
    schema = StructType.fromDDL("doc_id long, first int, last int, hashes array<long>")
    arrow_schema = to_arrow_schema(schema)

    def extract_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            doc_hashes = shingles(chunk["text"], ngram_size).rows()
            docs = zip(
                chunk["doc_id"].to_pylist(), chunk["spans"].to_pylist(), doc_hashes
            )
            rows = [
                (doc_id, first, last, hashes[first : last + 1].view(np.int64))
                for doc_id, doc_spans, hashes in docs
                for first, last in doc_spans
            ]
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_set(array("first", "last")).alias("spans")
    )
    return stash(
        texts.join(spans_by_doc.hint("merge"), "doc_id").mapInArrow(
            extract_hashes, schema
        )
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, config: SearchConfig
) -> DataFrame:
    """Compare each candidate's shingles with its source's and return the matches.

    Overlapping spans are merged so that their shingles are read and stored only once.
    """
    schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

    def to_ragged(lists: pa.ListArray) -> Ragged:
        return Ragged(lists.values.to_numpy(), lists.offsets.to_numpy())

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hash_arrays = to_ragged(batch["ours"]), to_ragged(batch["theirs"])
            trim = batch["trim"].to_numpy(zero_copy_only=False)
            matches = similar_spans(
                *hash_arrays, config.width, config.min_shared, config.threshold, trim
            )
            locations = (
                column.to_numpy()[matches.pair] for column in batch.columns[:4]
            )
            doc_id, first, source_id, source_first = locations
            doc_span = doc_id, first + matches.first, first + matches.last
            source_span = (
                source_id,
                source_first + matches.source_first,
                source_first + matches.source_last,
            )
            yield pa.record_batch(
                [*doc_span, *source_span, matches.similarity, matches.verbatim],
                schema=schema,
            )

    doc_cols = ["doc_id", "first", "last"]
    source_cols = ["source_id", "source_first", "source_last"]
    spans = _ranges_with_min_coverage(
        candidates.select(doc_cols).union(candidates.select(source_cols)).distinct(), 1
    )
    span_hashes = _read_spans(texts, spans, config.shingle_words).toDF(
        "holder", "low", "high", "hashes"
    )

    def join_hashes(
        df: DataFrame, output_col: str, id_col: str, first_col: str, last_col: str
    ) -> DataFrame:
        is_contained = expr(
            f"{id_col} = holder AND low <= {first_col} AND {last_col} <= high"
        )
        slice_expr = f"slice(hashes, {first_col} - low + 1, {last_col} - {first_col} + 1) AS {output_col}"
        return df.join(span_hashes.hint("merge"), is_contained).selectExpr(
            *df.columns, slice_expr
        )

    with_hashes = join_hashes(
        join_hashes(candidates, "theirs", *source_cols), "ours", *doc_cols
    )
    pairs = with_hashes.select(
        "doc_id", "first", "source_id", "source_first", "ours", "theirs", "trim"
    )
    return pairs.mapInArrow(verify_batches, _MATCH_SCHEMA)


def _dense_chains(
    prefix_counts: np.ndarray, config: SearchConfig
) -> Iterator[np.ndarray]:
    """Group overlapping spans that have enough shared shingles into chains.

    `prefix_counts[i]` is the number of shared shingles before position `i`.
    """
    is_dense = (
        prefix_counts[config.width :] - prefix_counts[: -config.width]
        >= config.min_shared
    )
    spans = np.flatnonzero(np.diff(is_dense, prepend=False, append=False)).reshape(
        -1, 2
    )
    spans[:, 1] += config.width - 1
    return filter(
        len, np.split(spans, np.flatnonzero(spans[1:, 0] > spans[:-1, 1]) + 1)
    )


def _unresolved_windows(
    shared_windows: DataFrame, matches: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the windows of each min-hash that has a non-source window not covered by any match.

    Windows inside a verbatim copy are excluded, as they cannot hold an n-gram's first occurrence.
    """
    spans = matches.selectExpr(
        "doc_id AS holder", "first AS low", "last AS high", "verbatim"
    )
    is_contained = expr(
        f"doc_id = holder AND low <= first AND last + {config.width - 1} <= high"
    )
    unmatched = shared_windows.where("doc_id > source_id").join(
        spans, is_contained, "left_anti"
    )
    unresolved_keys = unmatched.select("key").distinct()
    non_verbatim = shared_windows.join(
        spans.where("verbatim"), is_contained, "left_anti"
    )
    return join_aggregates(non_verbatim, unresolved_keys, "key")


def _resolve_exact_matches(
    texts: DataFrame,
    shared_windows: DataFrame,
    verified: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Find exact duplicates among the windows of min-hashes that verification left unresolved.

    Identical n-grams have the same min-hash under every hash function, so the first one suffices.
    """
    end_offset = config.width - 1
    windows = _unresolved_windows(
        shared_windows.where(col("key") % config.hashes == 0), verified, config
    )
    span_hashes = _read_spans(texts, windows, config.min_words)
    ngrams = span_hashes.select(
        "doc_id", "first", posexplode("hashes").alias("step", "key")
    )
    pairs = _pair_with_source(
        stash(
            _filter_shared_keys(
                ngrams.selectExpr("key", "doc_id", "first + step AS center")
            )
        )
    )

    alignment_keys = ("doc_id", "source_id", "offset")
    start = col("center")
    run_id = start - dense_rank().over(
        Window.partitionBy(*alignment_keys).orderBy(start)
    )
    consecutive_runs = pairs.withColumn("streak", run_id).groupBy(
        *alignment_keys, "streak"
    )
    spans = consecutive_runs.agg(
        F.min(start).alias("first"), (F.max(start) + end_offset).alias("last")
    )
    return spans.selectExpr(
        "doc_id",
        "first",
        "last",
        "source_id",
        "first + offset",
        "last + offset",
        "1D",
        "true",
    )


def _add_missed_near_duplicates(
    texts: DataFrame,
    shared_windows: DataFrame,
    matches: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Add near duplicates whose source isn't the first document to contain their min-hashes."""
    unresolved = stash(
        _unresolved_windows(shared_windows, matches, config).drop("source_id")
    )
    voted_ranges = stash(_ranges_with_min_coverage(unresolved, config.min_votes))
    windows = stash(_filter_overlapping_windows(unresolved, voted_ranges))
    span_hashes = _read_voted_spans(texts, voted_ranges, config)
    unmatched_ranges = stash(
        _subtract_matched_ranges(
            _candidate_starts(span_hashes, config), matches, config
        )
    )
    if unmatched_ranges.isEmpty():
        return matches

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = stash(_find_candidates(pairs, config, col("stands_in")))
        doc_ids = candidates.selectExpr("explode(array(doc_id, source_id)) AS doc_id")
        return stash(
            _verify_candidates(_filter_texts_by_id(texts, doc_ids), candidates, config)
        )

    probes = stash(_filter_overlapping_windows(windows, unmatched_ranges))
    partners = stash(join_aggregates(windows, probes.select("key").distinct(), "key"))
    rank = row_number().over(Window.partitionBy("key").orderBy("doc_id", "center"))
    early_partners = partners.withColumn("rank", rank).where(
        col("rank") <= EARLY_PARTNERS
    )
    group_cols = unpruned_group_columns()
    early_matches = verify_pairs(
        _tiled_pairs(
            probes.withColumns(group_cols),
            stash(early_partners).withColumns(group_cols),
        )
    )

    hot_keys = partners.groupBy("key").count().where(col("count") > EARLY_PARTNERS)
    pending_ids = join_aggregates(probes, hot_keys, "key").select("doc_id")
    remaining_ranges = _subtract_matched_ranges(
        unmatched_ranges, early_matches, config
    ).join(pending_ids, "doc_id", "left_semi")
    probes = stash(_filter_overlapping_windows(probes, remaining_ranges))
    if probes.isEmpty():
        return matches.union(early_matches)
    pairs = _tiled_pairs(
        *prune_groups(probes, partners, span_hashes, _make_pruning_config(config))
    )
    return matches.union(early_matches).union(
        verify_pairs(_compute_votes(pairs, config))
    )


def _compute_votes(pairs: DataFrame, config: SearchConfig) -> DataFrame:
    """Return one row per vote, deduplicating window pairs that appear in multiple groups.

    A representative may lack some min-hashes of the windows it represents, so a pair with a
    representative gets `min_votes` votes and qualifies on its own.
    """
    pair_keys = "doc_id", "source_id", "key", "first", "last", "offset"
    by_pair = pairs.repartition("doc_id", "source_id").groupBy(*pair_keys)
    unique_pairs = by_pair.agg(F.max("stands_in").alias("stands_in"))
    num_votes = when(col("stands_in"), config.min_votes).otherwise(1)
    return unique_pairs.withColumn("vote", explode(sequence(lit(1), num_votes)))


def _make_pruning_config(config: SearchConfig) -> PruningConfig:
    """Derive the pruning parameters from the search config.

    Representatives cover both a window's spans and the adjacent ones, which may link those spans
    to a passage.
    """
    # A span that omits words of its source loses only the shingles that cross the deletion.
    max_shared = config.width - config.shingle_words + 1
    return PruningConfig(
        reach=2 * config.width,
        drift=MAX_DRIFT,
        safe_gap=int(config.width - config.min_shared),
        widest_gap=max(int(max_shared / config.threshold) - config.width, 0),
        early=EARLY_PARTNERS,
        crowd=WINDOWS_PER_BLOCK,
    )


def _read_voted_spans(
    texts: DataFrame, voted_ranges: DataFrame, config: SearchConfig
) -> DataFrame:
    """Read the shingles of the spans that start in `voted_ranges`, padded by `MAX_DRIFT`."""
    padded = voted_ranges.select(
        "doc_id",
        greatest(col("first") - MAX_DRIFT, lit(0)).alias("first"),
        (col("last") + config.width - 1 + MAX_DRIFT).alias("last"),
    )
    return _read_spans(
        _filter_texts_by_id(texts, voted_ranges),
        _ranges_with_min_coverage(padded, 1),
        config.shingle_words,
    )


def _candidate_starts(span_hashes: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the start ranges of spans that could be part of a passage from any source.

    No single source shares more shingles with a span than all earlier spans combined. This upper
    bound prunes the text around common lines and passages without pairing up their documents.
    """

    @arrow_udf("array<array<int>>")
    def find_start_ranges(position_lists: pa.Array) -> pa.Array:
        def iter_doc_ranges(positions: np.ndarray) -> Iterator[list[int]]:
            # A span may extend past the last shared shingle.
            prefix_counts = np.searchsorted(
                positions, np.arange(positions[-1] + config.width + 1)
            )
            for chain in _dense_chains(prefix_counts, config):
                first = positions[prefix_counts[chain[0, 0]]]
                last = positions[prefix_counts[chain[-1, 1]] - 1]
                if last - first + 1 >= config.width:
                    yield [first, last - config.width + 1]

        ranges = [
            list(iter_doc_ranges(positions))
            for positions in position_lists.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ranges, pa.list_(pa.list_(pa.int32())))

    shared_shingles = _filter_shared_keys(explode_shingles(span_hashes))
    positions_agg = sort_array(collect_set("place")).alias("places")
    positions_by_doc = (
        shared_shingles.where("doc_id > source_id").groupBy("doc_id").agg(positions_agg)
    )
    eligible_docs = positions_by_doc.where(size("places") >= config.min_shared)
    start_ranges = eligible_docs.select(
        "doc_id", explode(find_start_ranges("places")).alias("ends")
    )
    return start_ranges.selectExpr("doc_id", "ends[0] AS first", "ends[1] AS last")


def _tiled_pairs(probes: DataFrame, partners: DataFrame) -> DataFrame:
    """Pair each probe window with the partners in its groups that have a smaller document id.

    Only windows whose `bits` overlap are paired. `offset` is the distance between their centers.
    """
    id_cols = "group", xxhash64("doc_id", "center").alias("id")
    left = probes.select(*id_cols, "bits", "key", "doc_id", "center", "first", "last")
    right = partners.select(
        *id_cols, col("bits").alias("offered"), "stands_in", "doc_id", "center"
    )
    right = right.withColumnsRenamed({"doc_id": "source_id", "center": "anchor"})
    block_fraction = lit(1 / WINDOWS_PER_BLOCK)
    left_counts = block_counts(left, block_fraction, "rows")
    right_counts = block_counts(right, block_fraction, "columns")
    grid = stash(left_counts.join(right_counts, "group"))

    def assign_tiles(df: DataFrame, block_col: str, replicate_col: str) -> DataFrame:
        blocks = df.join(grid, "group").withColumn(block_col, assign_block(block_col))
        return blocks.withColumn(
            replicate_col, explode(all_block_ids(replicate_col))
        ).drop("id")

    left = assign_tiles(left, "rows", "columns")
    right = assign_tiles(right, "columns", "rows")
    tiles = left.join(right.hint("merge"), grid.columns)
    pairs = tiles.where("source_id < doc_id AND (bits & offered) != 0").drop(
        "bits", "offered"
    )
    return pairs.drop(*grid.columns).withColumn("offset", col("anchor") - col("center"))


def _ranges_with_min_coverage(
    ranges: DataFrame, min_coverage: int, weight: Column | int = 1
) -> DataFrame:
    """Return each document's maximal ranges where the total weight is at least `min_coverage`."""
    weighted = ranges.withColumn("weight", lit(weight))
    events = weighted.selectExpr(
        "doc_id", "stack(2, first, weight, last + 1, -weight) (at, step)"
    )
    by_position = Window.partitionBy("doc_id").orderBy("at")
    coverage = events.withColumn(
        "inside", F.sum("step").over(by_position) >= min_coverage
    )
    with_previous = coverage.withColumn(
        "was", lag("inside", 1, False).over(by_position)
    )
    boundaries = with_previous.where("inside != was").withColumn(
        "last", lead("at").over(by_position) - 1
    )
    return boundaries.where("inside").selectExpr("doc_id", "at AS first", "last")


def _subtract_matched_ranges(
    start_ranges: DataFrame, matches: DataFrame, config: SearchConfig
) -> DataFrame:
    """Remove start positions whose span lies within a match. `start_ranges` must be disjoint."""
    matched_ranges = matches.select(
        "doc_id", "first", col("last") - config.width + 1, lit(-1)
    )
    return _ranges_with_min_coverage(
        start_ranges.withColumn("weight", lit(1)).union(matched_ranges),
        1,
        col("weight"),
    )


def _filter_overlapping_windows(
    windows: DataFrame, start_ranges: DataFrame
) -> DataFrame:
    """Keep the windows whose start range overlaps one of their document's `start_ranges`."""
    ranges_by_doc = start_ranges.groupBy("doc_id").agg(
        collect_list(struct("first", "last")).alias("starts")
    )
    has_overlap = "exists(starts, x -> x.first <= last AND first <= x.last)"
    return (
        windows.join(ranges_by_doc, "doc_id").where(has_overlap).select(windows.columns)
    )


def _filter_texts_by_id(texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
    distinct_ids = stash(doc_ids.select("doc_id").distinct())
    return texts.join(broadcast_if_small(distinct_ids), "doc_id", "left_semi")


def _drop_contained_matches(matches: DataFrame) -> DataFrame:
    """Drop matches contained in another match. For identical spans, keep the most similar."""
    widest_first = "first", desc("last"), desc("similarity")
    by_start = Window.partitionBy("doc_id").orderBy(*widest_first, *matches.columns)
    max_previous_end = F.max("last").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return matches.withColumn("reached", max_previous_end).where(
        "reached IS NULL OR reached < last"
    )
