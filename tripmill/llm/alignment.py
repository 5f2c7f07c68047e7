"""Vectorized alignment of similar spans across a batch of shingle sequence pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import Ragged, run_starts


class AlignedSpans(NamedTuple):
    """Inclusive span bounds in both sequences of a pair. `verbatim` flags known exact matches."""

    pair: np.ndarray
    first: np.ndarray
    last: np.ndarray
    source_first: np.ndarray
    source_last: np.ndarray
    similarity: np.ndarray
    verbatim: np.ndarray


def similar_spans(
    target: Ragged,
    source: Ragged,
    width: int,
    min_shared: float,
    threshold: float,
    trim: np.ndarray | bool = False,
) -> AlignedSpans:
    """Find spans of at least `width` shingles with Jaccard similarity of at least `threshold`.

    Candidates are windows of `width` target shingles of which at least `min_shared` occur in the
    source. Spans start and end on shared shingles. Exact matches within a near-duplicate are also
    returned. For pairs with `trim` set, a region below the threshold is searched for subspans
    that meet it.
    """
    sizes = target.sizes()
    is_equal = np.fromiter(map(np.array_equal, target.rows(), source.rows()), bool)
    exact_ids, inexact_ids = (
        np.flatnonzero(mask & (sizes >= width)) for mask in (is_equal, ~is_equal)
    )
    full_bounds = np.zeros_like(exact_ids), sizes[exact_ids] - 1
    sides = (
        _slice_to_ragged(s.values, s.bounds[inexact_ids], s.bounds[inexact_ids + 1])
        for s in (target, source)
    )
    trim = np.broadcast_to(trim, is_equal.shape)[inexact_ids]
    spans = _find_similar_spans(
        *_factorize_hashes(*sides), width, min_shared, threshold, trim
    )
    return _concat_spans(
        _exact_match_spans(exact_ids, *full_bounds, *full_bounds),
        spans._replace(pair=inexact_ids[spans.pair]),
    )


def _find_similar_spans(
    target: Ragged,
    source: Ragged,
    width: int,
    min_shared: float,
    threshold: float,
    trim: np.ndarray,
) -> AlignedSpans:
    pair_ids = target.owners()
    match_pos = _first_positions(target, source)
    is_shared = match_pos >= 0
    target_pos = np.flatnonzero(is_shared)
    source_pos = match_pos[is_shared]
    prefix_sum = np.append(0, np.cumsum(is_shared))

    indices = np.arange(len(target_pos))
    is_start = (
        run_starts(target_pos - indices)
        | run_starts(source_pos - indices)
        | run_starts(pair_ids[target_pos])
    )
    exact_runs = np.array(
        [np.flatnonzero(is_start), np.flatnonzero(np.roll(is_start, -1))]
    )
    long_runs = exact_runs[:, exact_runs[1] - exact_runs[0] + 1 >= width]
    is_fragmented = (
        np.bincount(pair_ids[target_pos[is_start]], minlength=len(target.bounds)) > 1
    )

    def verify_spans(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[AlignedSpans, np.ndarray]:
        first = target_pos[prefix_sum[starts]]
        last = target_pos[prefix_sum[ends] - 1]
        matches = _slice_to_ragged(source_pos, prefix_sum[starts], prefix_sum[ends])
        low, high = (
            f.reduceat(matches.values, matches.bounds[:-1])
            for f in (np.minimum, np.maximum)
        )
        intersection = _distinct_counts(
            Ragged(source.values[matches.values], matches.bounds)
        )
        sides = _slice_to_ragged(target.values, first, last + 1), _slice_to_ragged(
            source.values, low, high + 1
        )
        similarity = intersection / (sum(map(_distinct_counts, sides)) - intersection)
        is_valid = (last - first + 1 >= width) & (similarity >= threshold)
        spans = (
            pair_ids[first],
            first,
            last,
            low,
            high,
            similarity,
            np.zeros_like(is_valid),
        )
        return AlignedSpans(*(column[is_valid] for column in spans)), is_valid

    candidates = np.flatnonzero(prefix_sum[width:] - prefix_sum[:-width] >= min_shared)
    candidates = candidates[
        is_fragmented[pair_ids[candidates]]
        & (pair_ids[candidates] == pair_ids[candidates + width - 1])
    ]
    is_start = run_starts(candidates - np.arange(len(candidates)))
    starts = candidates[is_start]
    ends = candidates[np.roll(is_start, -1)] + width
    # Merge overlapping runs into one span. If it is below the threshold, verify each run separately.
    is_start = run_starts(pair_ids[starts]) | (starts > np.roll(ends, 1))
    merged_bounds = np.array([starts[is_start], ends[np.roll(is_start, -1)]])
    merged_spans, is_valid = verify_spans(*merged_bounds)
    needs_split = ~is_valid[np.cumsum(is_start) - 1]
    run_spans, _ = verify_spans(starts[needs_split], ends[needs_split])
    failed_regions = (
        slice(*bounds)
        for bounds in prefix_sum[
            merged_bounds.T[~is_valid & trim[pair_ids[merged_bounds[0]]]]
        ]
    )
    subspans = [
        span
        for region in failed_regions
        for span in _trim_spans(
            target_pos[region], source_pos[region], width, threshold
        )
    ]
    trimmed_spans, _ = verify_spans(*np.array(subspans, np.int64).reshape(-1, 2).T)

    exact_spans = _exact_match_spans(
        pair_ids[target_pos[long_runs[0]]],
        *target_pos[long_runs],
        *source_pos[long_runs]
    )
    all_spans = _concat_spans(exact_spans, merged_spans, run_spans, trimmed_spans)
    target_offset = target.bounds[all_spans.pair]
    source_offset = source.bounds[all_spans.pair]
    return all_spans._replace(
        first=all_spans.first - target_offset,
        last=all_spans.last - target_offset,
        source_first=all_spans.source_first - source_offset,
        source_last=all_spans.source_last - source_offset,
    )


def _trim_spans(
    target_pos: np.ndarray, source_pos: np.ndarray, width: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield maximal spans covering all similar spans' windows, given shared shingle positions."""
    # A span meets the threshold if the cumulative score at its end offsets that before its start.
    score = (1 + threshold) * np.arange(len(target_pos)) - threshold * (
        target_pos + source_pos
    )
    suffix_max = np.maximum.accumulate(score[::-1])[::-1]
    last_indices = (
        np.searchsorted(-suffix_max, 1 - threshold - score + 1e-6, side="right") - 1
    )
    is_maximal = run_starts(np.maximum.accumulate(last_indices)) & (
        target_pos[last_indices] - target_pos + 1 >= width
    )
    starts = target_pos[is_maximal].tolist()
    ends = (target_pos[last_indices[is_maximal]] + 1).tolist()
    covered_end = 0
    for start, end, next_start in zip(starts, ends, [*starts[1:], np.inf]):
        if next_start > covered_end - width + 1:
            yield start, end
            covered_end = end


def _exact_match_spans(pair_ids: np.ndarray, *bounds: np.ndarray) -> AlignedSpans:
    return AlignedSpans(
        pair_ids, *bounds, np.ones(len(pair_ids)), np.ones(len(pair_ids), bool)
    )


def _concat_spans(*spans: AlignedSpans) -> AlignedSpans:
    return AlignedSpans(*map(np.concatenate, zip(*spans)))


def _slice_to_ragged(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Ragged:
    """Build a ragged array with one row per slice of `values`."""
    bounds = np.append(0, np.cumsum(ends - starts))
    indices = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)
    return Ragged(values[indices], bounds)


def _factorize_hashes(target: Ragged, source: Ragged) -> tuple[Ragged, Ragged]:
    """Dictionary-encode both sides' hashes as integers small enough to pack with a row index."""
    encoded = pa.array(
        np.concatenate([target.values, source.values])
    ).dictionary_encode()
    target_codes, source_codes = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(target.values)]
    )
    return Ragged(target_codes, target.bounds), Ragged(source_codes, source.bounds)


def _first_positions(target: Ragged, source: Ragged) -> np.ndarray:
    """Return the flat index of each target value's first match in the same `source` row, or -1."""
    keys = (
        pa.array(side.values * len(side.bounds) + side.owners())
        for side in (target, source)
    )
    return pc.index_in(*keys).fill_null(-1).to_numpy()


def _distinct_counts(numbers: Ragged) -> np.ndarray:
    """Count the distinct values in each row."""
    row_ids = numbers.owners()
    keys = np.sort(row_ids << 32 | numbers.values)
    return np.bincount(row_ids[run_starts(keys)], minlength=len(numbers.bounds) - 1)
