"""Compact windows, which encode the min-hashes of all subsequences of a text in a few rows.

In the Cartesian tree over a text's token hashes, a node holds the minimum hash of its range. Every
subsequence of that range that includes the node has this min-hash. Only nodes whose range is long
enough for a passage matter, and there are about two per passage length (Peng, Wang and Deng,
"Near-duplicate sequence search at scale for large language model memorization evaluation", 2023).
"""

from typing import NamedTuple

import numpy as np

from tripmill.llm.arrays import Ragged

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class CompactWindows(NamedTuple):
    """Cartesian tree nodes, each with its token position and the inclusive bounds of its range."""

    center: np.ndarray
    left: np.ndarray
    right: np.ndarray


def compact_windows(hashes: Ragged, min_width: int) -> CompactWindows:
    """Return the nodes of each row's Cartesian tree that span at least `min_width` tokens.

    All trees are built together, top-down and one level at a time. Tokens are ranked by the upper
    32 bits of their hash. Ties go to the leftmost token, so a row that repeats one token has a tree
    of linear depth; a range is therefore split at all of its tied minima at once.
    """
    num_tokens = len(hashes.values)
    ranks = hashes.values & ~_POSITION_MASK
    sort_keys = np.append(
        ranks | np.arange(num_tokens, dtype=np.uint64), _POSITION_MASK
    )
    starts = hashes.bounds[:-1]
    ends = hashes.bounds[1:]
    parent_ranks = np.full(len(starts), _POSITION_MASK)
    windows = [[starts[:0]] * 3]
    while (wide_enough := ends - starts >= min_width).any():
        order = np.flatnonzero(wide_enough)[np.argsort(starts[wide_enough])]
        starts = starts[order]
        ends = ends[order]
        parent_ranks = parent_ranks[order]
        minima = np.minimum.reduceat(
            sort_keys[: ends[-1] + 1], np.column_stack([starts, ends]).ravel()
        )
        centers = (minima[::2] & _POSITION_MASK).astype(np.int64)
        nodes = [(centers, starts, ends)]
        last_centers = centers.copy()
        for index in np.flatnonzero(ranks[centers] == parent_ranks):
            ties = np.flatnonzero(
                ranks[starts[index] : ends[index]] == parent_ranks[index]
            )
            ties += starts[index]
            nodes.append((ties[1:], ties[:-1] + 1, np.full(len(ties) - 1, ends[index])))
            last_centers[index] = ties[-1]
        center, left, stop = map(np.concatenate, zip(*nodes))
        windows.append(
            [column[stop - left >= min_width] for column in (center, left, stop - 1)]
        )
        starts = np.concatenate([left, last_centers + 1])
        ends = np.concatenate([center, ends])
        parent_ranks = ranks[np.concatenate([center, last_centers])]
    return CompactWindows(*map(np.concatenate, zip(*windows)))
