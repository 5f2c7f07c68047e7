"""A byte-level language model based on context-tree weighting (CTW).

A byte is encoded as eight binary decisions. Each decision has a tree over the preceding bytes, with
a Krichevsky-Trofimov (KT) estimate in every node. The estimates at all depths are weighted by how
well each explains the training counts (Willems, Shtarkov and Tjalkens, "The context-tree weighting
method: basic properties", 1995).

KT estimates don't depend on the order of the data, so the model can be fitted from byte n-gram
counts. The subtrees below the two most recent context bytes are independent and are computed per
shard. Only the top levels (`crown`) are shared, with at most 257 * 255 nodes for any corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import lgamma, log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import Ragged, find_in_sorted, sum_by_key
from tripmill.llm.tallies import (
    KeyExtractor,
    Lookup,
    with_shard,
    choose_num_shards,
    count_keys,
)
from tripmill.llm.words import sliding_uint64_view, to_utf8_bytes
from tripmill.sources.scratch import stash

# This byte never occurs in UTF-8. It marks the end of a text and pads the initial context.
BOUNDARY = b"\xff"

SHARED_TOP_LEVELS = 2
MAX_DEPTH = 6


class Nodes(NamedTuple):
    """Nodes at one depth. A key packs the context (most recent byte highest) and a decision byte.

    `below` is the log of the product of the children's weighted probabilities.
    """

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray


class Level(NamedTuple):
    """Nodes at one depth, each with its KT `estimate` of a 1 bit and mixture weight (`trust`)."""

    key: np.ndarray
    estimate: np.ndarray
    trust: np.ndarray


@dataclass(frozen=True)
class ContextTreeModel:
    """A CTW model over materialized counts of n-grams: `depth` context bytes plus the next byte."""

    depth: int
    grams: DataFrame
    crown: Sequence[Level]

    @classmethod
    def fit(cls, texts: DataFrame, num_blocks: int, depth: int) -> "ContextTreeModel":
        """Fit the model on all bytes of the `text` column, with ASCII letters lowercased."""
        if not SHARED_TOP_LEVELS <= depth <= MAX_DEPTH:
            raise ValueError(
                f"the depth must be from {SHARED_TOP_LEVELS} to {MAX_DEPTH} bytes"
            )

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            keys = shard["key"].to_numpy()
            counts = shard["count"].to_numpy()
            top_nodes = [parents for _, parents in _build_subtrees(keys, counts, depth)]
            return pa.table(
                [np.concatenate(column) for column in zip(*top_nodes)], Nodes._fields
            )

        ngrams = stash(count_keys(texts, _ngram_keys(depth), num_blocks))
        by_shard = with_shard(
            ngrams, _ngram_keys(depth), choose_num_shards(num_blocks)
        ).groupBy("shard")
        partials = by_shard.applyInArrow(
            aggregate_shard, "key long, zeros long, ones long, below double"
        )
        totals = partials.groupBy("key").agg(
            *(F.sum(name) for name in Nodes._fields[1:])
        )
        nodes = Nodes(
            *(column.to_numpy() for column in totals.toArrow().sort_by("key").columns)
        )
        return cls(depth, ngrams, _compute_level_weights(nodes, SHARED_TOP_LEVELS)[0])

    def lookup(self) -> Lookup:
        """Build a lookup of text `n_symbols` (bytes plus end marker) and `score` (log10 probability)."""
        depth, top_levels = self.depth, self.crown

        def score_ngrams(
            keys: np.ndarray, counts: np.ndarray, queries: np.ndarray
        ) -> list[np.ndarray]:
            score = np.zeros(len(queries))
            for bit_index, (levels, _) in enumerate(
                _build_subtrees(keys, counts, depth)
            ):
                leaves, bits = _bit_decisions(queries, bit_index)
                prob_one = _mixture_probability([*levels, *top_levels], leaves)
                score += np.log10(np.where(bits, prob_one, 1 - prob_one))
            return [np.ones(len(queries)), score]

        return Lookup(
            _ngram_keys(depth), self.grams, score_ngrams, ["n_symbols", "score"]
        )


def _ngram_keys(depth: int) -> KeyExtractor:
    return KeyExtractor(
        partial(_byte_ngrams, depth), free_bits=8 * (depth + 1 - SHARED_TOP_LEVELS)
    )


def _byte_ngrams(depth: int, chunk: pa.RecordBatch) -> Ragged:
    """Pack each text byte and end marker into an integer, with its context in the higher bytes."""
    encoded_texts = to_utf8_bytes(chunk["text"])
    padding = BOUNDARY * depth
    data = (padding + (BOUNDARY + padding).join(encoded_texts) + BOUNDARY).lower()
    ngrams = (sliding_uint64_view(data)[:-depth] & (1 << 8 * depth) - 1) << 8
    ngrams |= np.frombuffer(data, np.uint8)[depth:]
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
    is_symbol = np.ones(len(ngrams), bool)
    is_symbol[
        (offsets[1:-1] + depth * np.arange(len(encoded_texts) - 1))[:, None]
        + np.arange(depth)
    ] = False
    return Ragged(ngrams[is_symbol].view(np.int64), offsets)


def _bit_decisions(ngrams: np.ndarray, bit_index: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf key that predicts bit `bit_index` of each n-gram, and the observed bit."""
    byte = ngrams & 255
    return (
        ngrams - byte | 1 << bit_index | byte >> 8 - bit_index,
        byte >> 7 - bit_index & 1,
    )


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    """Return each node's parent key by dropping the oldest context byte."""
    return keys >> 16 << 8 | keys & 255


def _build_subtrees(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[list[Level], Nodes]]:
    """Yield a shard's levels and its partial sums for the top levels, for each of the eight bits."""
    for bit_index in range(8):
        leaves, bits = _bit_decisions(ngrams, bit_index)
        keys, zeros, ones = sum_by_key(leaves, counts * (1 - bits), counts * bits)
        yield _compute_level_weights(
            Nodes(keys, zeros, ones, _log_kt(zeros, ones)),
            depth + 1 - SHARED_TOP_LEVELS,
        )


def _compute_level_weights(nodes: Nodes, num_levels: int) -> tuple[list[Level], Nodes]:
    """Return `num_levels` levels computed bottom-up from `nodes`, and the last level's parents."""
    levels = []
    for _ in range(num_levels):
        key, zeros, ones, log_children = nodes
        log_kt = _log_kt(zeros, ones)
        log_total = np.logaddexp(log_kt, log_children)
        levels.append(
            Level(key, (ones + 0.5) / (zeros + ones + 1), np.exp(log_kt - log_total))
        )
        nodes = Nodes(*sum_by_key(_parent_keys(key), zeros, ones, log_total - log(2)))
    return levels, nodes


def _mixture_probability(levels: Sequence[Level], keys: np.ndarray) -> np.ndarray:
    """Return the weighted probability of a 1 at each leaf. Nodes unseen in training predict 0.5."""
    prob_one = np.full(len(keys), 0.5)
    for height, level in enumerate(levels):
        found, indices = find_in_sorted(level.key, keys)
        weight = level.trust[indices] if height else 1
        prob_one[found] += weight * (level.estimate[indices] - prob_one[found])
        keys = _parent_keys(keys)
    return prob_one


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability for the given counts of zeros and ones."""
    gamma_args = np.concatenate([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    values, inverse = np.unique(gamma_args, return_inverse=True)
    zeros_term, ones_term, total_term = np.fromiter(map(lgamma, values), float)[
        inverse
    ].reshape(3, -1)
    return zeros_term + ones_term - total_term - log(pi)
