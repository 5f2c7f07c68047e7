"""Score documents by their likelihood under language models trained on a corpus.

Bits per byte under the context-tree model is low for boilerplate and high for noisy text. A word
unigram model provides a baseline score.
"""

from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tripmill.llm.arrays import Ragged, find_in_sorted
from tripmill.llm.context_tree import ContextTreeModel
from tripmill.llm.tallies import (
    BLOCK_BYTES,
    KeyExtractor,
    Lookup,
    estimate_num_blocks,
    choose_num_shards,
    sum_over_texts,
    count_keys,
)
from tripmill.llm.words import select_texts_with_id, split_words
from tripmill.sources.scratch import stash

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model with add-one smoothing. Tokens are a text's words plus an end-of-text token."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, texts: DataFrame, num_blocks: int) -> "UnigramModel":
        counts = stash(count_keys(texts, KeyExtractor(_tokenize), num_blocks))
        total_tokens, distinct_tokens = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, total_tokens or 0, distinct_tokens)

    def lookup(self) -> Lookup:
        """Build a lookup for each text's `n_tokens`, `n_known` and `base_score` (log10 probability)."""
        denominator = self.tokens + self.distinct_tokens + 1

        def score_tokens(
            keys: np.ndarray, counts: np.ndarray, query_keys: np.ndarray
        ) -> list[np.ndarray]:
            token_counts, (is_known, indices) = np.zeros(
                len(query_keys)
            ), find_in_sorted(keys, query_keys)
            token_counts[is_known] = counts[indices]
            return [
                np.ones(len(query_keys)),
                is_known,
                np.log10((token_counts + 1) / denominator),
            ]

        return Lookup(
            KeyExtractor(_tokenize),
            self.counts,
            score_tokens,
            ["n_tokens", "n_known", "base_score"],
        )


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame,
    depth: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document's full text with models trained on all texts in `train_docs`.

    For each `doc_id`, `score` is the log10 probability of the text's bytes and end marker under a
    context tree of `depth` bytes, and `bits_per_byte` is their average code length. `n_tokens`,
    `n_known`, `train_tokens` and `base_score` come from the unigram model. Both models lowercase
    ASCII letters.

    A null text is treated as empty, so only its end marker is scored. With no training texts, every
    byte costs eight bits. Duplicate rows are counted and scored separately, rows with a null ID are
    not scored, and other columns are ignored. `block_bytes` limits task size and does not affect
    the result.
    """
    texts = select_texts_with_id(docs)
    train_texts = train_docs.select(col("text").cast("string"))
    num_train_blocks = estimate_num_blocks(train_texts, block_bytes)
    unigram_model = UnigramModel.fit(train_texts, num_train_blocks)
    lookups = [
        unigram_model.lookup(),
        ContextTreeModel.fit(train_texts, num_train_blocks, depth).lookup(),
    ]
    doc_totals = sum_over_texts(
        texts,
        lookups,
        estimate_num_blocks(texts, block_bytes),
        choose_num_shards(num_train_blocks),
    )
    return doc_totals.select(
        "doc_id",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-col("score") * log2(10) / col("n_symbols")).alias("bits_per_byte"),
    )


def _tokenize(chunk: pa.RecordBatch) -> Ragged:
    word_hashes, offsets = split_words(chunk["text"]).hashes()
    tokens = np.insert(word_hashes.view(np.int64), offsets[1:], _END_TOKEN)
    return Ragged(tokens, offsets + np.arange(len(offsets)))
