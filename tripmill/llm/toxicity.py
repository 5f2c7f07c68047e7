"""A toxicity classifier trained to avoid bias against texts that mention identity groups.

Abuse often names its target, so a naive classifier learns that identity terms are toxic. Here every
labelled sentence with an identity term is paired with a copy in which the terms are swapped, and
training penalises any difference between their scores (Garg et al., "Counterfactual fairness in
text classification through robustness", 2019). The model is a logistic regression on words and
their stems.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    log,
    xxhash64,
)

from tripmill.llm.arrays import Ragged, distinct, run_starts, sum_by_key
from tripmill.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from tripmill.llm.tallies import KeyExtractor, estimate_num_blocks, count_keys
from tripmill.llm.words import (
    hash_spans,
    select_texts_with_id,
    split_words,
    chunk_text_batches,
)
from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import stash

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
    ),
    ("african", "arab", "asian", "black", "european", "hispanic", "latino", "white"),
    (
        "american",
        "canadian",
        "chinese",
        "indian",
        "japanese",
        "mexican",
        "russian",
        "turkish",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "mexicans",
        "russians",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
)

# Word prefixes of these byte lengths are also features, as a form of language-agnostic stemming.
STEM_BYTES = (4, 5, 7)

# Critical value of the likelihood-ratio test (G-test) at p = 0.005.
MIN_G_STATISTIC = 7.88

# The lowest bits of a feature hash are reserved for these flags.
_TOXIC, _REPEATED = 1, 2

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Feature selection uses all labelled documents and keeps at most `max_features`. The weights are
    fitted on at most `max_examples` documents, sampled by ID hash, which bounds the data collected
    to the driver. `fairness` is the weight of the counterfactual penalty; 0 disables it.
    """

    max_examples: int = 20_000
    max_features: int = 4_096
    fairness: float = 5.0
    sparsity: float = 0.2
    shrinkage: float = 0.1
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed `features` and their `weights`, followed by the text-length weight and intercept."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1.

        Null labels and IDs are ignored, and a document with both labels counts as toxic. Null text
        is treated as empty, and duplicate rows count as one example. If there are no toxic
        examples, the model scores every text as 0.
        """
        doc_labels = labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
        valid_labels = broadcast_if_small(stash(doc_labels.where("toxic IN (0, 1)")))
        labelled = stash(select_texts_with_id(docs).join(valid_labels, "doc_id"))
        num_docs, num_toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
        if not num_toxic:
            return cls(np.zeros(0, np.int64), np.array([0, -np.inf]))

        features = _select_features(labelled, num_docs, num_toxic, config.max_features)
        rows = _build_training_examples(
            _sample(labelled, config.max_examples), features, config
        ).toArrow()
        rows = rows.sort_by([("doc_id", "ascending"), ("sentence", "ascending")])
        is_document = pc.is_null(rows["sentence"])
        examples = rows.filter(is_document)
        pairs = rows.filter(pc.invert(is_document))
        weights = fit_paired_logistic(
            SparseRows.from_arrow(examples, len(features) + 2),
            examples["toxic"].to_numpy(),
            SparseRows.from_arrow(pairs, len(features) + 2),
            config.fairness,
            config.sparsity,
            config.shrinkage,
        )
        return cls(features, weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text is treated as empty."""
        features, weights = self.features, self.weights

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            index = pd.Index(features)
            chunks = chunk_text_batches([pa.record_batch({"text": texts})])
            logits = [
                _build_feature_matrix(chunk["text"], index).times(weights)
                for chunk in chunks
            ]
            return pa.array(sigmoid(np.concatenate([[], *logits])))

        return toxicity(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, unchanged. Requires no shuffle."""
    return docs.where(model.score(col("text").cast("string")) < threshold)


def counterfactuals(text: str, terms: Sequence[Sequence[str]]) -> list[tuple[str, str]]:
    """Pair each distinct sentence containing identity terms with a counterfactual copy.

    The copy replaces each identity term with another from the same category.
    """
    alternatives = {
        term: [other for other in category if other != term]
        for category in terms
        for term in category
    }
    pattern = re.compile(_build_terms_pattern(terms))
    pairs = []
    for sentence in dict.fromkeys(_SENTENCE_PATTERN.findall(text.lower())):
        if pattern.search(sentence):
            choose = Random(sentence).choice
            pairs.append(
                (
                    sentence,
                    pattern.sub(lambda match: choose(alternatives[match[0]]), sentence),
                )
            )
    return pairs


def _build_terms_pattern(terms: Sequence[Sequence[str]], boundary: str = r"\b") -> str:
    return f"{boundary}(?:{'|'.join(re.escape(term) for category in terms for term in category)}){boundary}"


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    words = split_words(normalized, _ASCII_SEPARATORS)
    word_hashes = words.hashes()
    rows = [word_hashes.owners()]
    hashes = [word_hashes.values]
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths > stem_length)
        rows.append(rows[0][word_indices])
        hashes.append(
            hash_spans(
                words.data,
                words.starts[word_indices],
                np.full(len(word_indices), stem_length),
            )
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64) & ~(
        _TOXIC | _REPEATED
    )


def _build_feature_matrix(texts: pa.Array, features: pd.Index) -> SparseRows:
    """Build one sparse row per text: log feature counts, log length and an intercept term."""
    rows, hashes = _hash_tokens(texts)
    columns = features.get_indexer(hashes)
    width = len(features) + 2
    all_rows = np.arange(len(texts))
    cells, counts = np.unique(
        (rows * width + columns)[columns >= 0], return_counts=True
    )
    log_length = np.log1p(np.bincount(rows, minlength=len(texts)) / 1000)
    return SparseRows.from_cells(
        np.concatenate(
            [cells, all_rows * width + width - 2, all_rows * width + width - 1]
        ),
        np.concatenate([np.log1p(counts), log_length, np.ones(len(texts))]),
        (len(texts), width),
    )


def _select_features(
    labelled: DataFrame, num_docs: int, num_toxic: int, max_features: int
) -> np.ndarray:
    """Select the features most associated with toxic documents, using a likelihood-ratio test.

    Each feature is tested twice: for presence in a document, and for repeated occurrence in it.
    """

    def extract_flagged_keys(chunk: pa.RecordBatch) -> Ragged:
        rows, hashes = _hash_tokens(chunk["text"])
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(chunk) + 1))
        by_row = Ragged(
            (hashes | chunk["toxic"].to_numpy()[rows] * _TOXIC)[order], offsets
        )
        sorted_rows = map(np.sort, by_row.rows())
        key_sets = [distinct(row | ~run_starts(row) * _REPEATED) for row in sorted_rows]
        return Ragged(np.concatenate(key_sets), np.cumsum([0, *map(len, key_sets)]))

    def log_likelihood(successes: Column, trials: int) -> Column:
        outcome_counts = successes, trials - successes
        return sum(
            count * log(greatest(count, lit(1)) / max(trials, 1))
            for count in outcome_counts
        )

    counts = count_keys(
        labelled, KeyExtractor(extract_flagged_keys), estimate_num_blocks(labelled)
    )
    feature_stats = counts.groupBy(expr(f"key & ~{_TOXIC} AS test")).agg(
        expr(f"sum(count * (key & {_TOXIC})) AS bad"), expr("sum(count) AS seen")
    )
    toxic_freq, doc_freq = col("bad"), col("seen")
    per_class_log_likelihood = log_likelihood(toxic_freq, num_toxic) + log_likelihood(
        doc_freq - toxic_freq, num_docs - num_toxic
    )
    g_statistic = 2 * (per_class_log_likelihood - log_likelihood(doc_freq, num_docs))
    significant = feature_stats.where(
        (toxic_freq / doc_freq > num_toxic / num_docs)
        & (g_statistic >= MIN_G_STATISTIC)
    )
    top_features = significant.orderBy(g_statistic.desc(), "test").limit(max_features)
    return distinct(top_features.toArrow()["test"].to_numpy() & ~_REPEATED)


def _sample(labelled: DataFrame, size: int) -> DataFrame:
    ids = (
        labelled.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return labelled.join(broadcast(ids), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )


def _build_training_examples(
    labelled: DataFrame, features: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Return each text's features and the counterfactual feature deltas by `sentence` index."""
    terms = [category for category in config.identity_terms if len(category) > 1]

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(features)
        for chunk in chunk_text_batches(batches):
            texts, labels = chunk["text"].fill_null(""), chunk.select(
                ["doc_id", "toxic"]
            )
            doc_rows = labels.append_column(
                "sentence", pa.nulls(len(chunk), pa.int64())
            )
            yield _build_feature_matrix(texts, index).beside(doc_rows)

            has_identity_term = pc.match_substring_regex(
                texts, _build_terms_pattern(terms, ""), ignore_case=True
            )
            pairs = [
                (row, sentence_id, *pair)
                for row in (np.flatnonzero(has_identity_term) if terms else ())
                for sentence_id, pair in enumerate(
                    counterfactuals(texts[row].as_py(), terms)
                )
            ]
            if pairs:
                rows, sentence_ids, *variants = map(pa.array, zip(*pairs))
                deltas = _subtract_sparse_rows(
                    *(_build_feature_matrix(variant, index) for variant in variants)
                )
                delta_batch = deltas.beside(
                    labels.take(rows).append_column("sentence", sentence_ids)
                )
                yield delta_batch.filter(
                    pc.greater(pc.list_value_length(delta_batch["values"]), 0)
                )

    schema = "doc_id long, toxic int, sentence long, columns array<long>, values array<double>"
    return labelled.mapInArrow(featurize, schema)


def _subtract_sparse_rows(left: SparseRows, right: SparseRows) -> SparseRows:
    cells, values = sum_by_key(
        np.concatenate([left.cells(), right.cells()]),
        np.concatenate([left.values, -right.values]),
    )
    return SparseRows.from_cells(cells[values != 0], values[values != 0], left.shape)
