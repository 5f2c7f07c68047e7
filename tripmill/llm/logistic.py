"""Logistic regression on a bounded sample, with a penalty on pairwise score differences."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_STEPS = 1_000
TOLERANCE = 1e-7


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_cells(
        cls, flat_indices: np.ndarray, values: np.ndarray, shape: tuple
    ) -> "SparseRows":
        """Build a matrix from row-major flat indices and their values."""
        order = np.argsort(flat_indices)
        return cls(*np.divmod(flat_indices[order], shape[1]), values[order], shape)

    @classmethod
    def from_arrow(cls, table: pa.Table, num_columns: int) -> "SparseRows":
        """Build a matrix from the list columns written by `beside`."""
        row_lengths = pc.list_value_length(table["columns"]).to_numpy()
        flat_arrays = (
            pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
        )
        return cls(
            np.repeat(np.arange(len(table)), row_lengths),
            *flat_arrays,
            (len(table), num_columns),
        )

    def beside(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the batch with each row's `columns` and `values` appended as list columns."""
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1)).astype(
            np.int32
        )
        for name, flat_array in (("columns", self.columns), ("values", self.values)):
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets, flat_array)
            )
        return batch

    def cells(self) -> np.ndarray:
        return self.rows * self.shape[1] + self.columns

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )

    def column_squares(self) -> np.ndarray:
        return np.bincount(self.columns, self.values**2, self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    pair_penalty: float,
    l1_penalty: float,
    l2_penalty: float,
) -> np.ndarray:
    """Return the weights that minimize the regularized log loss. The last column is the intercept.

    `pair_penalty` scales the squared logits of `pair_diffs`, which has one row per pair of inputs
    that should score similarly. `l1_penalty` and `l2_penalty` are the regularization strengths. The
    solver is accelerated proximal gradient descent, with each column's step scaled by its norm.
    """

    def compute_smooth_loss_and_gradient(
        weights: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        logits = features.times(weights)
        logit_diffs = pair_diffs.times(weights)
        loss = (np.logaddexp(0, logits) - labels * logits).sum()
        gradient = features.column_sums(sigmoid(logits) - labels)
        return (
            loss
            + (
                pair_penalty * logit_diffs @ logit_diffs
                + l2_penalty * weights @ weights
            )
            / 2,
            gradient
            + pair_penalty * pair_diffs.column_sums(logit_diffs)
            + l2_penalty * weights,
        )

    scale = (
        features.column_squares() / 4 + pair_penalty * pair_diffs.column_squares() + 1
    )
    l1_strengths = np.append(np.full(len(scale) - 1, l1_penalty), 0)
    weights = lookahead = np.zeros(len(scale))
    step_size = 1.0
    momentum_steps = 0
    prev_objective = np.inf
    for _ in range(MAX_STEPS):
        loss, gradient = compute_smooth_loss_and_gradient(lookahead)
        while True:
            new_weights = lookahead - step_size * gradient / scale
            new_weights = np.sign(new_weights) * np.maximum(
                np.abs(new_weights) - step_size * l1_strengths / scale, 0
            )
            step = new_weights - lookahead
            new_loss = compute_smooth_loss_and_gradient(new_weights)[0]
            if (
                new_loss
                <= loss
                + gradient @ step
                + (scale * step) @ step / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        objective = new_loss + l1_strengths @ np.abs(new_weights)
        if 0 <= prev_objective - objective < TOLERANCE * objective:
            return new_weights
        momentum_steps = momentum_steps + 1 if objective < prev_objective else 0
        lookahead = new_weights + momentum_steps / (momentum_steps + 3) * (
            new_weights - weights
        )
        weights, step_size, prev_objective = new_weights, step_size * 1.1, objective
    return weights
