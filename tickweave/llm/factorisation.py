"""A second-order factorisation machine for sparse rows (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickweave.llm.training import Adam, sigmoid
from tickweave.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class SparseRows:
    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def with_block(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Append ``columns[i]`` and ``values[i]`` to each row ``i``. Both matrices must have the same shape."""
        row_ends = np.repeat(self.bounds[1:], columns.shape[1])
        offsets = self.bounds + np.arange(len(self.bounds)) * columns.shape[1]
        columns = np.insert(self.columns, row_ends, columns.ravel())
        values = np.insert(self.values, row_ends, values.ravel())
        return SparseRows(columns, values, offsets)


@dataclass(frozen=True)
class TrainingConfig:
    """The factorisation ``rank`` and the hyperparameters for gradient descent on the logistic loss."""

    rank: int = 8
    steps: int = 300
    batch_size: int = 128
    rate: float = 0.03
    weight_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Models pairwise feature interactions as dot products of ``factors``, so even unseen pairs have a weight."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, width: int, fitting: TrainingConfig
    ) -> FactorisationMachine:
        """Train with mini-batch Adam. With no training rows, the model returns a logit of zero for every input."""
        rng = np.random.default_rng(fitting.seed)
        factors = rng.normal(
            0, 0.01 if len(labels) else 0, (width, fitting.rank)
        ).astype(np.float32)
        model = cls(np.zeros(1, np.float32), np.zeros(width, np.float32), factors)
        optimisers = [
            Adam(param, fitting.rate, floor=1e-3)
            for param in (model.bias, model.weights, factors)
        ]
        for _ in range(fitting.steps if len(labels) else 0):
            batch = rng.choice(
                len(labels), min(fitting.batch_size, len(labels)), replace=False
            )
            gradients = model.gradients(
                rows.take(batch), labels[batch], fitting.weight_decay
            )
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.step(gradient.astype(np.float32))
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, weight_decay: float
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors.

        The loss includes an L2 penalty of ``weight_decay / 2`` times the squared weights and factors.
        """
        logits, terms, row_sums = self._forward(rows)
        errors = (sigmoid(logits) - labels) / len(labels)
        row_indices = offsets_to_parent_indices(rows.bounds)
        weighted_errors = errors[row_indices] * rows.values
        entry_grads = (row_sums[row_indices] - terms).T * weighted_errors
        factor_grads = np.column_stack(
            [np.bincount(rows.columns, grad, len(self.weights)) for grad in entry_grads]
        )
        weight_grads = np.bincount(rows.columns, weighted_errors, len(self.weights))
        return (
            errors.sum(keepdims=True),
            weight_grads + weight_decay * self.weights,
            factor_grads + weight_decay * self.factors,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass, summing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        terms = self.factors.take(rows.columns, axis=0) * rows.values[:, None]
        row_sums = segment_sums(terms, rows.bounds)
        entry_scores = (
            self.weights[rows.columns] * rows.values
            - np.einsum("ij,ij->i", terms, terms) / 2
        )
        return (
            self.bias
            + segment_sums(entry_scores, rows.bounds, np.float64)
            + (row_sums**2).sum(axis=1) / 2,
            terms,
            row_sums,
        )
