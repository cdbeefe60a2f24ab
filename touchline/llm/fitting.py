"""Sparse matrix-vector products and an L-BFGS optimiser for training the text classifiers."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from touchline.llm.batches import counts_to_offsets

_LBFGS_HISTORY_SIZE = 8
_ENTRIES_PER_BATCH = 1 << 16


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix that stores per-row entry counts instead of row offsets."""

    counts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a matrix of occurrence counts from (row, column) index pairs."""
        cells, counts = np.unique(rows << 32 | columns, return_counts=True)
        nnz_per_row = np.bincount(cells >> 32, minlength=num_rows)
        return cls(nnz_per_row, cells.astype(np.int32), counts.astype(np.int32))

    @classmethod
    def stacked(cls, matrices: Sequence["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically."""
        return cls(*map(np.concatenate, zip(*matrices)))

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        sums = np.zeros(len(self.counts))
        vector = vector.astype(float, copy=False)
        for rows, entries, starts in self._stretches():
            products = vector.take(self.columns[entries]) * self.values[entries]
            sums[rows] = np.add.reduceat(products, starts)
        return sums

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        sums = np.zeros(num_columns)
        vector = vector.astype(float, copy=False)
        for rows, entries, _ in self._stretches():
            products = np.repeat(vector[rows], self.counts[rows]) * self.values[entries]
            np.add.at(sums, self.columns[entries], products)
        return sums

    def _stretches(self) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Yield batches of non-empty rows as (row indices, entry slice, offsets in the slice)."""
        offsets = counts_to_offsets(self.counts)
        nonempty = np.flatnonzero(self.counts)
        boundaries = np.flatnonzero(
            np.diff(offsets[nonempty] // _ENTRIES_PER_BATCH, prepend=-1)
        )
        for rows in np.split(nonempty, boundaries)[1:]:
            start = offsets[rows[0]]
            end = offsets[rows[-1] + 1]
            yield rows, slice(start, end), offsets[rows] - start


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns (loss, gradient)."""
    x, (loss, grad) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_lbfgs_direction(grad, history)
        while -(predicted_change := grad @ step) > 1e-10:
            new_loss, new_grad = objective(x + step)
            if new_loss <= loss + 1e-4 * predicted_change:
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_grad - grad) > 0:
            history.append((step, grad_diff))
        x, loss, grad = x + step, new_loss, new_grad
    return x


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
