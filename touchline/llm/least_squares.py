"""Non-negative least squares (NNLS) solver for wide, sparse matrices."""

import numpy as np

_GAIN_TOLERANCE = 1e-3
_LINEAR_DEPENDENCE_TOLERANCE = 1e-9
_MAX_STEPS_PER_ROW = 8


def solve_nonnegative(
    rows: np.ndarray, values: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||A x - target||``.

    Column ``j`` of ``A`` holds ``values[j]`` at row indices ``rows[j]``. Uses the Lawson-Hanson
    active set method, so ``x`` has at most as many positive entries as ``A`` has rows.
    """
    solution = np.zeros(len(rows))
    rows, values = rows.T.copy(), values.T.copy()
    active = _ActiveSet(rows, values, target)
    for _ in range(_MAX_STEPS_PER_ROW * len(target)):
        gains = np.einsum(
            "ij,ij->j", active.misfit(solution[active.members]).take(rows), values
        )
        best_column = int(gains.argmax())
        if gains[best_column] < _GAIN_TOLERANCE or not active.add(best_column):
            break
        while (fitted := active.solve()).min() <= 0:
            # Step towards the unconstrained optimum until a coefficient hits zero, then drop it.
            current = solution[active.members]
            steps = np.where(fitted <= 0, current, np.inf) / (
                current + np.abs(fitted) + 1e-300
            )
            solution[active.members] = np.maximum(
                current + steps.min() * (fitted - current), 0
            )
            solution[active.remove(int(steps.argmin()))] = 0
        solution[active.members] = fitted
    return solution


class _ActiveSet:
    """The active columns and their inverse Gram matrix, maintained with rank-one updates."""

    def __init__(
        self, rows: np.ndarray, values: np.ndarray, target: np.ndarray
    ) -> None:
        self._rows = rows
        self._values = values
        self._target = target
        self._space = np.zeros((len(target) + 1, len(target) + 1))
        self.members = np.empty(0, int)

    @property
    def _inverse(self) -> np.ndarray:
        return self._space[: len(self.members), : len(self.members)]

    def _combination(
        self, columns: np.ndarray | list[int], coeffs: np.ndarray | int
    ) -> np.ndarray:
        entries = self._values[:, columns] * coeffs
        return np.bincount(
            self._rows[:, columns].ravel(), entries.ravel(), len(self._target)
        )

    def _products(self, vector: np.ndarray) -> np.ndarray:
        return (
            vector[self._rows[:, self.members]] * self._values[:, self.members]
        ).sum(axis=0)

    def misfit(self, coeffs: np.ndarray) -> np.ndarray:
        return self._target - self._combination(self.members, coeffs)

    def solve(self) -> np.ndarray:
        coeffs = self._inverse @ self._products(self._target)
        # One step of iterative refinement corrects rounding errors accumulated by the updates.
        return coeffs + self._inverse @ self._products(self.misfit(coeffs))

    def add(self, column_index: int) -> bool:
        """Add a column, or return False if it is linearly dependent on the active columns."""
        column = self._combination([column_index], 1)
        dot_products = self._products(column)
        coeffs = self._inverse @ dot_products
        squared_residual = np.square(
            column - self._combination(self.members, coeffs)
        ).sum()
        if squared_residual < _LINEAR_DEPENDENCE_TOLERANCE or len(self.members) == len(
            self._target
        ):
            return False
        self._space[len(self.members)] = self._space[:, len(self.members)] = 0
        self.members = np.append(self.members, column_index)
        self._update(np.append(coeffs, -1), 1 / squared_residual)
        return True

    def remove(self, position: int) -> int:
        """Remove the active column at ``position`` and return its column index."""
        column_index = self.members[position]
        inverse = self._inverse
        self._update(inverse[position].copy(), -1 / inverse[position, position])
        inverse[position] = inverse[-1]
        inverse[:, position] = inverse[:, -1]
        self.members[position] = self.members[-1]
        self.members = self.members[:-1]
        return column_index

    def _update(self, vector: np.ndarray, factor: float) -> None:
        np.add(self._inverse, np.outer(factor * vector, vector), out=self._inverse)
