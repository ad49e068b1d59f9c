"""Compute singular values and right singular vectors of a small square matrix using qd methods.

The Gram matrix is never formed, since that would halve the precision of the small singular values.
Values follow Fernando and Parlett, "Accurate singular values and differential qd algorithms"
(1994), and vectors follow Dhillon and Parlett, "Orthogonal eigenvectors and relative gaps" (2004).
As in those papers, ``q`` and ``e`` are the squared diagonal and superdiagonal of a bidiagonal.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPSILON = float(np.finfo(float).eps)


class Bidiagonal(NamedTuple):
    """An upper bidiagonal matrix."""

    diagonal: np.ndarray
    above: np.ndarray


def bidiagonalize(matrix: np.ndarray) -> tuple[Bidiagonal, np.ndarray]:
    """Return ``B`` and ``V`` of a square ``matrix = U B V'`` by Householder bidiagonalization."""
    work = matrix.astype(float)
    right = np.eye(len(matrix))
    for k in range(len(work) - 1):
        normal = _householder_vector(work[k:, k])
        work[k:, k:] -= np.outer(2 * normal, normal @ work[k:, k:])
        normal = _householder_vector(work[k, k + 1 :])
        for block in (work[k:, k + 1 :], right[:, k + 1 :]):
            block -= np.outer(block @ normal, 2 * normal)
    return Bidiagonal(work.diagonal().copy(), work.diagonal(1).copy()), right


def squared_singular_values(matrix: Bidiagonal) -> np.ndarray:
    """Return all squared singular values in descending order, to high relative accuracy.

    Each dqds sweep subtracts a shift from a block's values and shrinks its superdiagonal, until a
    superdiagonal entry becomes negligible and the block splits in two.
    """
    blocks = [((matrix.diagonal**2).tolist(), (matrix.above**2).tolist(), 0.0)]
    converged = []
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            converged += [total_shift + value for value in q]
            continue
        pivots = _pivots(q, e, total_shift)
        split = len(e) if e[-1] <= EPSILON**2 * (total_shift + q[-1]) else len(pivots)
        if split < len(q):
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
            continue
        # A Newton step from zero cannot overshoot the smallest value, except by rounding error.
        shift = min(pivots) and (1 - 4 * len(q) * EPSILON) / sum(
            1 / pivot for pivot in pivots
        )
        while (transformed := _dqds_transform(q, e, shift)) is None:
            shift /= 2
        blocks.append((*transformed, total_shift + shift))
    return np.sort(converged)[::-1]


def right_singular_vectors(
    matrix: Bidiagonal, squared_values: np.ndarray
) -> np.ndarray:
    """Return one orthonormal row vector for each given leading, positive squared singular value.

    Values equal to machine precision would yield duplicate vectors. In that case, inverse
    iteration finds another orthogonal direction in their shared subspace.
    """
    vectors = np.zeros((len(squared_values), len(matrix.diagonal)))
    for i, squared_value in enumerate(squared_values.tolist()):
        basis = vectors[:i]
        vector = _normalize(_TwistedFactorization(matrix, squared_value).null_vector())
        if np.linalg.norm(basis @ vector) > 0.5:
            perturbed = _TwistedFactorization(
                matrix, squared_value * (1 + 64 * len(vector) * EPSILON)
            )
            vector = np.random.default_rng(i).normal(size=len(vector))
            for _ in range(4):
                vector = _normalize(perturbed.solve(_orthogonalize(basis, vector)))
        vectors[i] = _orthogonalize(basis, vector)
    return vectors


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal of the reflection that maps ``vector`` onto the first axis."""
    normal = vector / (np.abs(vector).max() or 1)
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return _normalize(normal)


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = _normalize(vector - (basis @ vector) @ basis)
    return vector


def _pivots(q: list[float], e: list[float], total_shift: float) -> list[float]:
    """Return the pivots of a zero-shift sweep, up to the first negligible entry of ``e``."""
    pivots = q[:1]
    for e_i, q_next in zip(e, q[1:]):
        if e_i <= EPSILON**2 * (total_shift + pivots[-1]):
            break
        pivots.append(q_next * (pivots[-1] / (pivots[-1] + e_i)))
    return pivots


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list] | None:
    """Apply one dqds transform, or return ``None`` if the shift exceeds the smallest value."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


class _TwistedFactorization:
    """Twisted factorization of ``B'B - shift``, twisted at the row where it is nearest singular."""

    def __init__(self, matrix: Bidiagonal, shift: float):
        q = (matrix.diagonal**2).tolist()
        e = (matrix.above**2).tolist()
        fallback_pivot = EPSILON**2 * shift
        top_aux, top_pivots = [-shift], []
        for q_i, e_i in zip(q, e):
            top_pivots.append(q_i + top_aux[-1] or fallback_pivot)
            top_aux.append(top_aux[-1] / top_pivots[-1] * e_i - shift)
        bottom_aux, bottom_pivots = [q[-1] - shift], []
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            bottom_pivots.append(e_i + bottom_aux[-1] or fallback_pivot)
            bottom_aux.append(bottom_aux[-1] / bottom_pivots[-1] * q_i - shift)

        twist_pivots = np.add(top_aux, bottom_aux[::-1]) + shift
        self._twist = twist = int(np.abs(twist_pivots).argmin())
        outer_pivots = np.array(top_pivots[:twist] + bottom_pivots[::-1][twist:])
        self._factors = matrix.diagonal[:-1] * matrix.above / outer_pivots
        self._pivots = np.insert(
            outer_pivots, twist, twist_pivots[twist] or fallback_pivot
        )

    def null_vector(self) -> np.ndarray:
        """Return an approximate null vector, whose small residual lies along the twist axis."""
        return self._outwards(np.eye(1, len(self._pivots), self._twist)[0])

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(B'B - shift) x = rhs`` for ``x``."""
        values = rhs.copy()
        for row in range(self._twist):
            values[row + 1] -= self._factors[row] * values[row]
        for row in reversed(range(self._twist, len(self._factors))):
            values[row] -= self._factors[row] * values[row + 1]
        return self._outwards(values / self._pivots)

    def _outwards(self, values: np.ndarray) -> np.ndarray:
        for row in reversed(range(self._twist)):
            values[row] -= self._factors[row] * values[row + 1]
        for row in range(self._twist, len(self._factors)):
            values[row + 1] -= self._factors[row] * values[row]
        return values
