"""A matrix-free block Jacobi-Davidson solver for the largest eigenpairs of a symmetric operator.

Applying the operator requires a table scan, so every step processes a block of vectors at once. Only blocks are held in
memory, never the operator's full matrix. See Sleijpen and van der Vorst, "A Jacobi-Davidson iteration method for linear
eigenvalue problems" (1996), and for the inner solver Paige and Saunders, "Solution of sparse indefinite systems of
linear equations" (1975).
"""

from collections.abc import Callable

import numpy as np

Operator = Callable[[np.ndarray], np.ndarray]

# Extra eigenpairs refined beyond those requested. They widen the gap to the rest of the spectrum, which saves scans.
GUARD_PAIRS = 16
INNER_STEPS = 4
MAX_ROUNDS = 200

_INNER_TOLERANCE = 0.1
_BLOCKS_PER_BASIS = 8
_EPSILON = np.finfo(float).eps


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.inf, denominator)


def minres(
    operator: Operator, rhs: np.ndarray, steps: int, tolerance: float
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system for each column of `rhs`, with one block product per iteration.

    Stops after `steps` iterations, or once every residual norm is at most `tolerance` times its initial value.
    """
    residual = beta = np.linalg.norm(rhs, axis=0)
    threshold = tolerance * beta
    vector = _safe_divide(rhs, beta)
    solution, prev_vector, direction, prev_direction = np.zeros((4, *rhs.shape))
    cosine = 1.0
    sine = 0.0
    prev_cosine = 1.0
    prev_sine = 0.0
    for _ in range(steps):
        if (np.abs(residual) <= threshold).all():
            break
        next_vector = operator(vector) - beta * prev_vector
        alpha = (vector * next_vector).sum(axis=0)
        next_vector -= alpha * vector
        next_beta = np.linalg.norm(next_vector, axis=0)

        # Apply the previous two Givens rotations to the new Lanczos matrix column, then a third to zero its subdiagonal.
        pivot = cosine * alpha - prev_cosine * sine * beta
        superdiag = sine * alpha + prev_cosine * cosine * beta
        second_superdiag = prev_sine * beta
        diagonal = np.hypot(pivot, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(pivot, diagonal)
        sine = _safe_divide(next_beta, diagonal)
        prev_direction, direction = direction, _safe_divide(
            vector - superdiag * direction - second_superdiag * prev_direction, diagonal
        )
        solution += cosine * residual * direction
        residual = -sine * residual
        prev_vector = vector
        vector = _safe_divide(next_vector, next_beta)
        beta = next_beta
    return solution


def _project_out(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return the component of `block` that is orthogonal to the orthonormal columns of `basis`."""
    return block - basis @ (basis.T @ block)


def _orthonormalise(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Orthonormalise `block` against `basis`, dropping dependent directions. A second pass removes rounding error."""
    block = _safe_divide(block, np.linalg.norm(block, axis=0))
    for cutoff in (1e-8, 0.5):
        singular_vectors, singular_values, _ = np.linalg.svd(
            _project_out(basis, block), full_matrices=False
        )
        block = singular_vectors[:, singular_values > cutoff]
    return block


def _solve_correction_equations(
    operator: Operator, settled: np.ndarray, values: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Approximately solve `P (A - value) P t = -residual` for each Ritz pair, where `P` projects out `settled`."""

    def apply_projected_operator(block: np.ndarray) -> np.ndarray:
        block = _project_out(settled, block)
        return _project_out(settled, operator(block) - values * block)

    return minres(
        apply_projected_operator,
        -_project_out(settled, residuals),
        INNER_STEPS,
        _INNER_TOLERANCE,
    )


def largest_eigenpairs(
    operator: Operator, dimension: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    A pair is locked once its residual is within the rounding error of the operator products and all larger pairs are
    locked. It is then deflated from the search space. Raises `RuntimeError` if not converged within `MAX_ROUNDS`.
    """
    count, block_size = min(count, dimension), min(count + GUARD_PAIRS, dimension)
    locked_values = np.zeros(0)
    locked_vectors = np.zeros((dimension, 0))
    basis = image = locked_vectors
    new_vectors = _orthonormalise(
        locked_vectors,
        np.random.default_rng(0).standard_normal((dimension, block_size)),
    )
    for _ in range(MAX_ROUNDS):
        basis = np.hstack([basis, new_vectors])
        image = np.hstack([image, operator(new_vectors)])
        reduced = basis.T @ image
        values, rotation = (
            np.flip(part, -1) for part in np.linalg.eigh((reduced + reduced.T) / 2)
        )
        basis, image = basis @ rotation, image @ rotation
        residuals = _project_out(locked_vectors, image - values * basis)

        # The reduced matrix is symmetric in exact arithmetic, so its asymmetry measures the products' rounding error.
        scale = np.abs(np.concatenate([locked_values, values])).max()
        tolerance = 8 * np.sqrt(dimension) * _EPSILON * scale + np.linalg.norm(
            reduced - reduced.T, 2
        )
        n_converged = int(
            np.cumprod(np.linalg.norm(residuals, axis=0) <= tolerance).sum()
        )
        locked_values = np.append(locked_values, values[:n_converged])
        locked_vectors = np.hstack([locked_vectors, basis[:, :n_converged]])
        if len(locked_values) >= count:
            order = np.argsort(-locked_values, kind="stable")[:count]
            return locked_values[order], locked_vectors[:, order]

        active = slice(n_converged, n_converged + block_size)
        retained = slice(
            n_converged, n_converged + (_BLOCKS_PER_BASIS - 1) * block_size
        )
        corrections = _solve_correction_equations(
            operator,
            np.hstack([locked_vectors, basis[:, active]]),
            values[active],
            residuals[:, active],
        )
        basis = basis[:, retained]
        image = image[:, retained]
        full_basis = np.hstack([locked_vectors, basis])
        if not (new_vectors := _orthonormalise(full_basis, corrections)).size:
            new_vectors = _orthonormalise(full_basis, residuals[:, active])
    raise RuntimeError(
        f"Only {len(locked_values)} of {count} eigenpairs settled in {MAX_ROUNDS} rounds."
    )
