"""Matrix operations on bounded-size batches within a single Spark task."""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCORES_PER_CHUNK = 2**21
DIMENSIONS_PER_CHUNK = 256


def to_matrix(vectors: pa.Array, column_keys: pa.Array | None = None) -> np.ndarray:
    """Convert vectors to a dense matrix with one row per vector.

    Sparse vectors get one column per key in ``column_keys``, plus a final column summing the values of all other keys.
    """
    if column_keys is None:
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)
    offsets = vectors.offsets.to_numpy()
    entries = slice(offsets[0], offsets[-1])
    n_columns = len(column_keys) + 1
    rows = np.repeat(np.arange(len(vectors)), np.diff(offsets))
    columns = (
        pc.index_in(vectors.keys[entries], column_keys)
        .fill_null(len(column_keys))
        .to_numpy()
    )
    sums = np.bincount(
        rows * n_columns + columns,
        vectors.items[entries].to_numpy(),
        len(vectors) * n_columns,
    )
    return sums.astype(float, copy=False).reshape(-1, n_columns)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def true_column_indices(mask: np.ndarray) -> pa.Array:
    """Return the column indices of the true values in each row."""
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))


def chunked_dot_products(
    queries: pa.Array, items: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the query-by-item dot product matrix in row chunks, as (start row index, scores) pairs."""
    if len(queries) == 0 or len(items) == 0:
        return
    rows_per_chunk = max(1, SCORES_PER_CHUNK // len(items))
    key_blocks = [None]
    if pa.types.is_map(queries.type):
        keys = pc.unique(queries.keys)
        key_blocks = [
            keys[i : i + DIMENSIONS_PER_CHUNK]
            for i in range(0, len(keys) or 1, DIMENSIONS_PER_CHUNK)
        ]

    def to_dense_block(vectors: pa.Array, block: int) -> np.ndarray:
        return (
            to_matrix(vectors)
            if key_blocks[block] is None
            else to_matrix(vectors, key_blocks[block])[:, :-1]
        )

    get_item_block = lru_cache(maxsize=1)(
        lambda block: np.ascontiguousarray(to_dense_block(items, block).T)
    )
    for start in range(0, len(queries), rows_per_chunk):
        chunk = queries[start : start + rows_per_chunk]
        scores = to_dense_block(chunk, 0) @ get_item_block(0)
        for block in range(1, len(key_blocks)):
            scores += to_dense_block(chunk, block) @ get_item_block(block)
        yield start, scores


def kth_largest_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th largest value, or -inf if there are fewer than k columns.

    The bound is the k-th largest of the column-group maxima, which is much cheaper than exact top-k selection.
    """
    n_rows, n_columns = scores.shape
    if n_columns < k:
        return np.full(n_rows, -np.inf)
    n_groups = min(n_columns, max(8 * k, 128))
    maxima = (
        scores[:, : n_columns - n_columns % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    return np.partition(maxima, -k, axis=1)[:, -k]


def rank_within_groups(sorted_groups: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its group of consecutive equal values."""
    starts = np.flatnonzero(np.diff(sorted_groups, prepend=-1))
    sizes = np.diff(starts, append=len(sorted_groups))
    return (np.arange(len(sorted_groups)) - np.repeat(starts, sizes) + 1).astype(
        np.int32
    )


def nearest_centroid_indices(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    return (
        (points @ centroids.T - 0.5 * (centroids**2).sum(axis=1))
        .argmax(axis=1)
        .astype(np.int32)
    )


def fit_centroids(
    sample: np.ndarray, n_clusters: int, iterations: int = 5
) -> np.ndarray:
    """Fit up to ``n_clusters`` k-means centroids for partitioning. The sample must be in random order."""
    centroids = sample[:n_clusters]
    for _ in range(iterations):
        chunks = np.array_split(
            sample, -(-len(sample) * len(centroids) // SCORES_PER_CHUNK)
        )
        labels = np.concatenate(
            [nearest_centroid_indices(chunk, centroids) for chunk in chunks]
        )
        sizes = np.bincount(labels)
        sums = np.stack([np.bincount(labels, feature) for feature in sample.T], axis=1)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def minimise_non_negative(
    quadratic: np.ndarray, linear: np.ndarray, warm_start: np.ndarray | None = None
) -> np.ndarray:
    """Solve a batch of quadratic programs: minimise x'Qx - 2 l'x subject to x >= 0, for positive definite Q.

    ``warm_start`` is a mask of the components expected to be positive. It affects speed but not the solution.
    """

    def solve_free_set(
        is_free: np.ndarray, linear: np.ndarray, quadratic: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        system, (batch_idx, fixed_idx) = quadratic.copy(), np.nonzero(~is_free)
        system[batch_idx, fixed_idx] = 0
        system[batch_idx, fixed_idx, fixed_idx] = 1
        candidate = (
            np.linalg.solve(system, (linear * is_free)[:, :, None])[:, :, 0] * is_free
        )
        return candidate, (quadratic @ candidate[:, :, None])[:, :, 0] - linear

    return _block_principal_pivoting(solve_free_set, warm_start, linear, quadratic)


def ridge_non_negative(
    features: np.ndarray,
    targets: np.ndarray,
    penalties: np.ndarray,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Solve a batch of ridge regressions: minimise |features x - targets|^2 + penalty |x|^2 subject to x >= 0.

    With fewer samples than features, solve the dual problem for the residuals, since that system is smaller.
    """

    def regularised_gram(vectors: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        gram = vectors @ vectors.mT
        gram.reshape(len(vectors), -1)[:, :: vectors.shape[1] + 1] += penalties[:, None]
        return gram

    def solve_free_set(
        is_free: np.ndarray,
        _: np.ndarray,
        features: np.ndarray,
        targets: np.ndarray,
        penalties: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        free_features, (batch_idx, fixed_idx) = features.copy(), np.nonzero(~is_free)
        free_features[batch_idx, :, fixed_idx] = 0
        residuals = np.linalg.solve(
            regularised_gram(free_features, penalties), targets[:, :, None]
        )
        coefficients = (residuals.mT @ features)[:, 0]
        return coefficients * is_free, -penalties[:, None] * coefficients

    linear = (targets[:, None, :] @ features)[:, 0]
    if features.shape[1] < features.shape[2]:
        return _block_principal_pivoting(
            solve_free_set, warm_start, linear, features, targets, penalties
        )
    return minimise_non_negative(
        regularised_gram(features.mT, penalties), linear, warm_start
    )


def _block_principal_pivoting(
    solver: Callable,
    warm_start: np.ndarray | None,
    linear: np.ndarray,
    *solver_args: np.ndarray
) -> np.ndarray:
    """Solve a batch of non-negative problems by block principal pivoting (Kim and Park, 2011).

    ``solver`` returns the exact solution for the free variables (assumed positive) and the gradients of the rest.
    Variables that violate the KKT conditions are swapped between the free and fixed sets until none remain.
    """
    rank = linear.shape[1]
    solution = np.zeros_like(linear)
    unsolved, is_free = np.arange(len(linear)), (linear > 0) & (
        True if warm_start is None else warm_start
    )
    min_violated, retries = np.full(len(linear), rank + 1), np.zeros(len(linear), int)
    while len(unsolved):
        candidate, gradients = solver(is_free, linear, *solver_args)
        tolerance = 1e-11 * np.abs(linear).max(axis=1, keepdims=True)
        violated = np.where(is_free, candidate < 0, gradients < -tolerance)
        solution[unsolved] = candidate
        if not violated.any():
            break

        # Swapping all violating variables can cycle. After three swaps without progress, swap only the last variable.
        n_violated = violated.sum(axis=1)
        retries, min_violated = np.where(
            n_violated < min_violated, 3, retries - 1
        ), np.minimum(n_violated, min_violated)
        is_free = is_free ^ (
            violated
            & (
                (retries[:, None] >= 0)
                | (violated.cumsum(axis=1) == n_violated[:, None])
            )
        )
        unsolved, linear, is_free, min_violated, retries, *solver_args = (
            values[n_violated > 0]
            for values in (
                unsolved,
                linear,
                is_free,
                min_violated,
                retries,
                *solver_args,
            )
        )
    return np.abs(solution)
