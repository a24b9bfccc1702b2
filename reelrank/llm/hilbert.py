"""Shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

from reelrank.llm.vectors import nearest_orthogonal, normalise_rows

KEY_BITS = 60
MAX_DIMENSIONS = 15
MAX_SHIFT = 0.25


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row's cell in a grid with ``bits`` bits per axis (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def augment_items(items: np.ndarray, max_norm: float) -> np.ndarray:
    """Map items onto a unit sphere by scaling them and adding one dimension.

    The item nearest to an augmented query then has the largest inner product (Bachrach et al., 2014).
    ``max_norm`` is the largest L2 norm of any item.
    """
    scaled = items / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([normalise_rows(queries), np.zeros(len(queries))])


@dataclass(frozen=True)
class Curve:
    """A Hilbert ordering of points after projection, a near-uniform mapping to the unit cube, and a shift."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    def keys(self, points: np.ndarray) -> np.ndarray:
        bits = KEY_BITS // len(self.shift)
        # Projections are roughly normal, so this approximation of the normal CDF makes them roughly uniform.
        uniform_points = 0.5 + 0.5 * np.tanh(
            0.85 * (points - self.centre) @ self.projection
        )
        cells = (uniform_points + self.shift) / (1 + MAX_SHIFT) * 2**bits
        return hilbert_keys(cells.clip(0, 2**bits - 1), bits)


def generate_curves(sample: np.ndarray, n_curves: int, seed: int) -> list[Curve]:
    """Generate curves with random axes and shifts, so neighbours separated on one curve can be close on another."""
    rng = np.random.default_rng(seed)
    n_axes = min(MAX_DIMENSIONS, sample.shape[1])
    curves = []
    for _ in range(n_curves):
        axes = nearest_orthogonal(rng.normal(size=(sample.shape[1], n_axes)))
        std = np.maximum((sample @ axes).std(axis=0), 1e-9)
        curves.append(
            Curve(sample.mean(axis=0), axes / std, rng.uniform(0, MAX_SHIFT, n_axes))
        )
    return curves
