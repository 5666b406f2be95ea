"""Hilbert curve orderings of vectors that tend to keep inner-product neighbours close together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of grid dimensions per curve, and bits of resolution per dimension.
AXES, AXIS_BITS = 15, 4
# Maximum random shift of a grid, as a fraction of its side length.
MAX_SHIFT = 0.125


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, "Programming the Hilbert Curve")."""
    axes = cells.T.astype(np.uint16, order="C")
    for level in reversed(range(1, bits)):
        low_mask = np.uint16(2**level - 1)
        for axis in axes:
            is_reflected = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_reflected)
            axes[0] ^= swap_mask | low_mask * is_reflected
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    parity = np.zeros(len(cells), np.uint16)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves fitted to a sample of vectors, each with its own random projection and shift.

    An extra dimension maps all indexed vectors onto a sphere whose ``radius`` is the maximum vector norm.
    This reduces maximum inner product search to nearest neighbour search for the normalized query.
    """

    radius: float
    projection: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, count: int, seed: int
    ) -> HilbertCurves:
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample / radius)
        dim = points.shape[1]
        bases = [
            np.linalg.qr(rng.normal(size=(max(dim, AXES), AXES)))[0][:dim]
            for _ in range(count)
        ]
        projected = points @ (projection := np.hstack(bases))
        shifts = rng.uniform(0, MAX_SHIFT, count * AXES)
        return cls(
            radius,
            projection,
            projected.mean(axis=0),
            projected.std(axis=0) + 1e-9,
            shifts,
        )

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert key on each curve."""
        points = _project_to_sphere(
            vectors
            / np.where(is_query, np.linalg.norm(vectors, axis=1), self.radius)[:, None]
        )
        # Approximate the normal CDF so that points are distributed evenly across cells.
        cdf_values = 0.5 + 0.5 * np.tanh(
            0.85 * (points @ self.projection - self.centres) / self.spreads
        )
        cells = (cdf_values + self.shifts) / (1 + MAX_SHIFT) * 2**AXIS_BITS
        return hilbert_keys(cells.reshape(-1, AXES), AXIS_BITS).reshape(
            len(vectors), -1
        )


def _project_to_sphere(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))]
    )
