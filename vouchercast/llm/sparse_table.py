"""Constant-time range minimum queries, and searches for the nearest value below a threshold."""

import numpy as np


class SparseTable:
    """A table whose row ``k`` stores the minimum of the ``2 ** k`` values starting at each index.

    Windows are truncated at the end of the array. See Bender and Farach-Colton (2000).
    """

    def __init__(self, values: np.ndarray):
        self._minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._minima)):
            previous = self._minima[level - 1]
            half_width = 1 << level - 1
            self._minima[level] = previous
            np.minimum(
                previous[:-half_width],
                previous[half_width:],
                out=self._minima[level, :-half_width],
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[start, end)``. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._minima[levels, starts], self._minima[levels, ends - (1 << levels)]
        )

    def next_below(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start with a value below its threshold.

        Uses binary search, and requires that such a value exists.
        """
        positions = starts.copy()
        for level in reversed(range(len(self._minima))):
            positions += (self._minima[level, positions] >= thresholds) << level
        return positions

    def previous_below(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Like :meth:`next_below`, but search backwards from each start."""
        positions = starts.copy()
        for level in reversed(range(len(self._minima))):
            window_starts = np.maximum(positions + 1 - (1 << level), 0)
            positions -= (self._minima[level, window_starts] >= thresholds) << level
        return positions
