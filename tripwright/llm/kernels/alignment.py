"""Word-level edit distance using banded alignment (Ukkonen, 1985)."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_SLACK = 16
_ROWS_PER_BATCH = 128


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> bool:
    """Check whether the Levenshtein distance between `a` and `b` is at most `max_distance`.

    A narrow band gives an upper bound on the distance, which may be sufficient. The band is widened until an
    alignment within `max_distance` is found or every path outside the band would exceed it.
    """
    a, b = sorted((a, b), key=len)
    if len(b) - _multiset_intersection_size(a, b) > max_distance:
        return False
    max_slack = (max_distance - (len(b) - len(a))) // 2
    slack = min(_INITIAL_SLACK, max_slack)
    while banded_distance(a, b, slack, max_distance) > max_distance:
        if slack == max_slack:
            return False
        slack = min(8 * slack, max_slack)
    return True


def banded_distance(
    shorter: np.ndarray, longer: np.ndarray, slack: int, max_distance: float = math.inf
) -> float:
    """Return the minimum alignment cost in a band extending `slack` diagonals past the start and end diagonals.

    Exits early with infinity once the cost is certain to exceed `max_distance`.
    """
    width = len(longer) - len(shorter) + 2 * slack + 1
    band_windows = sliding_window_view(
        np.pad(longer.astype(np.int64), (slack, slack + 1), constant_values=-1), width
    )
    # Each cell stores its cost minus its column index, so consecutive insertions reduce to a running minimum.
    row = np.abs(np.arange(width) - slack) - np.arange(width)
    for batch_start in range(0, len(shorter), _ROWS_PER_BATCH):
        words = shorter[batch_start : batch_start + _ROWS_PER_BATCH, None]
        for substitution_costs in (
            band_windows[batch_start : batch_start + len(words)] != words
        ).astype(np.int64):
            deletion_costs = row[1:] + 2
            row += substitution_costs
            np.minimum(row[:-1], deletion_costs, out=row[:-1])
            np.minimum.accumulate(row, out=row)
        if (row + np.arange(width)).min() > max_distance:
            return math.inf
    end_index = width - 1 - slack
    return int(row[end_index]) + end_index


def _multiset_intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the matches in any alignment."""
    values, counts = np.unique(a, return_counts=True)
    b = np.sort(b)
    return int(
        np.minimum(
            counts, np.searchsorted(b, values, "right") - np.searchsorted(b, values)
        ).sum()
    )
