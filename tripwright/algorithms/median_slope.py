"""Theil-Sen slope estimation with a bounded number of pairwise slopes in memory."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_SLOPES_IN_MEMORY = 1_000_000


def median_slope(x_column: str, y_column: str) -> Column:
    """Return the lower median pairwise slope of two arrays, or null for one point. X values must strictly increase."""

    @F.pandas_udf("double")
    def median_slope_udf(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(map(lower_median_slope, x, y), dtype="Float64")

    return median_slope_udf(x_column, y_column)


def lower_median_slope(
    x: np.ndarray, y: np.ndarray, in_memory: int = _MAX_SLOPES_IN_MEMORY
) -> float | None:
    """Find the lower median slope by quickselect, recomputing slopes on each pass until at most `in_memory` remain."""
    remaining = len(x) * (len(x) - 1) // 2
    if not remaining:
        return None
    rank, low, high = (remaining - 1) // 2, -np.inf, np.inf

    def iter_candidates() -> Iterator[np.ndarray]:
        for lag in range(1, len(x)):
            slopes = (y[lag:] - y[:-lag]) / (x[lag:] - x[:-lag])
            yield slopes[(slopes >= low) & (slopes <= high)]

    while remaining > in_memory:
        samples = sorted(
            slopes[len(slopes) // 2] for slopes in iter_candidates() if len(slopes)
        )
        pivot = samples[len(samples) // 2]
        count_lt, count_le = np.sum(
            [
                ((slopes < pivot).sum(), (slopes <= pivot).sum())
                for slopes in iter_candidates()
            ],
            axis=0,
        )
        if rank < count_lt:
            high, remaining = np.nextafter(pivot, -np.inf), count_lt
        elif rank < count_le:
            return float(pivot)
        else:
            low, remaining, rank = (
                np.nextafter(pivot, np.inf),
                remaining - count_le,
                rank - count_le,
            )
    return float(np.partition(np.concatenate(list(iter_candidates())), rank)[rank])
