"""Ragged arrays backed by flat NumPy buffers, with zero-copy conversion to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import DTypeLike


class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """Interpret an Arrow string or binary array as rows of `dtype` values. Nulls become empty rows."""
        array = array.cast(pa.large_binary())
        array = array.fill_null(b"") if array.null_count else array
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array) -> "Ragged":
        """Convert an Arrow array of numeric lists. Nulls become empty rows."""
        return cls.of_lengths(
            array.flatten().to_numpy(), array.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_padded(cls, matrix: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Convert a padded matrix, keeping the first `lengths[i]` values of row `i`."""
        return cls.of_lengths(
            matrix[np.arange(matrix.shape[1], dtype=lengths.dtype) < lengths[:, None]],
            lengths,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def regroup(self, offsets: np.ndarray) -> "Ragged":
        """Concatenate consecutive rows, so that output row `i` contains input rows `offsets[i]:offsets[i + 1]`."""
        return Ragged(self.values, self.offsets[offsets])

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def padded(self, width: int) -> np.ndarray:
        """Return a matrix with each row truncated or zero-padded to `width` values."""
        windows = sliding_window_view(np.pad(self.values, (0, width)), width)
        return windows[self.offsets[:-1]] * np.tri(width + 1, width, -1, bool).take(
            self.lengths, axis=0, mode="clip"
        )

    def sums(self, dtype: DTypeLike = np.float64) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        non_empty = self.lengths > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Each row's distinct values, which must fit 32 bits, in ascending order, and how often each occurs."""
        keys, counts = np.unique(
            self.row_numbers << 32 | self.values.astype(np.int64), return_counts=True
        )
        return (
            Ragged(
                keys & 0xFFFFFFFF, np.searchsorted(keys >> 32, np.arange(len(self) + 1))
            ),
            counts,
        )

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
