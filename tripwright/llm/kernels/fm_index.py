"""An FM-index (Ferragina and Manzini, 2000) with vectorized multi-pattern search."""

import numpy as np

# Suffix array sampling interval, in text positions. Bounds the number of steps needed to locate a match.
_SAMPLE_RATE = 8


class FmIndex:
    """An FM-index over a sequence of positive integers less than `alphabet_size`."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        bit_width = (alphabet_size - 1).bit_length()
        text = np.append(symbols, 0).astype(np.min_scalar_type(alphabet_size))
        suffixes = suffix_array(text, bit_width)
        self._last_column = _WaveletTree(text[suffixes - 1], bit_width)
        is_sampled = suffixes % _SAMPLE_RATE == 0
        self._sampled = _RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each pattern `symbols[start:start + length]` by backward search."""
        bounds = np.zeros((2, len(starts)), np.int64)
        bounds[1] = self._last_column.size
        remaining = lengths.copy()
        active = np.flatnonzero(lengths)
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            bounds[:, active] = low, high = self._last_column.sorted_rank(
                symbol, bounds[:, active]
            )
            active = active[(low < high) & (remaining[active] > 0)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        for steps in range(_SAMPLE_RATE):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._last_column.sorted_place(rows[~is_sampled])
        return positions


def suffix_array(text: np.ndarray, bit_width: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. `text` has `bit_width` bits per symbol and ends in its only 0."""
    size, prefix_length = len(text), 62 // bit_width
    padded = np.pad(text, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys |= padded[offset : offset + size]
    sorted_suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        sorted_suffixes[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start[:-1])
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return sorted_suffixes


class _RankedBits:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(counts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class _WaveletTree:
    """A wavelet tree with one bit vector per level, in the wavelet matrix layout of Claude and Navarro (2012).

    Levels partition the symbols starting from the least significant bit, so the leaves are sorted. A traversal
    therefore returns the number of smaller symbols plus the rank, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray, bit_width: int):
        self.size, self._levels = len(symbols), []
        for bit in range(bit_width):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(_RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller stored symbols plus its own occurrences before the given position."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, symbols >> bit & 1, positions)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: return the `sorted_rank` of the symbols stored at `positions`."""
        for level in self._levels:
            positions = self._descend(level, level.at(positions), positions)
        return positions

    @staticmethod
    def _descend(
        level: _RankedBits, is_set: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones_count = level.ones_before(positions)
        return np.where(is_set, level.zeros + ones_count, positions - ones_count)
