"""Vectorized word tokenization and shingle hashing for batches of texts.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from tripwright.llm.kernels.ragged import Ragged, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word boundaries in the UTF-8 bytes of `texts`; `offsets[i]` is the index of the first word of text `i`."""

    def __init__(self, texts: pa.Array):
        self.texts = Ragged.from_binary(texts)
        self.lowered = lower_ascii(self.texts.values)
        self.in_word = (
            (self.lowered - ord("a") < 26)
            | (self.lowered - ord("0") < 10)
            | (self.lowered >= 0x80)
        )
        self.starts, self.ends = runs(self.in_word, self.texts.offsets)
        self.offsets = np.searchsorted(self.starts, self.texts.offsets)

    def spellings(self) -> Ragged:
        """Return one row of lowercased bytes per word."""
        return Ragged.of_lengths(self.lowered[self.in_word], self.ends - self.starts)

    def hashes(self) -> Ragged:
        """Return one row of 32-bit word hashes per text."""
        return Ragged(
            hash_spans(self.lowered, self.starts, self.ends).astype(np.uint32),
            self.offsets,
        )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (data - ord("A") < 26).view(np.uint8) * np.uint8(32)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the runs of true values in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def random_numbers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_GAMMA
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_blocks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return mix(
            blocks[positions] & _LOW_BYTE_MASKS[np.minimum(limits - positions, 8)]
        )

    hashes = hash_blocks(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    extra_block_counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    spans = np.repeat(long_spans, extra_block_counts)
    steps = concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        spans,
        mix(
            hash_blocks(starts[spans] + 8 * steps, ends[spans])
            + steps.astype(np.uint64)
        ),
    )
    return hashes


def hash_shingles(words: Ragged, size: int) -> Ragged:
    """Compute a 64-bit hash of each `size`-word shingle. A shorter text is one shingle, unless it has no words."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded = np.insert(
        words.values.astype(np.uint64), np.repeat(words.offsets[1:], pad_lengths), 0
    )
    words = Ragged.of_lengths(padded, words.lengths + pad_lengths)
    rolling_hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for offset in range(size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.lengths - size + 1, 0)
    return Ragged.of_lengths(
        mix(rolling_hashes[concat_ranges(words.offsets[:-1], counts)]), counts
    )


def occurrence_numbers(rows: Ragged) -> np.ndarray:
    """Count the earlier occurrences of each 64-bit value within its row."""
    keys = pd.Series(rows.values + rows.row_numbers.astype(np.uint64) * GOLDEN_GAMMA)
    duplicates = keys[keys.duplicated()]
    occurrences = np.zeros(len(keys), np.uint64)
    occurrences[duplicates.index] = (
        duplicates.groupby(duplicates, sort=False).cumcount() + 1
    )
    return occurrences
