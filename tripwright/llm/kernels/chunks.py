"""Text chunking and caching, to run expensive operations once per distinct word rather than per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from tripwright.llm.kernels.ragged import Ragged
from tripwright.llm.kernels.words import mix, random_numbers

_CACHE_BYTES = 56 << 20
# A cache key is the chunk's zero-padded bytes, with its length encoded in the last byte.
_KEY_BYTES = 32
# Limits the number of live Python objects while computing chunk results.
_CHUNKS_PER_CALL = 8_192


class ChunkCache:
    """A direct-mapped cache of the numeric row `compute` returns for each text chunk, sized to `capacity` bytes.

    Each chunk hashes to one slot, and a collision evicts the previous entry. Chunks too long for a key and rows
    with more than `width` values are not cached, so they are computed once per call.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], Ragged],
        dtype: DTypeLike,
        width: int = 12,
        capacity: int = _CACHE_BYTES,
    ):
        slot_dtype = np.dtype(
            [
                ("key", np.uint64, _KEY_BYTES // 8),
                ("row", dtype, (width,)),
                ("length", np.uint16),
            ]
        )
        self._compute = compute
        self._dtype = dtype
        self._width = width
        self._slots = np.zeros(max(1, capacity // slot_dtype.itemsize), slot_dtype)

    def rows_for(self, chunks: Ragged) -> Ragged:
        encoded = chunks.to_binary().dictionary_encode()
        unique_chunks = Ragged.from_binary(encoded.dictionary)
        keys = unique_chunks.padded(_KEY_BYTES)
        keys[:, -1] = np.minimum(unique_chunks.lengths + 1, 255)
        keys = keys.view(np.uint64)
        slot_indices = (
            mix(keys) @ random_numbers(keys.shape[1], seed=4) % len(self._slots)
        ).astype(np.int64)
        entries = self._slots.take(slot_indices)
        is_hit = (entries["key"] == keys).all(axis=1)
        rows = Ragged.from_padded(entries["row"], entries["length"]).to_binary()
        row_indices = np.arange(len(unique_chunks))
        if len(misses := np.flatnonzero(~is_hit)):
            computed = self._computed(encoded.dictionary.take(misses))
            cacheable = np.flatnonzero(
                (unique_chunks.lengths[misses] < _KEY_BYTES)
                & (computed.lengths <= self._width)
            )
            self._store(
                slot_indices[misses[cacheable]],
                keys[misses[cacheable]],
                computed.take(cacheable),
            )
            row_indices[misses] = len(rows) + np.arange(len(misses))
            rows = pa.concat_arrays([rows, computed.to_binary()])
        return Ragged.from_binary(
            rows.take(row_indices.take(encoded.indices)), self._dtype
        )

    def _computed(self, chunks: pa.Array) -> Ragged:
        batch_starts = range(0, len(chunks), _CHUNKS_PER_CALL)
        batches = [
            self._compute(chunks[start : start + _CHUNKS_PER_CALL])
            for start in batch_starts
        ]
        values = np.concatenate([batch.values for batch in batches]).astype(self._dtype)
        return Ragged.of_lengths(
            values, np.concatenate([batch.lengths for batch in batches])
        )

    def _store(self, slot_indices: np.ndarray, keys: np.ndarray, rows: Ragged) -> None:
        entries = np.empty(len(slot_indices), self._slots.dtype)
        entries["key"], entries["row"], entries["length"] = (
            keys,
            rows.padded(self._width),
            rows.lengths,
        )
        self._slots.put(slot_indices, entries)


def encode_by_chunks(texts: Ragged, cache: ChunkCache) -> Ragged:
    """Encode each text as token ids, for a byte-level tokenizer with the standard pre-tokenization pattern.

    The pattern always splits before a space followed by a non-whitespace character, and between an ASCII letter
    and an ASCII non-letter. The chunks between these boundaries can therefore be encoded independently.
    """
    data = texts.values
    is_boundary = _leading_space_mask(texts)
    is_letter = (data | 32) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return cache.rows_for(Ragged(data, boundaries)).regroup(
        np.searchsorted(boundaries, texts.offsets)
    )


def merge_chunks(chunks: Ragged) -> Ragged:
    """Reduce the row count by merging adjacent chunks wherever the pre-tokenizer will split them again."""
    end_offsets = chunks.offsets[1:]
    return Ragged(
        chunks.values,
        np.append(0, end_offsets[~_leading_space_mask(chunks)[end_offsets]]),
    )


def _leading_space_mask(texts: Ragged) -> np.ndarray:
    """Flag spaces followed by a visible character in the same text, with one entry per byte plus one for the end."""
    data = texts.values
    # In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    starts_visible = (data - 0x21 < 0x5E) | (data - 0xC3 < 0x1E) | (data >= 0xE4)
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & starts_visible[1:]
    mask[texts.offsets - 1] = False
    return mask
