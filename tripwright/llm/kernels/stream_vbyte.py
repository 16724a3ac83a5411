"""Stream VByte (Lemire, Kurz and Rupp, 2018): variable-byte integer encoding with a separate control stream.

Each value takes one to four little-endian data bytes. Each control byte stores `length - 1` for four values,
using two bits per value, least significant bits first. The last group of four is zero-padded.
"""

import numpy as np

# Lookup tables by control byte: the four value lengths, offsets and bit masks, and which of the 16 bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_STORED_BYTE_MASK = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values, returning the control bytes and the data bytes."""
    values = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    codes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8).compress(
        _STORED_BYTE_MASK.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from the control and data bytes produced by `encode`."""
    group_bytes = _GROUP_BYTES.take(control)
    starts = _STARTS.take(control, axis=0)
    starts += (np.cumsum(group_bytes) - group_bytes)[:, None]
    uint32_windows = np.ndarray(
        len(data) + 1, "<u4", np.pad(data, (0, 4)), strides=(1,)
    )
    return (uint32_windows.take(starts) & _MASKS.take(control, axis=0)).ravel()[:count]
