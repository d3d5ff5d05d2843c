"""Byte-aligned variable-length encoding of 32-bit integers, with separate control and data streams.

See Lemire, Kurz and Rupp, "Stream VByte: Faster Byte-Oriented Integer Compression" (2018). Each value
takes one to four little-endian bytes. A control byte stores the lengths of four values in two bits
each, so a table lookup gives all four offsets and avoids byte-by-byte decoding.
"""

import numpy as np

from tallyweek.llm.arrays import sliding_integer_view, lengths_to_offsets

# Lookup tables indexed by control byte: each value's length, start offset, bit mask and stored-byte flags.
LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(4) & 3) + 1
STARTS = LENGTHS.cumsum(axis=1) - LENGTHS
MASKS = ((1 << 8 * LENGTHS) - 1).astype(np.uint32)
IS_STORED = (np.arange(4) < LENGTHS[:, :, None]).reshape(256, 16)
GROUP_BYTES = LENGTHS.sum(axis=1)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.ravel()[: len(values)] = values
    codes = (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, groups.view(np.uint8).ravel().compress(
        IS_STORED.take(control, axis=0).ravel()
    )


def decode_values(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values."""
    offsets = lengths_to_offsets(GROUP_BYTES.take(control))
    if offsets[-1] != len(data) or count > 4 * len(control):
        raise ValueError("The control bytes do not describe this data.")
    starts = STARTS.take(control, axis=0).ravel() + offsets[:-1].repeat(4)
    return (
        sliding_integer_view(data, "<u4")[starts] & MASKS.take(control, axis=0).ravel()
    )[:count]
