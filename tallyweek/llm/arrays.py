"""NumPy and Arrow helpers for executor-side code.

A *ragged* array is a flat array and its ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic, pseudorandom odd 64-bit multipliers for combining hashes by position."""
    return mix64(np.arange(1, count + 1)) | 1


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    is_run_start[:1] = True
    return runs_from_flags(is_run_start)


def runs_from_flags(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a boolean mask of run starts."""
    starts = is_run_start.nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(is_run_start)
    return starts, ends - starts


def sliding_integer_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer at each byte offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def to_ragged_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged byte view of a string or binary column, which must not contain nulls."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )
    offsets = offsets[column.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per item."""
    offsets_buffer = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def list_column(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per item."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def iter_slices(offsets: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive items totalling about ``target_size`` elements. Items are never split."""
    starts, lengths = find_runs(offsets[:-1] // target_size)
    return (
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in iter_slices(to_ragged_bytes(batch["text"])[1], target_bytes):
            yield batch[row_slice]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple. Batches must have a flat schema and no nulls."""
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            ),
            strict=True
        )
