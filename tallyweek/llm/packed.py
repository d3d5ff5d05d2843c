"""Packed shuffles for very large numbers of small records, such as one per shingle of a corpus.

One row per record would cost several times the size of the record. Instead, each task emits one row per
bucket, with one binary column per byte position (a byte plane), which also lets shuffle compression
remove near-constant bytes. Records are NumPy structured arrays. Records partitioned by key have the
fields ``key``, ``doc`` and ``frequent``.

The bucket count grows with the corpus, so a task would eventually have only one record per bucket. Above
``MAX_DIRECT_BUCKETS``, a row therefore covers a *span* of adjacent buckets, and a second shuffle routes each
record to its final bucket. With 30 million buckets (about 100 TB of text), a row still holds 90 records.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyweek.llm.arrays import (
    Batches,
    binary_column,
    mix64,
    lengths_to_offsets,
    to_ragged_bytes,
    find_runs,
)

BUCKET_RECORDS = 1 << 19
MAX_DIRECT_BUCKETS = 1 << 14
HOT_KEY_THRESHOLD = 64


def bucket_count(spark: SparkSession, records: int) -> int:
    """Return a bucket count large enough that each bucket fits in task memory and every core gets one."""
    return max(spark.sparkContext.defaultParallelism, -(-records // BUCKET_RECORDS))


def packed_schema(dtype: np.dtype) -> str:
    """Return the DDL schema of packed rows.

    In rows that need a second shuffle, ``bucket`` is the span's first bucket and ``within`` holds each
    record's offset from it.
    """
    return ", ".join(
        [
            "bucket long",
            "within binary",
            *(f"byte{i} binary" for i in range(dtype.itemsize)),
        ]
    )


def map_buckets(
    packed: DataFrame, buckets: int, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Shuffle packed rows and stream each bucket through ``func``. ``buckets`` must match the count used to pack."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)

    if (span := _buckets_per_row(buckets)) > 1:
        packed = _repack_by_bucket(packed, span)
    return packed.groupBy("bucket").applyInArrow(process_bucket, schema)


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, leaving the other fields zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_records(
    records: np.ndarray, partition_hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack records into one row per bucket or span of buckets. Records with equal hashes share a bucket."""
    return _build_packed_rows(
        records,
        (partition_hashes % buckets).astype(np.min_scalar_type(buckets)),
        _buckets_per_row(buckets),
    )


def unpack(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    byte_planes = [to_ragged_bytes(batch[f"byte{i}"])[0] for i in range(dtype.itemsize)]
    return np.stack(byte_planes).T.copy().view(dtype).ravel()


def partition_by_key(chunks: Iterable[np.ndarray], buckets: int) -> Batches:
    """Hash-partition records by key and pack them, salting hot keys to avoid skew.

    A hot key's records are all flagged ``frequent``, and one is left unsalted so that it reaches the key's
    own bucket. In any bucket, :func:`iter_key_groups` therefore sees either all records of a key or the flag.
    """
    for records in _coalesce_chunks(chunks):
        partition_hashes = records["key"].copy()
        hot_indices = _mark_hot_keys(records)
        partition_hashes[hot_indices] += mix64(records["doc"][hot_indices])
        yield pack_records(records, partition_hashes, buckets)


def iter_key_groups(
    batches: Batches, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a bucket's records sorted by key, with the start and length of each key's group.

    Each key either appears in a single group or has all its records flagged ``frequent``. When the buffer
    grows too large, hot keys are flagged and their records flushed early, so no key can exhaust memory.
    """
    buffer = []
    num_buffered = 0
    flush_threshold = 2 * BUCKET_RECORDS
    for batch in batches:
        buffer.append(unpack(batch, dtype))
        num_buffered += len(buffer[-1])
        if num_buffered > flush_threshold:
            records = np.concatenate(buffer)
            hot_indices = _mark_hot_keys(records)
            yield _group_by_key(records[hot_indices])
            buffer = [np.delete(records, hot_indices)]
            num_buffered = len(buffer[0])
            flush_threshold = max(flush_threshold, 2 * num_buffered)
    yield _group_by_key(np.concatenate(buffer))


def _buckets_per_row(buckets: int) -> int:
    """Return the number of buckets a row covers. The square root balances row sizes between the two shuffles."""
    return 1 if buckets <= MAX_DIRECT_BUCKETS else math.isqrt(buckets)


def _build_packed_rows(
    records: np.ndarray, bucket: np.ndarray, span: int
) -> pa.RecordBatch:
    base_bucket = bucket // span * span
    order = np.argsort(base_bucket, kind="stable")
    starts, lengths = find_runs(base_bucket[order])
    offsets = lengths_to_offsets(lengths)
    bucket_offsets = pa.nulls(len(starts), pa.binary())
    if span > 1:
        bucket_offsets = binary_column(
            (bucket - base_bucket)[order].astype(np.min_scalar_type(span)), offsets
        )
    byte_planes = records.take(order).view(np.uint8).reshape(-1, records.itemsize).T
    columns = {
        f"byte{i}": binary_column(plane, offsets) for i, plane in enumerate(byte_planes)
    }
    return pa.record_batch(
        {
            "bucket": base_bucket[order[starts]].astype(np.int64),
            "within": bucket_offsets,
            **columns,
        }
    )


def _repack_by_bucket(packed: DataFrame, span: int) -> DataFrame:
    """Repack each span's rows by final bucket, salting the span into ``span`` groups to keep each group small."""
    record_dtype = np.dtype(
        f"V{sum(name.startswith('byte') for name in packed.columns)}"
    )
    bucketed_dtype = np.dtype([("record", record_dtype), ("bucket", "<i8")])

    def unpack_with_bucket(batch: pa.RecordBatch) -> np.ndarray:
        bucket_offsets = to_ragged_bytes(batch["within"])[0].view(
            np.min_scalar_type(span)
        )
        return make_records(
            bucketed_dtype,
            record=unpack(batch, record_dtype),
            bucket=batch["bucket"].to_numpy()[:1] + bucket_offsets,
        )

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_chunks(map(unpack_with_bucket, batches)):
            yield _build_packed_rows(records["record"], records["bucket"], 1)

    salted_df = packed.withColumn("lane", pmod(xxhash64(*packed.columns), lit(span)))
    return salted_df.groupBy("bucket", "lane").applyInArrow(
        repack, packed_schema(record_dtype)
    )


def _coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= BUCKET_RECORDS:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _mark_hot_keys(records: np.ndarray) -> np.ndarray:
    """Flag the records of hot keys as ``frequent`` in place, and return the indices of all but one per key."""
    keys = np.sort(records["key"])
    hot_keys = np.unique(
        keys[HOT_KEY_THRESHOLD:][keys[HOT_KEY_THRESHOLD:] == keys[:-HOT_KEY_THRESHOLD]]
    )
    if len(hot_keys) == 0:
        return np.empty(0, np.int64)
    hot_indices = np.flatnonzero(
        hot_keys.take(hot_keys.searchsorted(records["key"]), mode="clip")
        == records["key"]
    )
    records["frequent"][hot_indices] = True
    return np.delete(
        hot_indices, np.unique(records["key"][hot_indices], return_index=True)[1]
    )


def _group_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    records = records.take(np.argsort(records["key"]))
    starts, lengths = find_runs(records["key"])
    is_hot = np.zeros(len(starts), bool)
    is_hot[starts.searchsorted(np.flatnonzero(records["frequent"]), "right") - 1] = True
    records["frequent"] = is_hot.repeat(lengths)
    return records, starts, lengths
