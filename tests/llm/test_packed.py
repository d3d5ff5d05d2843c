"""Tests that packed shuffles preserve every record and avoid skew from hot keys."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyweek.llm import packed
from tallyweek.llm.arrays import mix64

RECORD_DTYPE = np.dtype([("key", "<u8"), ("doc", "<i8"), ("frequent", "?")])


def make_skewed_records() -> np.ndarray:
    doc_ids = np.arange(30_000)
    return packed.make_records(
        RECORD_DTYPE,
        key=mix64(np.where(doc_ids % 3 == 0, 7, doc_ids // 6 + 100)),
        doc=doc_ids,
    )


def assert_groups_complete_or_flagged(groups, records):
    seen_doc_ids = []
    key_counts = Counter(records["key"].tolist())
    for chunk, starts, lengths in groups:
        seen_doc_ids += chunk["doc"].tolist()
        for first_record, length in zip(chunk[starts], lengths, strict=True):
            assert first_record["frequent"] == (key_counts[first_record["key"]] > 4)
            assert first_record["frequent"] or length == key_counts[first_record["key"]]
    assert sorted(seen_doc_ids) == records["doc"].tolist()


def test_hot_key_is_distributed_across_all_buckets():
    records = make_skewed_records()
    packed_table = pa.Table.from_batches(
        packed.partition_by_key(np.array_split(records, 7), 16)
    )
    buckets = [
        packed_table.filter(pc.field("bucket") == bucket).to_batches()
        for bucket in range(16)
    ]
    groups = [
        group
        for batches in buckets
        for group in packed.iter_key_groups(iter(batches), RECORD_DTYPE)
    ]
    assert_groups_complete_or_flagged(groups, records)
    assert max(len(chunk) for chunk, _, _ in groups) < 1.3 * len(records) / 16


def test_rows_stay_densely_packed_with_large_bucket_count():
    records = packed.make_records(
        RECORD_DTYPE, key=mix64(np.arange(packed.BUCKET_RECORDS))
    )
    assert (
        len(records) / len(packed.pack_records(records, records["key"], 30_000_000))
        > 90
    )


@pytest.mark.parametrize(
    "buckets", [packed.MAX_DIRECT_BUCKETS, packed.MAX_DIRECT_BUCKETS + 1, 30_000_000]
)
def test_records_are_routed_to_correct_bucket(spark, buckets):
    doc_ids = np.arange(3000)
    records = packed.make_records(
        RECORD_DTYPE,
        key=mix64(doc_ids % 20) + (doc_ids % 7).astype(np.uint64),
        doc=doc_ids,
    )
    packed_table = pa.Table.from_batches(
        packed.pack_records(chunk, chunk["key"], buckets)
        for chunk in np.split(records, 10)
    )
    unpack, dtype = packed.unpack, RECORD_DTYPE

    def collect_doc_ids(batches):
        yield pa.record_batch(
            {
                "docs": [
                    np.sort(
                        np.concatenate(
                            [unpack(batch, dtype)["doc"] for batch in batches]
                        )
                    )
                ]
            }
        )

    actual_df = packed.map_buckets(
        spark.createDataFrame(packed_table),
        buckets,
        collect_doc_ids,
        "docs array<long>",
    )
    bucket_ids = records["key"] % buckets
    assert sorted(row.docs for row in actual_df.collect()) == sorted(
        doc_ids[bucket_ids == bucket_id].tolist() for bucket_id in set(bucket_ids)
    )


def test_oversized_bucket_flushes_hot_keys_early(monkeypatch):
    monkeypatch.setattr(packed, "BUCKET_RECORDS", 1000)
    records = make_skewed_records()
    groups = list(
        packed.iter_key_groups(
            (
                packed.pack_records(chunk, chunk["key"], 1)
                for chunk in np.split(records, 300)
            ),
            RECORD_DTYPE,
        )
    )
    assert_groups_complete_or_flagged(groups, records)
    assert len(groups) > 3
