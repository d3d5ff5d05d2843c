"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is its bytes evaluated as a polynomial in ``base``, modulo the prime 2^61 - 1. Since
``f(x + y) = f(x) * base^len(y) + f(y)``, the chunks of a large text can be hashed by different tasks,
shifted by the number of bytes after them, and summed in any order. Matching fingerprints only identify
candidate duplicates: each is then compared with the retained text, one chunk at a time.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from tallyweek.llm.arrays import Batches, binary_column, to_ragged_bytes, concat_ranges
from tallyweek.llm.corpus import join_by_id, deduplicate_by_id, select_texts, write_step
from tallyweek.operators.frames import look_up, union_all, with_group_totals

HASH_MODULUS = (1 << 61) - 1
HASH_BASE = 1_181_783_497_276_652_981
CHUNK_BYTES = 1 << 16


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, base: int = HASH_BASE
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``fingerprint`` for each text.

    Texts must be non-null and ids unique. The result does not depend on the chunk size.
    """
    if not 0 < chunk_bytes <= 1 << 22:
        raise ValueError("chunk_bytes must be between 1 and 4 MiB.")
    n_bytes = octet_length("text").cast("long")
    short_text_chunks = texts.filter(n_bytes <= chunk_bytes).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        lit(0).cast("long").alias("start"),
        col("text").cast("binary").alias("chunk"),
    )
    long_text_chunks = _split_into_chunks(
        texts.filter(n_bytes > chunk_bytes), chunk_bytes
    ).repartition("doc_id", "start")
    hash_chunks = partial(_compute_shifted_hashes, base=base)
    return (
        short_text_chunks.unionByName(long_text_chunks)
        .mapInArrow(hash_chunks, "doc_id long, n_bytes long, term long")
        .groupBy("doc_id", "n_bytes")
        .agg(
            (F.sum(col("term").cast("decimal(19)")) % HASH_MODULUS)
            .cast("long")
            .alias("fingerprint")
        )
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, base: int = HASH_BASE
) -> DataFrame:
    """Group documents with identical texts and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document. Fingerprint
    collisions are detected and regrouped, so the result is exact for any ``base``. Null text is
    treated as empty. Rows with a null id are dropped, and duplicate ids are reduced to the row
    with the greatest text. Other columns are ignored, and an empty corpus returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    group_keys = ["n_bytes", "fingerprint"]
    pending = write_step(compute_fingerprints(texts, chunk_bytes, base))
    resolved_dfs = []
    while True:
        groups = pending.groupBy(*group_keys).agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        candidates = write_step(look_up(pending, groups, group_keys))
        mismatches = _find_mismatched_chunks(
            texts, candidates.filter("group_size > 1"), chunk_bytes
        )
        if mismatches.count() == 0:
            members = union_all([*resolved_dfs, candidates])
            return members.selectExpr(
                "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
            )
        verified = candidates.join(mismatches, "doc_id", "left_anti").drop("group_size")
        resolved_dfs.append(
            with_group_totals(verified, ["keep_id"], group_size=count("*"))
        )
        pending = write_step(
            candidates.join(mismatches, "doc_id", "left_semi").select(
                "doc_id", *group_keys
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    return join_by_id(
        docs, find_exact_duplicates(docs).filter("kept").select("doc_id"), "left_semi"
    ).to(docs.schema)


def _find_mismatched_chunks(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return a candidate's ``doc_id`` once per chunk that differs from the same chunk of its ``keep_id``.

    The join streams one pair of chunks at a time, and Spark splits partitions skewed by heavily duplicated texts.
    """
    chunks = write_step(
        _split_into_chunks(
            join_by_id(texts, candidates.select("doc_id", "keep_id")), chunk_bytes
        )
    )
    originals = chunks.filter("doc_id = keep_id").select(
        "keep_id", "start", col("chunk").alias("original")
    )
    pairs = look_up(
        chunks.filter("doc_id != keep_id"), originals, ["keep_id", "start"], "inner"
    )
    return pairs.filter("chunk != original").select("doc_id")


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into rows of ``n_bytes``, ``start`` and ``chunk``. Empty texts produce no rows."""

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = to_ragged_bytes(batch["text"])
            lengths = np.diff(offsets)
            chunk_counts = -(-lengths // chunk_bytes)
            row_indices = np.arange(len(batch)).repeat(chunk_counts)
            starts = chunk_bytes * concat_ranges(0, chunk_counts)
            chunks = binary_column(
                data, np.append(offsets[row_indices] + starts, len(data))
            )
            passthrough = batch.drop_columns("text").take(row_indices)
            names = [*passthrough.column_names, "n_bytes", "start", "chunk"]
            yield pa.record_batch(
                [*passthrough.columns, lengths[row_indices], starts, chunks], names
            )

    return texts.mapInArrow(
        chunk_batches,
        f"{texts.drop('text').schema.toDDL()}, n_bytes long, start long, chunk binary",
    )


def _compute_shifted_hashes(batches: Batches, base: int) -> Batches:
    powers = [1]
    for batch in batches:
        data, offsets = to_ragged_bytes(batch["chunk"])
        for _ in range(len(powers), np.diff(offsets).max(initial=0)):
            powers.append(powers[-1] * base % HASH_MODULUS)
        # Split the powers into high and low bits so the dot product with a chunk's bytes cannot overflow.
        power_halves = np.stack(np.divmod(np.array(powers[::-1]), 1 << 31))
        trailing_bytes = (
            batch["n_bytes"].to_numpy() - batch["start"].to_numpy() - np.diff(offsets)
        ).tolist()
        terms = []
        for (start, end), shift in zip(
            pairwise(offsets.tolist()), trailing_bytes, strict=True
        ):
            high, low = (
                power_halves[:, len(powers) - (end - start) :] @ data[start:end]
            ).tolist()
            terms.append(
                ((high << 31) + low) * pow(base, shift, HASH_MODULUS) % HASH_MODULUS
            )
        yield batch.select(["doc_id", "n_bytes"]).append_column(
            "term", pa.array(terms, pa.int64())
        )
