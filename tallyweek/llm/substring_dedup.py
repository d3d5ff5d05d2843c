"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A suffix array over the whole corpus would not fit in
one task, so the corpus is partitioned into passages such that equal windows are always compared:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings. Equal windows have equal
   anchors, so a window whose anchor occurs in no other document cannot match and need not be sorted.
2. Anchors are grouped by the location of their first occurrence, with the group key stored as ``home``.
   Adjacent windows in one group are merged into a passage, so a copied text is shuffled as a unit to
   the same task as its original.
3. Each task builds suffix arrays over its passages. Equal windows are then adjacent, and only those
   with the smallest ``doc_id`` are kept.
4. A group that is too large for one suffix array is split into parts. Each part emits the windows it
   kept, and these are deduplicated across parts by smallest ``doc_id``.

Hashes only determine where bytes are compared, so collisions never affect the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyweek.llm.arrays import (
    Batches,
    binary_column,
    sliding_integer_view,
    list_column,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
    find_runs,
    split_batches,
    runs_from_flags,
    iter_rows,
)
from tallyweek.llm.corpus import (
    join_by_id,
    deduplicate_by_id,
    select_texts,
    count_text_bytes,
    write_step,
)
from tallyweek.llm.packed import (
    bucket_count,
    partition_by_key,
    iter_key_groups,
    pack_records,
    packed_schema,
    map_buckets,
    make_records,
    unpack,
)
from tallyweek.llm.suffix_array import build_suffix_array
from tallyweek.operators.frames import look_up

SCAN_BYTES_LIMIT = 1 << 16
ANCHOR_GROUP_BYTES = 1 << 13
PASSAGE_BYTES = 1 << 15
# Only periodic text has the same anchor for this many windows. It is split into mostly identical chunks.
MAX_RUN_WINDOWS = 120

ANCHOR_RUN_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc", "<i8"),
        ("start", "<u4"),
        ("windows", "u1"),
        ("frequent", "?"),
    ]
)
GROUPED_RUN_DTYPE = np.dtype(
    [("home", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("windows", "u1")]
)
PASSAGE_SPAN_SCHEMA = "doc_id long, start long, end long, home long"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, array_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that also occurs under a smaller ``doc_id``.

    Texts are compared as unmodified UTF-8 bytes. Matches never cross document boundaries, and repeats
    within a single document are kept. Each suffix array covers one to two times ``array_bytes``.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal byte spans, end exclusive) and ``kept``,
    which is binary because a span may end inside a character. Null texts are treated as empty, rows
    with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest text. Other
    columns are ignored, texts may have any length, and an empty corpus returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    texts_df = deduplicate_by_id(select_texts(docs))
    candidates_df = write_step(_find_candidate_spans(texts_df, min_bytes))

    matches_df = write_step(
        join_by_id(texts_df, _group_spans_by_document(candidates_df, array_bytes))
        .mapInArrow(
            _extract_passages,
            "home long, part long, passage binary, doc_id long, start long",
        )
        .repartition("home", "part")
        .sortWithinPartitions("home", "part")
        .mapInArrow(
            partial(_search_passages, width=min_bytes, array_bytes=array_bytes),
            "doc_id long, start long, end long, window binary",
        )
    )
    unresolved_df = matches_df.filter(col("window").isNotNull())
    id_bounds_df = unresolved_df.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates_df = look_up(
        unresolved_df, id_bounds_df.filter("first_id < last_id"), ["window"], "inner"
    ).filter("doc_id > first_id")
    removed_spans_df = (
        matches_df.filter(col("window").isNull())
        .unionByName(duplicates_df.select(matches_df.columns))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    return join_by_id(texts_df, removed_spans_df, "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_candidate_spans(texts_df: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``home`` of each passage that may share a window with another text."""
    windows_per_anchor = (width - _anchor_bytes(width) + 2) // 2
    buckets = bucket_count(
        texts_df.sparkSession, count_text_bytes(texts_df) // windows_per_anchor
    )
    # Anchors only need enough bits to make collisions within a bucket rare.
    discard_bits = max(0, 32 - buckets.bit_length())

    def partition_anchors(batches: Batches) -> Batches:
        return partition_by_key(
            (
                runs
                for batch in batches
                for runs in _extract_anchor_runs(batch, width, discard_bits)
            ),
            buckets,
        )

    anchor_runs_df = texts_df.mapInArrow(
        partition_anchors, packed_schema(ANCHOR_RUN_DTYPE)
    )
    grouped_runs_df = map_buckets(
        anchor_runs_df,
        buckets,
        partial(_assign_anchor_groups, buckets=buckets),
        packed_schema(GROUPED_RUN_DTYPE),
    )
    return map_buckets(
        grouped_runs_df,
        buckets,
        partial(_merge_adjacent_runs, width=width),
        PASSAGE_SPAN_SCHEMA,
    )


def _anchor_bytes(width: int) -> int:
    return 8 * min(max(width // 16, 1), 4)


def _compute_window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the anchor of each window of ``data`` as a sliding minimum, doubling its span at each step."""
    anchor_length = _anchor_bytes(width)
    blocks = sliding_integer_view(data, "<u8").copy()
    count = len(data) - anchor_length + 1
    min_hashes = sum(
        blocks[8 * i : 8 * i + count] * factor
        for i, factor in enumerate(hash_multipliers(anchor_length // 8))
    )
    span, target_span = 1, width - anchor_length + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _extract_anchor_runs(
    batch: pa.RecordBatch, width: int, discard_bits: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one record per run of consecutive windows in a document that share an anchor."""
    (data, offsets), ids = to_ragged_bytes(batch["text"]), batch["doc_id"].to_numpy()
    boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
    for chunk_start in range(0, len(data) - width + 1, SCAN_BYTES_LIMIT):
        anchors = _compute_window_anchors(
            data[chunk_start : chunk_start + SCAN_BYTES_LIMIT + width - 1], width
        )
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[
            boundaries[
                slice(
                    *boundaries.searchsorted([chunk_start, chunk_start + len(anchors)])
                )
            ]
            - chunk_start
        ] = True
        starts, counts = runs_from_flags(is_run_start)
        num_splits = (counts - 1) // MAX_RUN_WINDOWS
        is_run_start[
            starts.repeat(num_splits) + MAX_RUN_WINDOWS * concat_ranges(1, num_splits)
        ] = True

        starts, counts = runs_from_flags(is_run_start)
        keys = mix64(anchors[starts]) >> discard_bits
        starts = starts + chunk_start
        rows = offsets.searchsorted(starts, "right") - 1
        records = make_records(
            ANCHOR_RUN_DTYPE,
            key=keys,
            doc=ids[rows],
            start=starts - offsets[rows],
            windows=counts,
        )
        yield records.compress(starts + width <= offsets[rows + 1])


def _assign_anchor_groups(batches: Batches, buckets: int) -> Batches:
    """Assign a group key to the runs of shared anchors and re-bucket them by document and offset.

    A frequent anchor uses its own hash as the group key.
    """
    for records, starts, lengths in iter_key_groups(batches, ANCHOR_RUN_DTYPE):
        records = records.compress((lengths > 1).repeat(lengths) | records["frequent"])
        starts, lengths = find_runs(records["key"])
        min_ids = np.minimum.reduceat(records["doc"], starts).repeat(lengths)
        max_ids = np.maximum.reduceat(records["doc"], starts).repeat(lengths)
        first_doc_starts = np.where(
            records["doc"] == min_ids, records["start"], np.iinfo(np.uint32).max
        )
        location_hashes = mix64(
            mix64(min_ids)
            + np.minimum.reduceat(first_doc_starts, starts).repeat(lengths)
            // ANCHOR_GROUP_BYTES
        )
        group_keys = np.where(records["frequent"], records["key"], location_hashes)
        runs = make_records(
            GROUPED_RUN_DTYPE,
            home=group_keys,
            doc=records["doc"],
            start=records["start"],
            windows=records["windows"],
        )
        runs = runs.compress((min_ids < max_ids) | records["frequent"])
        yield pack_records(
            runs, mix64(runs["doc"]) + runs["start"] // PASSAGE_BYTES, buckets
        )


def _merge_adjacent_runs(batches: Batches, width: int) -> Batches:
    """Merge adjacent runs of windows with the same group key into passages."""
    records = np.concatenate([unpack(batch, GROUPED_RUN_DTYPE) for batch in batches])
    records = records.take(np.lexsort((records["start"], records["doc"])))
    starts = records["start"].astype(np.int64)
    is_periodic = records["windows"] == MAX_RUN_WINDOWS
    cumulative_gaps = starts - lengths_to_offsets(records["windows"])[:-1]
    chunk_ids = np.where(is_periodic, -1 - starts, starts // PASSAGE_BYTES)
    first_indices, counts = find_runs(
        records["doc"], records["home"], cumulative_gaps, chunk_ids
    )
    ends = (starts + records["windows"])[first_indices + counts - 1] + width - 1
    group_keys = records["home"][first_indices].view(np.int64)
    yield pa.record_batch(
        {
            "doc_id": records["doc"][first_indices],
            "start": starts[first_indices],
            "end": ends,
            "home": group_keys,
        }
    )


def _group_spans_by_document(spans_df: DataFrame, array_bytes: int) -> DataFrame:
    """Collect each document's passages into ``spans``, salting oversized groups with ``part``.

    ``part`` is numbered from 1 in a group that is split, and is 0 otherwise.
    """
    part_counts_df = spans_df.groupBy("home").agg(
        ceil(F.sum(col("end") - col("start")) / array_bytes).alias("parts")
    )
    part = coalesce(1 + pmod(xxhash64("doc_id", "start"), col("parts")), lit(0))
    return (
        look_up(spans_df, part_counts_df.filter("parts > 1"), ["home"])
        .groupBy("doc_id")
        .agg(
            collect_list(struct("start", "end", "home", part.alias("part"))).alias(
                "spans"
            )
        )
    )


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten the ``spans`` column into each span's row index and a mapping of field name to values."""
    spans = batch["spans"].flatten()
    rows = np.arange(len(batch)).repeat(
        batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    return rows, {
        field.name: spans.field(field.name).to_numpy() for field in spans.type
    }


def _extract_passages(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        (data, offsets), (rows, spans) = to_ragged_bytes(batch["text"]), _flatten_spans(
            batch
        )
        lengths = spans["end"] - spans["start"]
        passages = binary_column(
            data[concat_ranges(offsets[rows] + spans["start"], lengths)],
            lengths_to_offsets(lengths),
        )
        columns = [
            spans["home"],
            spans["part"],
            passages,
            batch["doc_id"].take(rows),
            spans["start"],
        ]
        yield pa.record_batch(columns, ["home", "part", "passage", "doc_id", "start"])


def _search_passages(batches: Batches, width: int, array_bytes: int) -> Batches:
    """Search for duplicates, batching whole groups (or parts of split groups) into suffix arrays.

    Identical passages are added to each suffix array only once.
    """
    passage_ids: dict[bytes, int] = {}
    occurrences, buffered_bytes = [], 0
    for (_, part), rows in groupby(iter_rows(batches), itemgetter(0, 1)):
        for _, _, passage, doc_id, start in rows:
            buffered_bytes += 8 if passage in passage_ids else len(passage)
            occurrences.append(
                (passage_ids.setdefault(passage, len(passage_ids)), doc_id, start, part)
            )
        if buffered_bytes >= array_bytes:
            yield from _resolve_duplicate_spans(
                list(passage_ids), np.array(occurrences), width
            )
            passage_ids = {}
            occurrences = []
            buffered_bytes = 0
    if occurrences:
        yield from _resolve_duplicate_spans(
            list(passage_ids), np.array(occurrences), width
        )


def _resolve_duplicate_spans(
    passages: list[bytes], occurrences: np.ndarray, width: int
) -> Batches:
    """Yield the spans to remove from each passage occurrence, and the unresolved windows of split groups."""
    data = np.frombuffer(b"".join(passages), np.uint8)
    offsets = lengths_to_offsets([len(passage) for passage in passages])
    passage_ids, ids, starts, parts = occurrences.T
    lengths = np.diff(offsets)[passage_ids]
    first_ids = np.full(len(passages), np.iinfo(np.int64).max)
    np.minimum.at(first_ids, passage_ids, ids)
    is_duplicate = ids > first_ids[passage_ids]
    yield _build_match_batch(
        ids[is_duplicate], starts[is_duplicate], lengths[is_duplicate]
    )

    window_counts = np.where(is_duplicate, 0, lengths - width + 1)
    rows = np.arange(len(occurrences)).repeat(window_counts)
    window_offsets = concat_ranges(0, window_counts)
    positions = offsets[passage_ids][rows] + window_offsets
    candidates = _filter_candidate_passages(data, offsets, width)
    sizes = np.diff(offsets)[candidates]
    repeat_mask = np.zeros(len(data), bool)
    byte_indices = concat_ranges(offsets[candidates], sizes)
    repeat_mask[byte_indices] = find_repeated_windows(
        data[byte_indices], lengths_to_offsets(sizes), first_ids[candidates], width
    )
    is_repeat = repeat_mask[positions]
    run_starts, counts = find_runs(rows, is_repeat)
    run_starts, counts = (
        run_starts[is_repeat[run_starts]],
        counts[is_repeat[run_starts]],
    )
    yield _build_match_batch(
        ids[rows[run_starts]],
        starts[rows[run_starts]] + window_offsets[run_starts],
        counts + width - 1,
    )

    unresolved = np.flatnonzero(~is_repeat & (parts > 0)[rows])
    all_windows = np.lib.stride_tricks.sliding_window_view(data, width)
    for chunk_start in range(0, len(unresolved), SCAN_BYTES_LIMIT):
        chunk = unresolved[chunk_start : chunk_start + SCAN_BYTES_LIMIT]
        window_bytes = binary_column(
            all_windows[positions[chunk]].ravel(), width * np.arange(len(chunk) + 1)
        )
        yield _build_match_batch(
            ids[rows[chunk]],
            starts[rows[chunk]] + window_offsets[chunk],
            width,
            window_bytes,
        )


def _filter_candidate_passages(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of passages that share a window hash with another passage.

    Many passages share only a short anchor and do not need to be sorted.
    """
    counts = np.diff(offsets) - width + 1
    id_bits = len(offsets).bit_length()
    positions = concat_ranges(offsets[:-1], counts)
    blocks = sliding_integer_view(data, "<u8").copy()
    shifts = _block_offsets(width)
    hashes = sum(
        blocks[shift:].take(positions) * factor
        for shift, factor in zip(shifts, hash_multipliers(len(shifts)), strict=True)
    )
    keys = np.sort(
        hashes >> id_bits << id_bits
        | np.arange(len(counts), dtype=np.uint64).repeat(counts)
    )
    matches = np.flatnonzero(
        (keys[1:] >> id_bits == keys[:-1] >> id_bits) & (keys[1:] != keys[:-1])
    )
    passage_ids = keys[np.concatenate([matches, matches + 1])] & (1 << id_bits) - 1
    return np.flatnonzero(np.bincount(passage_ids.astype(np.int64)))


def _block_offsets(width: int) -> list[int]:
    """Return the start offsets of the eight-byte blocks that cover a window."""
    return [*range(0, width - 8, 8), width - 8]


def _build_match_batch(
    ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    windows: pa.Array | None = None,
) -> pa.RecordBatch:
    windows = pa.nulls(len(ids), pa.binary()) if windows is None else windows
    return pa.record_batch(
        {"doc_id": ids, "start": starts, "end": starts + lengths, "window": windows}
    )


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask over the ragged bytes marking the start of each window that also occurs under a smaller id."""
    order = build_suffix_array(data, offsets)
    text_indices = np.arange(len(ids), dtype=np.int32).repeat(np.diff(offsets))[order]
    is_full_window = order + width <= offsets[1:][text_indices]
    order = order[is_full_window].astype(np.intp)
    doc_ids = ids[text_indices[is_full_window]]

    blocks = sliding_integer_view(data, "<u8")
    is_run_start = np.zeros(len(order), bool)
    is_run_start[:1] = True
    for shift in _block_offsets(width):
        block = blocks[shift:][order]
        is_run_start[1:] |= block[1:] != block[:-1]
    starts, lengths = runs_from_flags(is_run_start)
    is_repeat = np.zeros(len(data), bool)
    is_repeat[order] = doc_ids > np.minimum.reduceat(doc_ids, starts).repeat(lengths)
    return is_repeat


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        (data, offsets), (rows, spans) = to_ragged_bytes(batch["text"]), _flatten_spans(
            batch
        )
        # Leave a one-position gap after each text so that spans of adjacent texts are not merged.
        shift = offsets[rows] + rows
        starts = np.sort(spans["start"] + shift)
        ends = np.sort(spans["end"] + shift)
        run_starts, counts = runs_from_flags(starts > np.concatenate([[-1], ends])[:-1])
        starts = starts[run_starts] - shift[run_starts]
        ends = ends[run_starts + counts - 1] - shift[run_starts]
        rows = rows[run_starts]

        bounds = rows.searchsorted(np.arange(len(batch) + 1))
        kept_bytes = np.delete(
            data, concat_ranges(offsets[rows] + starts, ends - starts)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": list_column(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
                ),
                "kept": binary_column(
                    kept_bytes, offsets - lengths_to_offsets(ends - starts)[bounds]
                ),
            }
        )
