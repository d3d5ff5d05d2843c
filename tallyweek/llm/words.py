"""Vectorized 64-bit hashing of words and word shingles.

A word is a run of anything but ASCII whitespace. ASCII letters are lowercased before hashing.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyweek.llm.arrays import (
    sliding_integer_view,
    mix64,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The hash, starting byte position and byte length of each word, with per-text offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the UTF-8 texts in a ragged byte array into hashed words."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return Words(
        hash_spans(lowercased, starts, lengths),
        starts,
        lengths,
        np.searchsorted(starts, offsets),
    )


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles as a ragged array.

    A text with fewer than ``width`` words yields a single shingle, and a text without words yields none.
    """
    counts = np.diff(words.offsets)
    # Zero padding between texts fills out short texts and keeps shingles from crossing text boundaries.
    padded_offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes
    window_hashes = sum(
        padded[i : i + padded_offsets[-1]] * multiplier
        for i, multiplier in enumerate(hash_multipliers(width))
    )

    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte blocks. Most words fit in a single block."""
    blocks = sliding_integer_view(data, "<u8")
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_indices = long_spans.repeat(n_tail_blocks)
    byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[span_indices] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(byte_offsets)), lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))
