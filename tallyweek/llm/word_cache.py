"""A per-task cache that tokenizes each distinct word once instead of at every occurrence."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweek.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    to_ragged_bytes,
    concat_ranges,
)
from tallyweek.llm.words import hash_spans

CACHE_SLOTS = 1 << 22
MAX_CACHE_BYTES = 32 << 20

EncodeWords = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


class WordCache:
    """Cache the token ids of words. The cache is cleared when full, so its memory use is bounded.

    A word is any span of text whose boundaries no token crosses; the caller determines where its
    tokenizer allows a split.
    """

    def __init__(self):
        self._forget()

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_start: np.ndarray,
        encode_words: EncodeWords,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets of ragged texts. ``is_word_start`` flags each word's first byte.

        ``encode_words`` encodes a column of uncached words and returns their ids as a ragged array.
        """
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = binary_column(data, boundaries).dictionary_encode()
        entries = self._entries(dict_encoded.dictionary.view(pa.string()), encode_words)

        # Gather from a small per-batch lookup table so that lookups stay in the CPU cache.
        starts = self.offsets[entries]
        counts = self.offsets[entries + 1] - starts
        lookup_table = self.ids[concat_ranges(starts, counts)]
        word_indices = dict_encoded.indices.to_numpy()
        starts = lengths_to_offsets(counts).take(word_indices)
        counts = counts.take(word_indices)
        return (
            lookup_table[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[boundaries.searchsorted(offsets)],
        )

    def _entries(self, words: pa.Array, encode_words: EncodeWords) -> np.ndarray:
        if self.words.nbytes + self.ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        data, offsets = to_ragged_bytes(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) % CACHE_SLOTS
        # A hash collision overwrites the slot, so every hit must be verified against the cached word.
        entries = self.slots[slots]
        misses = np.flatnonzero(pc.not_equal(self.words.take(entries), words))
        if len(misses):
            new_words = words.take(misses)
            ids, offsets = encode_words(new_words)
            entries[misses] = self.slots[slots[misses]] = len(self.words) + np.arange(
                len(new_words)
            )
            self.words = pa.concat_arrays([self.words, new_words])
            self.offsets = np.concatenate([self.offsets, len(self.ids) + offsets[1:]])
            self.ids = np.concatenate([self.ids, ids])
        return entries

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = (
            pa.array([""]),
            np.empty(0, np.int32),
            np.zeros(2, np.int64),
        )
        self.slots = np.zeros(CACHE_SLOTS, np.int32)


def to_ragged_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(list(map(len, id_lists)))
    return np.fromiter(chain.from_iterable(id_lists), np.int32, offsets[-1]), offsets
