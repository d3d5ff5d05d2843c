"""Exact Jaccard self-join of the sets in one task, using set relations to skip redundant work.

See Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).

*Index-level skipping.* Each token's posting list is split into blocks by set size, and each block is
sorted by token position. Once an entry fails the position filter, the rest of its block is skipped.

*Answer-level skipping.* A set that is close to an already processed set is never compared directly with
its candidates. Its overlaps are derived from that set's, using the posting lists of the differing tokens.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from tallyweek.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# Derive a set's overlaps from another set if they differ in at most this fraction of its tokens.
DERIVABLE_SHARE = 0.25


def min_overlap(size, other_size, percent: int):
    """Return the minimum overlap for sets of these sizes to reach ``percent`` Jaccard similarity."""
    return -(-percent * (size + other_size) // (100 + percent))


def min_candidate_size(size, percent: int):
    """Return the minimum size of a matching set, which is also the minimum overlap with any match."""
    return -(-percent * size // 100)


class SetIndex:
    """Inverted index over sets sorted by ascending ``sizes``, with ragged ``tokens`` in one global order.

    A set may list fewer tokens than its size. The omitted tokens sort first and are unique to that set.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: np.ndarray, offsets: np.ndarray, percent: int
    ):
        self.sizes = sizes
        self.offsets = offsets
        self.percent = percent
        self.lengths = np.diff(offsets)
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.marks = np.zeros(len(vocabulary), bool)
        self.holders = np.arange(len(sizes)).repeat(self.lengths)
        set_sizes = sizes[self.holders]
        self.positions = np.arange(len(tokens)) - offsets[1:][self.holders] + set_sizes
        self.prefix_lengths = np.maximum(
            self.lengths - min_candidate_size(sizes, percent) + 1, 0
        )

        # A set is only probed by sets at least as large, so the index prefix can be shorter than the probe prefix.
        indexed = np.flatnonzero(
            self.positions <= set_sizes - min_overlap(set_sizes, set_sizes, percent)
        )
        self.radix = int(sizes[-1]) + 1
        blocks = self.tokens[indexed] * self.radix + set_sizes[indexed]
        order = np.lexsort((self.positions[indexed], blocks))
        indexed, blocks = indexed[order], blocks[order]
        self.block_starts, block_lengths = find_runs(blocks)
        self.block_keys = blocks[self.block_starts]
        self.block_lengths = block_lengths
        self.entry_keys = (
            np.arange(len(block_lengths)).repeat(block_lengths) * self.radix
            + self.positions[indexed]
        )
        self.entry_sets = self.holders[indexed]

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each set's id, the ids of the similar sets before it, and its overlap with each of them."""
        processed = np.zeros(len(self.sizes), bool)
        processed[0] = True
        for base_id in range(len(self.sizes) - 1, 0, -1):
            if processed[base_id]:
                continue
            candidates = self.probe(base_id)
            overlaps = self.count_overlaps(base_id, candidates)
            yield self._similar(base_id, candidates, overlaps)

            diff_sizes = self.lengths[base_id] + self.lengths[candidates] - 2 * overlaps
            derived_ids = candidates[
                ~processed[candidates]
                & (diff_sizes <= DERIVABLE_SHARE * self.lengths[candidates])
            ]
            if len(derived_ids) == 0:
                continue
            processed[derived_ids] = True
            extra_candidates = np.setdiff1d(
                self._reach(derived_ids), candidates, assume_unique=True
            )
            candidates = np.concatenate([candidates, extra_candidates])
            overlaps = np.concatenate(
                [overlaps, self.count_overlaps(base_id, extra_candidates)]
            )
            for derived_id in derived_ids.tolist():
                delta = self._holdings(derived_id, base_id) - self._holdings(
                    base_id, derived_id
                )
                yield self._similar(
                    derived_id, candidates, overlaps + delta[candidates]
                )

    def probe(self, set_id: int) -> np.ndarray:
        """Return the earlier sets that pass the prefix, length and position filters."""
        size = self.sizes[set_id]
        prefix = slice(
            self.offsets[set_id], self.offsets[set_id] + self.prefix_lengths[set_id]
        )
        max_size = np.minimum(
            size,
            (100 + self.percent) * (size - self.positions[prefix]) // self.percent
            - size,
        )
        blocks = self._blocks(
            self.tokens[prefix], min_candidate_size(size, self.percent), max_size
        )

        block_sizes = self.block_keys[blocks] % self.radix
        max_position = block_sizes - min_overlap(size, block_sizes, self.percent)
        starts = self.block_starts[blocks]
        ends = self.entry_keys.searchsorted(blocks * self.radix + max_position, "right")
        candidates = np.unique(self.entry_sets[concat_ranges(starts, ends - starts)])
        return candidates[candidates < set_id]

    def count_overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        lengths = self.lengths[candidates]
        is_common = self._contains(
            set_id, self.tokens[concat_ranges(self.offsets[candidates], lengths)]
        )
        return np.add.reduceat(
            is_common, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )

    def _blocks(self, tokens: np.ndarray, min_size, max_size) -> np.ndarray:
        starts = self.block_keys.searchsorted(tokens * self.radix + min_size)
        ends = self.block_keys.searchsorted(tokens * self.radix + max_size, "right")
        return concat_ranges(starts, np.maximum(ends - starts, 0))

    def _reach(self, set_ids: np.ndarray) -> np.ndarray:
        """Return the earlier sets indexed under a prefix token of any set in ``set_ids``."""
        tokens = np.unique(
            self.tokens[
                concat_ranges(self.offsets[set_ids], self.prefix_lengths[set_ids])
            ]
        )
        blocks = self._blocks(
            tokens,
            min_candidate_size(self.sizes[set_ids[0]], self.percent),
            self.sizes[set_ids[-1]],
        )
        candidates = np.unique(
            self.entry_sets[
                concat_ranges(self.block_starts[blocks], self.block_lengths[blocks])
            ]
        )
        return candidates[candidates < set_ids[-1]]

    def _holdings(self, set_id: int, excluded_id: int) -> np.ndarray:
        """Return every set's overlap with the tokens that are in set ``set_id`` but not in set ``excluded_id``."""
        tokens = self._tokens_of(set_id)
        tokens = tokens[~self._contains(excluded_id, tokens)]
        postings, bounds = self._full_lists
        matching_ids = postings[
            concat_ranges(bounds[tokens], bounds[tokens + 1] - bounds[tokens])
        ]
        return np.bincount(matching_ids, minlength=len(self.sizes))

    @cached_property
    def _full_lists(self) -> tuple[np.ndarray, np.ndarray]:
        return self.holders[np.argsort(self.tokens)], lengths_to_offsets(
            np.bincount(self.tokens)
        )

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def _contains(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        set_tokens = self._tokens_of(set_id)
        self.marks[set_tokens] = True
        is_member = self.marks[tokens]
        self.marks[set_tokens] = False
        return is_member

    def _similar(
        self, set_id: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        is_match = (candidates < set_id) & (
            overlaps
            >= min_overlap(self.sizes[set_id], self.sizes[candidates], self.percent)
        )
        return set_id, candidates[is_match], overlaps[is_match]
