"""Non-recursive suffix array construction by Lyndon grouping.

See Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array Construction" (CPM 2016).
Suffixes are initially grouped by their first byte. The first pass processes groups in descending order:
each member's prefix is appended to that of its previous smaller suffix, which moves to a new, higher
group. Each group then holds the suffixes with the same longest Lyndon prefix. The second pass sorts
the groups in ascending order, using the ranks of the suffixes that follow that prefix.

Both passes process consecutive independent groups in batches, so each step is a few array operations
and integer sorts, as in Bertram, Ellert and Fischer, "Lyndon Words Accelerate Suffix Sorting"
(ESA 2021). Each suffix is finalized once and ranked once.
"""

import numpy as np

from tallyweek.llm.arrays import lengths_to_offsets, find_runs, runs_from_flags

MIN_LOOKAHEAD = 256


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the positions of a ragged byte array, sorted by suffix.

    Each suffix stops at the end of its own text, and ties are broken by text index.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, offsets, 0)
    groups = LyndonGroups(symbols)
    groups.settle_descending()
    ranks = groups.rank_ascending()[symbols > 0] - len(offsets)
    order = np.empty(len(data), np.int32)
    order[ranks] = np.arange(len(data), dtype=np.int32)
    return order


class LyndonGroups:
    """Ordered groups of the suffixes of ``symbols``, which starts and ends with the separator 0.

    A group occupies consecutive slots of ``order`` and is identified by its first slot. Each separator
    forms its own group, which sorts before all non-separator groups.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        positions = np.arange(self.size, dtype=np.int32)
        bounds = lengths_to_offsets(np.bincount(symbols)).astype(np.int32)
        self.separators = int(bounds[1])

        self.order = np.argsort(symbols, kind="stable").astype(np.int32)
        self.slot = np.empty_like(positions)
        self.slot[self.order] = positions
        self.group = np.where(symbols > 0, bounds[symbols], self.slot)
        self.group_end = positions + 1
        used_symbols = 1 + np.flatnonzero(np.diff(bounds[1:]))
        self.group_end[bounds[used_symbols]] = bounds[used_symbols + 1]

        # Unprocessed suffixes form a doubly linked list, and each one's prefix extends to the next node.
        # By the time a suffix is processed, the list leads to its previous and next smaller suffixes.
        self.previous = positions - 1
        self.following = positions + 1
        # Number of additional repeats of a finalized suffix's Lyndon prefix before ``following``.
        self.repeats = np.zeros_like(positions)

    def settle_descending(self) -> None:
        """Refine the groups until all suffixes in each group share the same longest Lyndon prefix."""
        stop, lookahead = self.size, MIN_LOOKAHEAD
        while stop > self.separators:
            start = self._independent_from(stop, lookahead)
            self._settle(start, stop)
            stop, lookahead = start, 2 * (stop - start) + MIN_LOOKAHEAD

    def rank_ascending(self) -> np.ndarray:
        """Return the rank of every suffix.

        Each group is sorted by the suffixes that follow its prefix, which belong to lower groups.
        """
        is_tied = self.group_end[self.group] - self.group > 1
        slots = np.flatnonzero(is_tied[self.order]).astype(np.int32)
        members = self.order[slots]
        groups = self.group[members]
        following = self.following[members]
        dependencies = np.where(is_tied[following], self.group[following], -1)
        base_keys = (groups + self.repeats[members]).astype(np.int64) * self.size

        start, lookahead = 0, MIN_LOOKAHEAD
        while start < len(slots):
            first_group = groups[start]
            blocked = (
                dependencies[start : start + lookahead] >= first_group
            ).nonzero()[0]
            stop = start + int(blocked[0] if len(blocked) else lookahead)
            if stop < len(slots):
                stop -= int(slots[stop] - groups[stop])
            stop = max(stop, start + int(self.group_end[first_group] - first_group))
            keys = base_keys[start:stop] + self.slot.take(following[start:stop])
            self.slot.put(members[start:stop].take(keys.argsort()), slots[start:stop])
            start, lookahead = stop, 4 * (stop - start) + MIN_LOOKAHEAD
        return self.slot

    def _independent_from(self, stop: int, lookahead: int) -> int:
        """Return the first slot of a run of groups ending at ``stop``, no two of which are adjacent in the linked list."""
        boundary_group = int(
            self.group[self.order[max(self.separators, stop - lookahead) - 1]]
        )
        start = int(self.group_end[boundary_group])
        if start == stop:
            return boundary_group
        members = self.order[start:stop]
        groups = self.group.take(members)
        previous_groups = self.group.take(self.previous.take(members))
        conflict_group = (
            np.minimum(groups, previous_groups) * (groups != previous_groups)
        ).max()
        return max(start, int(self.group_end[conflict_group]))

    def _settle(self, start: int, stop: int) -> None:
        """Unlink the suffixes in these slots and append their prefixes to those of their previous smaller suffixes."""
        members = np.sort(self.order[start:stop]).astype(np.intp)
        previous = self.previous[members]
        # Adjacent nodes in one group repeat the same prefix and share their previous and next smaller suffixes.
        heads, counts = runs_from_flags(self.group.take(previous) < start)
        tails = heads + counts - 1
        parents = previous[heads].astype(np.intp)
        successors = self.following[members[tails]]
        self.following[parents] = successors
        self.previous.put(successors, parents)
        if len(heads) < len(members):
            self.following[members] = successors.repeat(counts)
            self.repeats[members] = tails.repeat(counts) - np.arange(len(members))
        # A group has at least as many slots as repeats, so a single key sorts by group and then by repeat count.
        self._move_up(parents, self.group[members[heads]] + counts - 1)

    def _move_up(self, parents: np.ndarray, extension_keys: np.ndarray) -> None:
        """Move ``parents`` to the end of their groups and split them into one new group per extension key."""
        old_groups = self.group[parents].astype(np.intp)
        keys = old_groups * self.size + extension_keys
        sort_order = keys.argsort()
        parents = parents[sort_order]
        old_groups = old_groups[sort_order]
        keys = keys[sort_order]

        run_starts, moved_counts = find_runs(old_groups)
        self.group_end[old_groups[run_starts]] -= moved_counts
        ends = self.group_end[old_groups]
        slots = ends + np.arange(len(old_groups)) - run_starts.repeat(moved_counts)

        self.group[parents] = -1
        vacated = self.slot[parents]
        displaced = self.order[slots]
        vacated = vacated[vacated < ends]
        displaced = displaced[self.group.take(displaced) >= 0]
        self.order.put(vacated, displaced)
        self.slot.put(displaced, vacated)
        self.order[slots], self.slot[parents] = parents, slots

        run_starts, sizes = find_runs(keys)
        new_groups = slots[run_starts]
        self.group[parents] = new_groups.repeat(sizes)
        self.group_end[new_groups] = new_groups + sizes
