"""SentencePiece text normalisation that tracks the source offset of each output byte.

A model file stores its rules as a precompiled character map: a double-array trie of source strings and
a pool of replacements. At each position, the longest matching source string is replaced.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyweek.llm.arrays import concat_ranges, find_runs

SPACE = 0x20
SPACE_SYMBOL = "▁".encode()

# Field numbers in SentencePiece's ModelProto, and in its SentencePiece, TrainerSpec and NormalizerSpec.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
MODEL_TYPE, SPACE_IS_SUFFIX = 3, 24
CHARACTER_MAP, ADDS_DUMMY_SPACE, TRIMS_SPACES, ESCAPES_SPACES = 2, 3, 4, 5


def iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            pos += length
            yield field_number, message[pos - length : pos]


class CharacterMap:
    """Longest-prefix lookup in a compiled character map, from many places of a text at once."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self.labels = units & 0x800000FF
        self.values = units & 0x7FFFFFFF
        self.ends_key = units & 0x100 > 0
        self.jumps = (units >> 10) << ((units & 0x200) >> 6)
        self.pool = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self.pool_ends = np.flatnonzero(self.pool == 0)

    def matches(self, data: np.ndarray) -> np.ndarray:
        """Return the longest match at each matching position.

        Each row holds the start and length of the match, then the start and length of its replacement in ``pool``.
        """
        if len(self.labels) == 0:
            return np.empty((0, 4), np.int64)
        lengths = np.zeros(len(data), np.int32)
        pool_starts = np.zeros(len(data), np.int32)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        depth = 0
        nodes = np.full(len(starts), self.jumps[0])
        while len(starts):
            symbols = data.take(starts + depth, mode="clip")
            nodes ^= symbols
            has_transition = (self.labels[nodes] == symbols) & (
                starts + depth < len(data)
            )
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self.ends_key[nodes]
            nodes ^= self.jumps[nodes]
            lengths[starts[is_terminal]], pool_starts[starts[is_terminal]] = (
                depth,
                self.values[nodes[is_terminal]],
            )
        starts = np.flatnonzero(lengths)
        pool_starts = pool_starts[starts]
        return np.c_[
            starts,
            lengths[starts],
            pool_starts,
            self.pool_ends[self.pool_ends.searchsorted(pool_starts)] - pool_starts,
        ]


class Normalizer:
    """Applies a model's ``NormalizerSpec``, protecting its ``user_symbols`` from the character map.

    Spaces remain single bytes in the output; the library converts them to its space symbol during segmentation.
    """

    def __init__(
        self, spec: dict, user_symbols: Sequence[bytes], space_is_suffix: bool
    ):
        self.rules = CharacterMap(spec.get(CHARACTER_MAP, b""))
        self.protected = user_symbols
        self.adds_dummy = spec.get(ADDS_DUMMY_SPACE, 1)
        self.trims = spec.get(TRIMS_SPACES, 1)
        self.escapes = spec.get(ESCAPES_SPACES, 1)
        self.space_is_suffix = space_is_suffix

    def normalize(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's normalised bytes and their alignment: each byte's source offset, plus the end offset."""
        input_size = len(data)
        matches = self._chosen_matches(data)
        content_start = 0
        data, alignment = self._replace(data, matches)
        if self.trims:
            data, alignment = _drop_repeated_spaces(data, alignment)
            content_start = matches[matches[:, 3] != 1, 0].min(initial=alignment[0])
        if content_start == input_size:
            return data, alignment
        if self.escapes and SPACE_SYMBOL in data.tobytes():
            symbol_starts = _find_occurrences(data, SPACE_SYMBOL)
            data = data.copy()
            data[symbol_starts] = SPACE
            data, alignment = (
                np.delete(array, np.r_[symbol_starts + 1, symbol_starts + 2])
                for array in (data, alignment)
            )

        dummy_space = np.full(self.adds_dummy, SPACE, np.uint8)
        if not self.space_is_suffix:
            data, alignment = np.concatenate([dummy_space, data]), np.concatenate(
                [np.full_like(dummy_space, content_start, "i4"), alignment]
            )
        if self.trims:
            end = len(data.tobytes().rstrip(b" "))
            data, alignment = data[:end], alignment[: end + 1]
        if self.space_is_suffix:
            data, alignment = np.concatenate([data, dummy_space]), np.concatenate(
                [alignment, alignment[-1:][: len(dummy_space)]]
            )
        return data, alignment

    def _replace(
        self, data: np.ndarray, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the replacements, aligning every byte of a character or replacement to the start of its source."""
        alignment = np.arange(len(data) + 1, dtype=np.int32)
        continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
        for _ in range(3 if len(continuation_indices) else 0):
            alignment[continuation_indices] = alignment[continuation_indices - 1]
        if len(matches) == 0:
            return data, alignment

        starts, lengths, replacement_starts, replacement_lengths = matches.T
        copy_starts = np.arange(len(data))
        copy_lengths = np.ones(len(data) + 1, np.int64)
        copy_lengths[concat_ranges(starts, lengths)] = 0
        copy_starts[starts], copy_lengths[starts] = (
            replacement_starts,
            replacement_lengths,
        )
        return np.concatenate([data, self.rules.pool])[
            concat_ranges(copy_starts, copy_lengths[:-1])
        ], alignment.repeat(copy_lengths)

    def _chosen_matches(self, data: np.ndarray) -> np.ndarray:
        """Return the leftmost non-overlapping matches. Replacement offsets index ``data`` followed by the pool."""
        matches = self.rules.matches(data)
        matches[:, 2] += len(data)
        for symbol in sorted(self.protected, key=len):
            starts = _find_occurrences(data, symbol)
            matches = np.r_[
                np.tile(np.c_[starts, np.full(len(starts), len(symbol))], 2), matches
            ]
        if len(matches) == 0:
            return matches
        matches = matches[np.argsort(matches[:, 0], kind="stable")]
        selected_rows, prev_end = [], 0
        for row, (start, length) in enumerate(matches[:, :2].tolist()):
            if start >= prev_end:
                selected_rows.append(row)
                prev_end = start + length
        return matches[selected_rows]


def _find_occurrences(data: np.ndarray, pattern: bytes) -> np.ndarray:
    starts = np.flatnonzero(data[: max(len(data) - len(pattern) + 1, 0)] == pattern[0])
    for offset, byte in enumerate(pattern[1:], 1):
        starts = starts[data[starts + offset] == byte]
    return starts


def _drop_repeated_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces, and collapse each run of spaces to those produced by its first source character."""
    starts, lengths = find_runs(data == SPACE)
    run_start = starts.repeat(lengths)
    drop_indices = np.flatnonzero(
        (data == SPACE) & ((run_start == 0) | (alignment[:-1] != alignment[run_start]))
    )
    return np.delete(data, drop_indices), np.delete(alignment, drop_indices)
