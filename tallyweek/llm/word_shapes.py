"""Vectorized extraction of word shape features for tokens and their context.

A token is a run of letters and digits, or any other single non-whitespace character. No feature
contains the letters themselves, so a model transfers across languages and memorises no personal data.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyweek.llm.arrays import lengths_to_offsets, runs_from_flags
from tallyweek.llm.personal_patterns import passes_luhn

LOWER, UPPER, DIGIT, AT_SIGN, DOT, SYMBOL, BLANK, LINE_BREAK = (
    1 << bit for bit in range(8)
)
ALPHANUMERIC = LOWER | UPPER | DIGIT

CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
NUM_SHAPES = 1 << 11
NUM_FEATURES = NUM_SHAPES * (len(CONTEXT_OFFSETS) + 1)
# Inclusive lower bounds of the token length bins.
LENGTH_BINS = np.array([1, 2, 3, 4, 5, 7, 10, 14, 20, 32])


class Tokens(NamedTuple):
    """Each token's text index, code point span and features by template, plus the token count of each line."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_lengths: np.ndarray


class ShapeFeatureExtractor:
    def __init__(self):
        # Code points beyond this lookup table are clipped to its last entry, which is a symbol.
        self.classes = np.array(
            [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
            np.uint8,
        )
        self.length_classes = LENGTH_BINS.searchsorted(
            np.arange(LENGTH_BINS[-1] + 1), "right"
        ).astype(np.int16)

    def tokens(self, texts: Sequence[str]) -> Tokens:
        joined_text = "\n" + "\n".join(texts) + "\n"
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        char_classes = self.classes.take(code_points, mode="clip")
        is_non_space = char_classes < BLANK
        is_alnum = char_classes & ALPHANUMERIC > 0
        is_continuation = is_alnum[1:] & is_alnum[:-1]
        starts = np.flatnonzero(is_non_space[1:] & ~is_continuation) + 1
        ends = np.flatnonzero(is_non_space[:-1] & ~is_continuation) + 1

        # A token's class bitmask also includes the classes of its trailing whitespace.
        class_masks = np.bitwise_or.reduceat(char_classes, starts)
        is_line_start = np.roll(class_masks & LINE_BREAK > 0, 1)
        is_word_start = ~is_non_space[starts - 1]
        shapes = (
            self._shapes(joined_text, code_points[starts], class_masks, starts, ends)
            * 2
            + is_word_start
        )

        features = np.empty((len(CONTEXT_OFFSETS) + 1, len(starts)), np.int16)
        # Pad between lines so that context windows do not cross line boundaries.
        padding = max(map(abs, CONTEXT_OFFSETS))
        positions = np.arange(len(starts)) + padding * is_line_start.cumsum()
        padded_shapes = np.zeros(positions.max(initial=0) + padding + 1, np.int16)
        padded_shapes[positions] = shapes
        for template, offset in enumerate(CONTEXT_OFFSETS):
            features[template] = (
                padded_shapes[positions + offset] + NUM_SHAPES * template
            )
        features[-1] = _compute_word_shapes(
            class_masks, is_word_start
        ) + NUM_SHAPES * len(CONTEXT_OFFSETS)

        text_offsets = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        text_indices = np.arange(len(texts)).repeat(
            np.diff(starts.searchsorted(text_offsets))
        )
        return Tokens(
            text_indices,
            starts - text_offsets[text_indices],
            ends - text_offsets[text_indices],
            features,
            runs_from_flags(is_line_start)[1],
        )

    def _shapes(
        self,
        joined_text: str,
        first_code_points: np.ndarray,
        class_masks: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Encode symbols by code point, and other tokens by classes, length and, for numbers, an IPv4 octet or Luhn check."""
        alnum_masks = (class_masks & ALPHANUMERIC).astype(np.int16)
        lengths = ends - starts
        shapes = (
            256 + 32 * alnum_masks + 2 * self.length_classes.take(lengths, mode="clip")
        )
        number_indices = np.flatnonzero(
            (alnum_masks == DIGIT)
            & ((lengths == 3) | ((lengths >= 14) & (lengths <= 19)))
        )
        digit_strings = (
            joined_text[start:end]
            for start, end in zip(
                starts[number_indices], ends[number_indices], strict=True
            )
        )
        shapes[number_indices] += np.array(
            [
                text <= "255" if len(text) == 3 else passes_luhn(text)
                for text in digit_strings
            ],
            bool,
        )
        return np.where(
            alnum_masks > 0,
            shapes,
            1 + np.minimum(first_code_points, 128).astype(np.int16),
        )


def _compute_word_shapes(
    class_masks: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    """For each token, encode the character classes and token count of its whitespace-delimited word."""
    word_starts, counts = runs_from_flags(is_word_start)
    return (
        16 * (np.bitwise_or.reduceat(class_masks, word_starts) % BLANK).astype(int)
        + np.minimum(counts, 9)
    ).repeat(counts)


def _classify_character(character: str) -> int:
    if character.isspace():
        return LINE_BREAK if character == "\n" else BLANK
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    return (
        DIGIT
        if character in "0123456789"
        else {"@": AT_SIGN, ".": DOT}.get(character, SYMBOL)
    )
