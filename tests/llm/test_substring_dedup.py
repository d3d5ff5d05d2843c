"""Compare suffix array construction and substring deduplication with brute-force references."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.llm import substring_dedup
from tallyweek.llm.arrays import lengths_to_offsets
from tallyweek.llm.substring_dedup import remove_repeated_passages
from tallyweek.llm.suffix_array import LyndonGroups, build_suffix_array
from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
    get_texts_by_id,
    odd_rows,
    generate_text,
    read_sample_rows,
)


def brute_force_substring_dedup(rows, width: int) -> dict[int, tuple]:
    first_doc_by_window, expected = {}, {}
    for doc_id, text in get_texts_by_id(rows).items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + width] = b"\x01" * width
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        expected[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
                if not is_duplicate
            ),
        )
    return expected


def removed(spark, rows, *args) -> dict[int, tuple]:
    result_rows = remove_repeated_passages(
        create_corpus_df(spark, rows), *args
    ).collect()
    assert len(result_rows) == len(get_texts_by_id(rows))
    return {
        row.doc_id: (
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in result_rows
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40), st.integers(1, 12)
        ),
        max_size=5,
    )
)
def test_suffix_array_matches_naive_sort(repeated_patterns):
    texts = [bytes(pattern) * repeats for pattern, repeats in repeated_patterns]
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = sorted(
        (text[pos:], offsets[i] + pos)
        for i, text in enumerate(texts)
        for pos in range(len(text))
    )
    assert build_suffix_array(
        np.frombuffer(b"".join(texts), np.uint8), offsets
    ).tolist() == [pos for _, pos in expected]


def test_suffixes_are_grouped_by_lyndon_prefix():
    text = b"\x00" + generate_text(5, 300).encode() + b"\x00"
    groups = LyndonGroups(np.frombuffer(text, np.uint8))
    groups.settle_descending()
    positions = range(1, len(text) - 1)
    prefixes = [
        text[
            pos : next(
                end for end in range(pos + 1, len(text)) if text[end:] < text[pos:]
            )
        ]
        for pos in positions
    ]
    sorted_prefixes = sorted(prefixes)
    assert groups.group[1:-1].tolist() == [
        2 + sorted_prefixes.index(prefix) for prefix in prefixes
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir)
    assert removed(spark, rows) == brute_force_substring_dedup(rows, 50)


def test_matches_require_min_length_and_an_earlier_document(spark):
    passage = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    rows = list(
        enumerate(
            [
                f"{passage}-{passage}",
                f"[{passage[:49]}]",
                f"<{passage}>",
                passage[:25],
                passage[25:],
                passage * 2,
            ]
        )
    )
    removed_spans = [spans for _, (_, spans, _) in sorted(removed(spark, rows).items())]
    assert removed_spans == [[], [], [(1, 51)], [], [], [(0, 100)]]


@pytest.mark.parametrize(
    ("width", "array_bytes"), [(50, 2000), (8, 1 << 20), (100, 5000)]
)
def test_handles_skewed_passages_and_split_buckets(spark, width, array_bytes):
    rng = random.Random(width)
    line = generate_text(7, 20)
    page = generate_text(8, 60)
    texts = [
        f"{generate_text(seed, 4)} {line} {generate_text(-seed, 3)}"
        for seed in range(100, 500)
    ]
    texts += [page] * 300 + [apply_random_edits(page, seed, 2) for seed in range(200)]
    texts += [
        "".join(rng.choices("ab", k=rng.randint(1, 4))) * rng.randint(10, 200)
        for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts, strict=True))
    assert removed(spark, rows, width, array_bytes) == brute_force_substring_dedup(
        rows, width
    )


def test_large_bucket_count_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "bucket_count", lambda *_: 30_000_000)
    rows = [
        (seed, apply_random_edits(generate_text(seed % 3, 60), seed, 2))
        for seed in range(12)
    ]
    assert removed(spark, rows) == brute_force_substring_dedup(rows, 50)


def test_handles_edge_case_rows_and_empty_table(spark):
    assert removed(spark, odd_rows()) == brute_force_substring_dedup(odd_rows(), 50)
    assert removed(spark, []) == {}
    assert removed(spark, [(1, generate_text(1, 50))]) == brute_force_substring_dedup(
        [(1, generate_text(1, 50))], 50
    )
