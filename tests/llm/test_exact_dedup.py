"""Tests for polynomial fingerprints and exact deduplication."""

from functools import reduce

import pytest

from tallyweek.llm.corpus import select_texts
from tallyweek.llm.exact_dedup import (
    HASH_BASE,
    HASH_MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpora import create_corpus_df, get_texts_by_id, odd_rows, generate_text
from tests.support import collect_sorted_tuples


def brute_force_dedup(rows) -> list[tuple]:
    texts = get_texts_by_id(rows)
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == text]
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_hash(spark, chunk_bytes):
    rows = list(
        enumerate(["", "a", "\x00a", "seven b", generate_text(1, 500), "ÿ🙂" * 99])
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            reduce(
                lambda acc, byte: (acc * HASH_BASE + byte) % HASH_MODULUS,
                text.encode(),
                0,
            ),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(
            compute_fingerprints(
                select_texts(create_corpus_df(spark, rows)), chunk_bytes
            )
        )
        == expected
    )


def test_resolves_fingerprint_collisions(spark):
    # With base 1 a fingerprint is the sum of the bytes, so all anagrams collide.
    rows = list(
        enumerate(
            f"same start {suffix}"
            for suffix in ("abc", "bca", "abc", "cab", "bca", "z")
        )
    )
    assert collect_sorted_tuples(
        find_exact_duplicates(create_corpus_df(spark, rows), chunk_bytes=4, base=1)
    ) == brute_force_dedup(rows)


def test_handles_edge_cases_and_empty_input(spark):
    rows = odd_rows() + [
        (100 + i, text) for i, (_, text) in enumerate(odd_rows()[-4:-1])
    ]
    docs_df = create_corpus_df(spark, rows)
    expected = brute_force_dedup(rows)
    assert collect_sorted_tuples(find_exact_duplicates(docs_df)) == expected
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [row[:1] for row in expected if row[3]]
    assert find_exact_duplicates(create_corpus_df(spark, [])).isEmpty()
