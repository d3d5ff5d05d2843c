"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tallyweek.llm import jaccard_join
from tallyweek.llm.arrays import lengths_to_offsets
from tallyweek.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tallyweek.llm.set_index import SetIndex
from tests.llm.corpora import (
    create_corpus_df,
    apply_random_edits,
    get_texts_by_id,
    odd_rows,
    generate_text,
    get_shingles,
)
from tests.support import collect_sorted_tuples


def brute_force_similar_pairs(sets: dict, percent: int = 80) -> set[tuple]:
    return {
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            sorted(sets.items()), 2
        )
        if (overlap := len(left_set & right_set))
        and 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap)
    }


def compute_expected_components(rows) -> list[tuple]:
    sets = {
        doc_id: get_shingles(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    roots = {doc_id: doc_id for doc_id in sets}
    edges = brute_force_similar_pairs(sets)
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sets]


def build_set_index(sets: list[set], percent: int) -> SetIndex:
    sizes = np.array([len(tokens) for tokens in sets])
    return SetIndex(
        sizes,
        np.array([token for tokens in sets for token in sorted(tokens)]),
        lengths_to_offsets(sizes),
        percent,
    )


@pytest.fixture(scope="module")
def rows():
    """Return exact duplicates, near-duplicates around the threshold, a transitive chain and boilerplate-heavy texts."""
    rng = random.Random(3)
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    chain_words = generate_text(3, 400).split()
    texts = [base_text] * 80 + [
        apply_random_edits(base_text, seed, rng.randint(1, 4)) for seed in range(250)
    ]
    texts += [" ".join(chain_words[i : i + 104]) for i in range(0, 290, 10)]
    texts += [
        f"{boilerplate} {generate_text(seed, rng.randint(6, 22))}"
        for seed in range(100, 220)
    ]
    texts += [
        apply_random_edits(generate_text(seed // 3, 60), seed, seed % 3)
        for seed in range(900, 1050)
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("percent", [30, 60, 80, 100])
def test_index_finds_all_similar_pairs_and_overlaps(percent):
    rng = random.Random(percent)
    for _ in range(15):
        base_sets = [set(rng.sample(range(70), rng.randint(1, 45))) for _ in range(4)]
        sets = [
            rng.choice(base_sets) ^ set(rng.sample(range(70), rng.randint(0, 6))) or {0}
            for _ in range(70)
        ]
        sets.sort(key=len)
        actual = [
            (neighbor, set_id, overlap)
            for set_id, neighbors, overlaps in build_set_index(sets, percent).links()
            for neighbor, overlap in zip(
                neighbors.tolist(), overlaps.tolist(), strict=True
            )
        ]
        expected = [
            (a, b, len(sets[a] & sets[b]))
            for a, b in brute_force_similar_pairs(dict(enumerate(sets)), percent)
        ]
        assert sorted(actual) == sorted(expected)


def test_index_applies_positional_filter_and_reuses_results_for_similar_sets(
    monkeypatch,
):
    late_match = {1, 2, *range(10, 28)}
    early_match = set(range(10, 30))
    assert build_set_index([late_match, early_match, {10, *range(100, 123)}], 80).probe(
        2
    ).tolist() == [1]

    index = build_set_index([set(range(100)) - {i} for i in range(60)], 80)
    probed_ids = []
    monkeypatch.setattr(
        index,
        "probe",
        lambda set_id: probed_ids.append(set_id) or SetIndex.probe(index, set_id),
    )
    assert sum(len(neighbors) for _, neighbors, _ in index.links()) == 60 * 59 // 2
    assert probed_ids == [59]


@pytest.mark.parametrize("part_tokens", [1 << 18, 2500])
def test_components_and_pairs_match_brute_force(spark, rows, part_tokens):
    join = JaccardJoin(create_corpus_df(spark, rows), part_tokens=part_tokens)
    assert collect_sorted_tuples(join.components()) == compute_expected_components(rows)

    members_by_class, edges = defaultdict(list), set()
    for row in join.members().collect():
        edges.update(
            (other_id, row.doc_id)
            for other_id in members_by_class[row.class_id]
            if row.linked_within
        )
        members_by_class[row.class_id].append(row.doc_id)
    sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    for left, right, overlap, union_size in join.pairs().collect():
        assert (overlap, union_size) == (
            len(sets[left] & sets[right]),
            len(sets[left] | sets[right]),
        )
        edges.update(product(members_by_class[left], members_by_class[right]))
    assert {tuple(sorted(edge)) for edge in edges} == brute_force_similar_pairs(sets)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
        (4, "É"),
        (5, "é"),
    ]
    expected = [(1, 100, 1), (2, 80, 1), (3, 79, 3), (4, 1, 4), (5, 1, 5)]
    assert (
        collect_sorted_tuples(JaccardJoin(create_corpus_df(spark, rows)).components())
        == expected
    )


def test_large_bucket_count_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "bucket_count", lambda *_: 30_000_000)
    rows = [
        (seed, apply_random_edits(generate_text(seed % 3, 100), seed, seed % 4))
        for seed in range(18)
    ]
    assert collect_sorted_tuples(
        JaccardJoin(create_corpus_df(spark, rows)).components()
    ) == compute_expected_components(rows)


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = create_corpus_df(spark, odd_rows())
    expected = compute_expected_components(odd_rows())
    assert collect_sorted_tuples(JaccardJoin(docs_df).components()) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == sorted({(row[2],) for row in expected})
    assert JaccardJoin(create_corpus_df(spark, [])).components().isEmpty()
