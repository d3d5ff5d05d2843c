"""Tests for domain posteriors, fitted sampling rates and mixture sampling."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyweek.llm import mixing
from tallyweek.llm.mixing import sample_mixture, fit_mixture
from tests.llm.corpora import create_corpus_df, get_texts_by_id, odd_rows
from tests.support import collect_sorted_tuples


def generate_domain_text(seed: int, **word_counts: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{domain}{rng.randrange(30)}"
        for domain, count in word_counts.items()
        for _ in range(count)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_domain_text(seed, **{domain: 200}), domain)
        for domain in ("code", "news", "spam")
        for seed in range(5)
    ]
    return spark.createDataFrame(
        [*rows, (None, "code"), ("code1", None), ("x", "other")],
        "text string, domain string",
    )


@pytest.fixture(scope="module")
def rows():
    domain_mixes = [{"news": 40}] * 6 + [
        {"code": 90},
        {"code": 21, "news": 20},
        {"news": 16, "spam": 15},
        {"spam": 30},
    ]
    return [
        (doc_id, generate_domain_text(doc_id, **domain_mixes[doc_id % 10]))
        for doc_id in range(2000)
    ]


def test_expected_and_sampled_token_counts_match_targets(spark, labelled, rows):
    docs_df = create_corpus_df(spark, rows)
    mixture = fit_mixture(
        docs_df,
        labelled,
        {"code": 6, "news": 3, "spam": 1, "absent": 5},
        tolerance=1e-5,
    )
    rate_rows = mixture.rates.orderBy("doc_id").collect()
    token_counts = np.array([row.n_tokens for row in rate_rows])
    rates = np.array([row.rate for row in rate_rows])
    posteriors = np.array([row.posteriors for row in rate_rows])

    assert token_counts.tolist() == [len(text.split()) for _, text in rows]
    assert [row.domain for row in rate_rows[5:7]] == [
        "news",
        "code",
    ] and 0.05 < posteriors[7].max() < 0.99
    assert (
        posteriors.sum(axis=1) == pytest.approx(1)
        and 0 <= rates.min()
        and rates.max() <= 4
    )
    targets = np.array([0.6, 0.3, 0.1]) * token_counts.sum()
    assert (rates * token_counts) @ posteriors == pytest.approx(targets, rel=1e-3)
    assert list(mixture.expected.values()) == pytest.approx(targets, rel=1e-3)

    sampled_df = sample_mixture(docs_df, mixture)
    copies = Counter(row.doc_id for row in sampled_df.collect())
    assert sampled_df.columns == docs_df.columns and copies == Counter(
        {row.doc_id: row.copies for row in rate_rows}
    )
    assert (
        [copies[doc_id] for doc_id, _ in rows] * token_counts
    ) @ posteriors == pytest.approx(targets, rel=0.1)


def test_infeasible_targets_yield_constrained_least_squares_fit(spark, labelled, rows):
    weights = {"code": 8, "news": 2, "spam": 0}
    mixture = fit_mixture(
        create_corpus_df(spark, rows),
        labelled,
        weights,
        total_tokens=60_000,
        max_rate=1,
        tolerance=1e-5,
    )
    rate_rows = mixture.rates.collect()
    posteriors = np.array([row.posteriors for row in rate_rows])
    rates = np.array([row.rate for row in rate_rows])
    available_tokens = np.array([row.n_tokens for row in rate_rows]) @ posteriors
    gradients = posteriors @ (
        np.subtract(list(mixture.expected.values()), list(mixture.wanted.values()))
        / available_tokens
    )
    assert np.clip(rates - gradients, 0, 1) == pytest.approx(rates, abs=1e-3)
    assert (rates.min(), rates.max()) == (pytest.approx(0, abs=1e-3), 1)


def test_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, labelled, rows, monkeypatch
):
    captured_dfs = []
    original_write_step = mixing.write_step
    monkeypatch.setattr(
        mixing,
        "write_step",
        lambda df: captured_dfs.append(df) or original_write_step(df),
    )
    docs_df = create_corpus_df(spark, rows[:50])
    captured_dfs.append(
        sample_mixture(docs_df, fit_mixture(docs_df, labelled, {"code": 1, "news": 1}))
    )
    plan_text = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        node in plan_text
        for node in ("EvalPython", "InPandas", "InArrow", "NestedLoop")
    )


def test_handles_edge_cases_and_empty_input(spark, labelled):
    rows = odd_rows()
    docs_df = create_corpus_df(spark, rows)
    weights = {"code": 1, "news": 1}
    rates_df = fit_mixture(docs_df, labelled, weights).rates
    expected_counts = [
        (doc_id, len(re.findall(r"[^\W_]+", text)))
        for doc_id, text in get_texts_by_id(rows).items()
    ]
    assert collect_sorted_tuples(rates_df, "doc_id", "n_tokens") == expected_counts
    assert (
        collect_sorted_tuples(
            rates_df.where("n_tokens = 0"), "domain", "rate", "copies"
        )
        == [(None, 0, 0)] * 3
    )

    no_labels_df = sample_mixture(
        docs_df, fit_mixture(docs_df, labelled.limit(0), weights)
    )
    assert collect_sorted_tuples(no_labels_df, "doc_id") == [
        (doc_id,) for doc_id, text in get_texts_by_id(rows).items() if text.strip()
    ]
    assert fit_mixture(create_corpus_df(spark, []), labelled, weights).rates.isEmpty()
