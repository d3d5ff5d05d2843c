"""Tests for PII detection with regexes, a conditional random field (CRF), and both. All PII here is synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweek.llm.arrays import lengths_to_offsets
from tallyweek.llm.crf import LinearChainCRF, TimeMajorOrder
from tallyweek.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    fit_span_model,
    label_by_patterns,
)
from tallyweek.llm.personal_patterns import pattern_spans
from tallyweek.llm.word_shapes import ShapeFeatureExtractor
from tests.llm.corpora import (
    create_corpus_df,
    odd_rows,
    generate_text,
    read_sample_rows,
)

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"a@._+-( )é01",
    "255",
    "256",
    "007",
    "a@b.c",
    "1.2.3",
    "+1 (555) 010",
    CARD_NUMBER,
    "4111 1111 ",
]


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def hand_labelled(seed: int) -> tuple[str, list[tuple]]:
    rng = random.Random(seed)
    kind, cue, value = rng.choice(
        [
            ("name", "Dr. ", generate_text(seed, 2).title()),
            (
                "tax_id",
                "",
                f"{rng.randint(100, 999)}-{rng.randint(10, 99)}-{rng.randint(1000, 9999)}",
            ),
            (
                None,
                "",
                f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
            ),
            (None, "done. ", generate_text(seed, 1).title()),
        ]
    )
    prefix = f"{generate_text(seed + 1, rng.randint(1, 6))} {cue}"
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return f"{prefix}{value} {generate_text(seed + 2, rng.randint(0, 6))}", spans


@pytest.fixture(scope="module")
def model(spark, data_root):
    return fit_span_model(
        label_by_patterns(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"))
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_patterns_match_reference_implementation(text):
    assert pattern_spans(text) == plain_spans(text)


def test_patterns_run_in_linear_time_on_adversarial_input():
    assert [
        pattern_spans(fragment * 300_000) for fragment in ("a", "1", "a@", "+1", "1 ")
    ] == [[]] * 5
    assert pattern_spans("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007)]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 5, 3, 5, 2])
    crf = LinearChainCRF(
        rng.normal(size=(9, 3)), rng.normal(size=(3, 3)), rng.normal(size=3)
    )
    features = rng.integers(0, 9, (2, lengths.sum()))
    order = TimeMajorOrder(lengths)
    emission_scores = crf.token_scores(features)
    best_labels = []
    marginals = np.zeros((lengths.sum(), 3))
    for start, end in pairwise(lengths_to_offsets(lengths)):
        paths = np.array(list(product(range(3), repeat=end - start)))
        tokens = np.arange(start, end)
        transition_scores = crf.opening[paths[:, 0]] + crf.transition[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        weights = np.exp(emission_scores[tokens, paths].sum(axis=1) + transition_scores)
        best_labels += paths[weights.argmax()].tolist()
        np.add.at(marginals, (tokens, paths), (weights / weights.sum())[:, None])
    assert crf.viterbi(features, lengths).tolist() == best_labels
    assert crf.marginals(features[:, order.tokens], order)[0] == pytest.approx(
        marginals[order.tokens]
    )


def test_model_learns_entity_types_without_regex_from_small_training_set(spark):
    malformed_rows = [(None, None), ("no spans", None), ("", [None, (None, 0, 1)])]
    labelled_df = spark.createDataFrame(
        [*map(hand_labelled, range(0, 900, 3)), *malformed_rows],
        f"text string, spans {SPANS_SCHEMA}",
    )
    texts, expected_spans = zip(*map(hand_labelled, range(3000, 4500, 3)), strict=True)
    predictions = fit_span_model(labelled_df).spans(texts, ShapeFeatureExtractor())
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(predictions, expected_spans, strict=True)
            ]
        )
        >= 0.97
    )


def test_model_detects_unseen_pii_and_ignores_clean_text(model, data_root):
    training_texts = {text for _, text in read_sample_rows(data_root / "sf0.1")}
    rng, texts = random.Random(2), []
    for seed in range(400):
        ip_address = ".".join(str(rng.randrange(256)) for _ in range(4))
        number = rng.randrange(1000, 9999)
        phone = f"+1 ({number // 10}) 555-{number}"
        email = f"kalo.{seed % 90}@mail3.example.com"
        value = rng.choice([ip_address, phone, email, "", ""])
        texts.append(
            f"{generate_text(seed, 30)}. {generate_text(-seed, 5)} {value} {generate_text(seed + 1, 20)}"
        )
    assert not training_texts & set(texts)
    predictions = model.spans(texts, ShapeFeatureExtractor())
    assert (
        np.mean(
            [
                actual == plain_spans(text)
                for actual, text in zip(predictions, texts, strict=True)
            ]
        )
        >= 0.98
    )


def test_spans_missed_by_regex_are_detected_and_redacted(spark, model):
    text = f"write to renée.41@mail2.example.com or call +1 (555) 555-0100 {CARD_NUMBER} today"
    (row,) = find_personal_data(
        create_corpus_df(spark, [(1, text)]), model, redact=True
    ).collect()
    assert [text[start:end] for _, start, end in row.pattern_spans] == [
        "e.41@mail2.example.com"
    ]
    assert set(row.pattern_spans) < set(row.spans)
    assert row.redacted == "write to [EMAIL] or call [PHONE] [CARD] today"


def measure_detection_accuracy(model, kind: str | None, templates: list[str]) -> float:
    """Return exact-match span accuracy on unseen texts containing values generated from ``templates``.

    If ``kind`` is None, a prediction is correct only when it contains no spans.
    """
    rng = random.Random(5)
    texts = []
    expected_spans = []
    for seed, template in enumerate(templates * 40):
        prefix, value = f"{generate_text(seed, 9)} ", re.sub(
            "#", lambda _: str(rng.randrange(10)), template
        )
        texts.append(f"{prefix}{value} {generate_text(-seed, 7)}")
        expected_spans.append(
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )
    assert not any(map(plain_spans, texts))
    return np.mean(
        [
            actual == expected
            for actual, expected in zip(
                model.spans(texts, ShapeFeatureExtractor()), expected_spans, strict=True
            )
        ]
    )


FORMATS_WITHOUT_REGEX = {
    "phone": ["(###) ###-####", "###-###-####", "###.###.####"],
    "email": ["kalo.## [at] mail#.example.com", "miru.##(at)mail#.example.com"],
    "ip": ["1##[.]##[.]#[.]1##"],
    None: [
        "202#-1#-0#",
        "2#.1#.20##",
        "18##-19##",
        "1##-2##",
        "(20##)",
        "#.#.##",
        "$##,###.##",
        "+##%",
        "[#]",
        "#:0#",
    ],
}


@pytest.mark.parametrize("kind", FORMATS_WITHOUT_REGEX)
def test_model_detects_alternate_formats_and_ignores_non_pii_numbers(model, kind):
    assert measure_detection_accuracy(model, kind, FORMATS_WITHOUT_REGEX[kind]) >= 0.95


def test_handles_edge_cases_and_empty_input(spark, model):
    long_text = f"🙂 {generate_text(4, 100_000)} {CARD_NUMBER}"
    docs_df = create_corpus_df(spark, [*odd_rows(), (50, long_text)])
    card_spans = [("card", len(long_text) - 16, len(long_text))]
    for span_model in (
        model,
        fit_span_model(label_by_patterns(create_corpus_df(spark, []))),
    ):
        actual = find_personal_data(docs_df, span_model).collect()
        assert len(actual) == len(odd_rows()) + 1
        assert [(row.doc_id, row.spans) for row in actual if row.spans] == [
            (50, card_spans)
        ]
    assert model.spans([long_text], ShapeFeatureExtractor()) == [card_spans]
    assert find_personal_data(create_corpus_df(spark, []), model).isEmpty()
