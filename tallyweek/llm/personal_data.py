"""PII detection that combines regex patterns with a conditional random field (CRF) over word shapes.

The CRF assigns each token of each line a BIO tag: beginning, inside or outside a span of some kind. It
learns arbitrary kinds from a small labelled dataset, and detects values that the patterns truncate or
miss: an email address with accents or "[at]", a phone number without a country code, or a card number
adjacent to a preceding number.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyweek.llm.arrays import (
    Batches,
    lengths_to_offsets,
    iter_slices,
    split_batches,
    runs_from_flags,
)
from tallyweek.llm.corpus import deterministic_sample, select_texts
from tallyweek.llm.crf import LinearChainCRF, fit_crf
from tallyweek.llm.personal_patterns import PII_KINDS, Span, pattern_spans
from tallyweek.llm.personal_variants import generate_variants
from tallyweek.llm.word_shapes import NUM_FEATURES, ShapeFeatureExtractor

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
ARROW_EXAMPLE_TYPE = pa.struct({"text": pa.string(), "spans": ARROW_SPANS_TYPE})

SECTION_CHARS = 1 << 12
EXAMPLE_CHARS = 160
# Section boundaries in order of preference: a line break, a space between lower-case words, any whitespace.
_SECTION_END_PATTERNS = [
    re.compile(pattern, re.DOTALL)
    for pattern in (r".*\n", r".*[a-z] (?=[a-z])", r".*\s")
]
_PII_HINT_PATTERN = re.compile(r"[0-9@]")
_PROSE_PATTERN = re.compile(r"[a-z] [a-z]")


@dataclass(frozen=True)
class SpanModel:
    """A CRF span tagger with BIO labels.

    Label 0 is outside any span; ``2 * i + 1`` begins a span of ``kinds[i]`` and ``2 * i + 2`` continues it.
    """

    kinds: tuple[str, ...]
    chain: LinearChainCRF

    def spans(
        self, texts: Sequence[str], extractor: ShapeFeatureExtractor
    ) -> list[list[Span]]:
        """Predict the spans of each text. Each line is one sequence; lines over ``SECTION_CHARS`` are split."""
        sections = [
            (row, *section)
            for row, text in enumerate(texts)
            for section in _split_sections(text, SECTION_CHARS)
        ]
        spans_by_text = [[] for _ in texts]
        for batch_slice in iter_slices(
            lengths_to_offsets([len(text) for _, _, text in sections])
        ):
            rows, section_starts, section_texts = zip(
                *sections[batch_slice], strict=True
            )
            tokens = extractor.tokens(section_texts)
            labels = self.chain.viterbi(tokens.features, tokens.line_lengths)
            kind_ids = (labels - 1) // 2
            is_run_start = (labels % 2 == 1) | (kind_ids != np.roll(kind_ids, 1))
            is_run_start[lengths_to_offsets(tokens.line_lengths)[:-1]] = True
            run_starts, run_lengths = runs_from_flags(is_run_start)
            for first, count in zip(
                run_starts[kind_ids[run_starts] >= 0],
                run_lengths[kind_ids[run_starts] >= 0],
                strict=True,
            ):
                section = tokens.texts[first]
                start = section_starts[section] + tokens.starts[first]
                end = section_starts[section] + tokens.ends[first + count - 1]
                spans_by_text[rows[section]].append(
                    Span(self.kinds[kind_ids[first]], int(start), int(end))
                )
        return spans_by_text


def fit_span_model(labelled_df: DataFrame, max_examples: int = 3000) -> SpanModel:
    """Train on at most ``max_examples`` short texts, given as rows of ``text`` and ``spans`` (kind, start, end).

    A token takes the label of the span it overlaps. Null texts and spans with null fields are ignored, null
    ``spans`` are treated as empty, and a dataset without spans produces a model that detects nothing.
    """
    examples_df = labelled_df.filter(col("text").isNotNull()).select(
        "text", col("spans").cast(SPANS_SCHEMA)
    )
    rows = deterministic_sample(examples_df, max_examples, "text", "spans").collect()
    spans_by_row = [
        [span for span in row.spans or [] if span and None not in tuple(span)]
        for row in rows
    ]
    kinds = sorted({span.kind for spans in spans_by_row for span in spans})

    tokens = ShapeFeatureExtractor().tokens([row.text for row in rows])
    labels = np.zeros(len(tokens.starts), np.int64)
    token_offsets = tokens.texts.searchsorted(np.arange(len(rows) + 1))
    for spans, first, last in zip(
        spans_by_row, token_offsets, token_offsets[1:], strict=False
    ):
        for kind, start, end in spans:
            span_tokens = first + np.flatnonzero(
                (tokens.ends[first:last] > start) & (tokens.starts[first:last] < end)
            )
            labels[span_tokens] = 2 * kinds.index(kind) + 2
            labels[span_tokens[:1]] -= 1
    return SpanModel(
        tuple(kinds),
        fit_crf(
            tokens.features,
            tokens.line_lengths,
            labels,
            NUM_FEATURES,
            2 * len(kinds) + 1,
        ),
    )


def label_by_patterns(
    docs: DataFrame, plain_sample_rate: float = 0.01, with_variants: bool = True
) -> DataFrame:
    """Weakly label short sections of the corpus with the patterns, for use when no hand-labelled data exists.

    The result has every section with a digit or an at sign, each text's first section if it is not prose,
    and about ``plain_sample_rate`` of the remaining sections. ``with_variants`` augments sections that have
    spans using :func:`~tallyweek.llm.personal_variants.generate_variants`.
    """

    def label_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sections = (
                section
                for text in batch["text"].to_pylist()
                for section in _select_training_sections(text, plain_sample_rate)
            )
            examples = [(section, pattern_spans(section)) for section in sections]
            if with_variants:
                examples += [
                    variant
                    for example in examples
                    for variant in generate_variants(*example)
                ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(examples, ARROW_EXAMPLE_TYPE)
            )

    return (
        select_texts(docs)
        .select("text")
        .mapInArrow(label_batches, f"text string, spans {SPANS_SCHEMA}")
        .distinct()
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, redact: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` and ``spans`` for every row, plus ``redacted`` text if ``redact`` is set.

    ``spans`` holds all pattern spans and any model spans not contained in a pattern span, ordered by
    start and then by kind. Offsets are in code points, and ends are exclusive. Redaction replaces each
    group of overlapping spans with a single ``[KIND]`` placeholder.

    Null text is treated as empty and has no spans. Duplicate rows and null ids are processed normally.
    Other columns are ignored, texts may have any length, and an empty corpus returns no rows.
    """

    def detect_pii(batches: Batches) -> Batches:
        extractor = ShapeFeatureExtractor()
        for batch in split_batches(batches):
            texts = batch["text"].to_pylist()
            regex_spans = [pattern_spans(text) for text in texts]
            spans = list(map(_merge_spans, regex_spans, model.spans(texts, extractor)))
            columns = {
                "pattern_spans": pa.array(regex_spans, ARROW_SPANS_TYPE),
                "spans": pa.array(spans, ARROW_SPANS_TYPE),
            }
            if redact:
                columns["redacted"] = pa.array(
                    list(map(_redact_spans, texts, spans)), pa.string()
                )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = f"doc_id long, pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return select_texts(docs).mapInArrow(
        detect_pii, f"{schema}, redacted string" if redact else schema
    )


def _split_sections(text: str, max_chars: int) -> Iterator[tuple[int, str]]:
    """Split the text into sections of at most ``max_chars`` code points, yielding each with its start offset."""
    start = 0
    while len(text) - start > max_chars:
        matches = (
            pattern.match(text, start, start + max_chars)
            for pattern in _SECTION_END_PATTERNS
        )
        end = next((match.end() for match in matches if match), start + max_chars)
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def _select_training_sections(text: str, plain_sample_rate: float) -> Iterator[str]:
    for i, (start, section) in enumerate(
        _split_sections(text, EXAMPLE_CHARS), len(text)
    ):
        is_non_prose_start = start == 0 and not _PROSE_PATTERN.search(section)
        if (
            is_non_prose_start
            or i * plain_sample_rate % 1 < plain_sample_rate
            or _PII_HINT_PATTERN.search(section)
        ):
            yield section


def _merge_spans(certain: list[Span], learned: list[Span]) -> list[Span]:
    spans, max_pattern_end = list(certain), 0
    events = [(span.start, False, span) for span in certain] + [
        (span.start, True, span) for span in learned
    ]
    for _, is_learned, span in sorted(events):
        if not is_learned:
            max_pattern_end = max(max_pattern_end, span.end)
        elif span.end > max_pattern_end:
            spans.append(span)
    return sorted(
        spans,
        key=lambda span: (
            span.start,
            (*PII_KINDS, span.kind).index(span.kind),
            span.kind,
            span.end,
        ),
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
