"""A positive-unlabelled (PU) quality classifier, trained only on trusted documents and unlabelled text.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017). If a
fraction ``prior`` of the corpus is positive (high quality), the risk on negatives equals the risk of
labelling the whole corpus negative, minus ``prior`` times the risk of labelling trusted text negative.
That estimate is unbiased, and is clipped at zero to keep it non-negative. The class prior is estimated
over the whole corpus by best bin estimation, from Garg et al., "Mixture Proportion Estimation and PU
Learning" (NeurIPS 2021).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    zip_with,
)

from tallyweek.llm.arrays import list_column, to_ragged_bytes, iter_slices
from tallyweek.llm.corpus import deterministic_sample, text_or_empty, write_step
from tallyweek.llm.optimize import adam
from tallyweek.llm.words import build_shingle_sets, split_words
from tallyweek.operators.frames import look_up

QUALITY_THRESHOLD = 0.3
SCORE_BINS = 200

# Byte classes whose frequencies are features. Two extra classes cover other ASCII bytes and non-ASCII bytes.
BYTE_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"()-",
    "!?",
]
NUM_FEATURES = len(BYTE_CLASSES) + 2 + 9


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :func:`text_features`, with the positive class prior used to train it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, higher for text more likely to be high quality. Text without words scores 0."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda value, weight: value * weight
        )
        logit = aggregate(terms, lit(self.bias), lambda acc, term: acc + term)
        return coalesce(1 / (1 + exp(-logit)), lit(0.0))


def text_features(text: Column) -> Column:
    """Compute language-agnostic character, word and repetition features of the full text; null if it has no words."""

    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [
                _compute_features(texts[rows])
                for rows in iter_slices(to_ragged_bytes(texts)[1])
            ]
            yield pa.chunked_array(chunks, pa.list_(pa.float32())).combine_chunks()

    return arrow_udf(extract_features, "array<float>")(coalesce(text, lit("")))


def extract_corpus_features(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``features`` and ``is_trusted`` for every row, materialised so texts are read only once."""
    features_df = docs.select(
        "doc_id", text_features(text_or_empty()).alias("features")
    )
    trusted_df = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("is_trusted", lit(True))
    )
    return write_step(
        look_up(features_df, trusted_df, ["doc_id"]).fillna({"is_trusted": False})
    )


def fit_quality_model(
    features_df: DataFrame, prior: float | None = None, max_examples: int = 20_000
) -> QualityModel:
    """Train on the output of :func:`extract_corpus_features`, using every row as unlabelled data.

    Weights are fitted on at most ``max_examples`` trusted rows and as many unlabelled rows. If not given,
    ``prior`` is estimated from all rows. With no trusted text the model cannot be trained, and every
    text with words scores 0.5.
    """
    features_df = features_df.filter(col("features").isNotNull())
    trusted, unlabelled = (
        _sample_features(df, max_examples)
        for df in (features_df.filter("is_trusted"), features_df)
    )
    if len(trusted) == 0:
        return QualityModel((0.0,) * NUM_FEATURES, 0.0, 1.0)
    if prior is None:
        # Any prior below the true value ranks negatives last, and the estimator only needs a ranking.
        prior = _estimate_prior(features_df, _minimise_risk(trusted, unlabelled, 0.5))
    return _minimise_risk(trusted, unlabelled, prior)


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Train with the documents in ``trusted_ids`` as positives, and return ``doc_id`` and ``score`` for every row.

    A score depends only on the text, so identical texts get the same score, and duplicate rows and null
    ids are scored normally. Null and blank texts score 0. Other columns are ignored, texts may have any
    length, and an empty corpus returns no rows.
    """
    features_df = extract_corpus_features(docs, trusted_ids)
    model = fit_quality_model(features_df, max_examples=max_examples)
    return features_df.select("doc_id", model.score(col("features")).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, keeping all columns. Does not shuffle."""
    return docs.filter(model.score(text_features(text_or_empty())) >= threshold)


def _compute_features(texts: pa.Array) -> pa.Array:
    data, offsets = to_ragged_bytes(texts)
    words = split_words(data, offsets)
    text_lengths = np.diff(offsets)
    rows = np.arange(len(texts), dtype=np.int32)
    word_counts = np.diff(words.offsets)
    inv_word_counts = 1 / np.maximum(word_counts, 1)

    byte_to_class = np.where(
        np.arange(256) < 128, len(BYTE_CLASSES), len(BYTE_CLASSES) + 1
    ).astype(np.uint8)
    for class_id, characters in enumerate(BYTE_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    num_classes = len(BYTE_CLASSES) + 2
    class_counts = np.bincount(
        (rows * num_classes).repeat(text_lengths) + byte_to_class.take(data),
        minlength=len(texts) * num_classes,
    )
    class_fractions = class_counts.reshape(-1, num_classes).T / np.maximum(
        text_lengths, 1
    )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return (
            np.diff(np.flatnonzero(mask).searchsorted(words.offsets)) * inv_word_counts
        )

    repeats_previous_word = np.concatenate(
        [[False], words.hashes[1:] == words.hashes[:-1], [False]]
    )
    repeats_previous_word[words.offsets] = False
    columns = [
        *np.sqrt(class_fractions),
        np.log1p(word_counts),
        np.log1p(
            np.bincount(rows.repeat(word_counts), words.lengths, len(texts))
            * inv_word_counts
        ),
        word_fraction(repeats_previous_word),
        word_fraction(words.lengths > 25),
        word_fraction(byte_to_class[data[words.starts]] == len(BYTE_CLASSES)),
        word_fraction(
            byte_to_class[data[words.starts + words.lengths - 1]] == len(BYTE_CLASSES)
        ),
        *(
            1
            - np.diff(build_shingle_sets(words, n)[1])
            / np.maximum(word_counts - n + 1, 1)
            for n in (1, 2, 5)
        ),
    ]
    values = np.stack(columns, axis=1).astype(np.float32).ravel()
    return list_column(values, NUM_FEATURES * np.arange(len(texts) + 1)).take(
        pa.array(rows, mask=word_counts == 0)
    )


def _sample_features(features_df: DataFrame, limit: int) -> np.ndarray:
    features = deterministic_sample(features_df, limit, "doc_id", "features").toArrow()[
        "features"
    ]
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
        .astype(np.float64)
    )


def _minimise_risk(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> QualityModel:
    """Minimise the non-negative PU risk with logistic loss. The L2 penalty is stronger with fewer trusted examples."""
    mean = unlabelled.mean(axis=0)
    scale = unlabelled.std(axis=0) + 0.02
    x_pos, x_unl = (
        np.c_[(features - mean) / scale, np.ones(len(features))]
        for features in (trusted, unlabelled)
    )
    l2_penalty = np.append(np.full(NUM_FEATURES, 0.002 + 2 / len(x_pos)), 0.0)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_logits = x_pos @ weights
        unl_logits = x_unl @ weights
        pos_scores, unl_scores = (
            0.5 + 0.5 * np.tanh(logits / 2) for logits in (pos_logits, unl_logits)
        )
        grad = prior * (pos_scores - 1) @ x_pos / len(x_pos) + l2_penalty * weights
        if (
            np.logaddexp(0, unl_logits).mean()
            > prior * np.logaddexp(0, pos_logits).mean()
        ):
            grad += unl_scores @ x_unl / len(x_unl) - prior * pos_scores @ x_pos / len(
                x_pos
            )
        return grad

    *weights, bias = adam(
        compute_gradient, np.zeros(NUM_FEATURES + 1), steps=300, rate=0.1
    )
    weights = np.array(weights) / scale
    return QualityModel(tuple(weights.tolist()), float(bias - weights @ mean), prior)


def _estimate_prior(features_df: DataFrame, ranker: QualityModel) -> float:
    """Estimate the positive class prior by best bin estimation.

    For a score threshold that no negative reaches, the fraction of the corpus above it is ``prior`` times the
    fraction of trusted text above it. The threshold with the lowest upper confidence bound on that ratio is used.
    """
    bins = features_df.groupBy(
        floor(ranker.score(col("features")) * SCORE_BINS).alias("bin")
    )
    histogram = np.array(
        sorted(bins.agg(count("*"), count_if("is_trusted")).collect(), reverse=True)
    )
    cum_total, cum_trusted = (
        histogram[:, 1:].cumsum(axis=0)[histogram[:, 2].cumsum() > 0].T
    )
    corpus_fraction = cum_total / cum_total[-1]
    trusted_fraction = cum_trusted / cum_trusted[-1]
    error_margin = 1 / np.sqrt(cum_trusted[-1]) + 1 / np.sqrt(cum_total[-1])
    best_bin = np.argmin((corpus_fraction + error_margin) / trusted_fraction)
    return float(min(corpus_fraction[best_bin] / trusted_fraction[best_bin], 1.0))
