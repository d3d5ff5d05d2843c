"""Resample a corpus to target domain weights when documents have soft domain membership.

A naive Bayes classifier, trained on a small labelled table, gives every document a posterior per
domain. Sampling document ``i`` at rate ``r[i]`` then yields ``sum(r[i] * tokens[i] * posterior[i][d])``
expected tokens of domain ``d``, and projected gradient descent fits the rates to the targets by least
squares. A token is a run of letters and digits here. Only per-domain aggregates are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyweek.llm.corpus import (
    join_by_id,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
    uniform,
    write_step,
)

WORD_BUCKETS = 1 << 15
MAX_DOMAINS = 128
STEPS_PER_CHECKPOINT = 8


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token counts per domain.

    ``rates`` has ``doc_id``, ``n_tokens``, ``posteriors`` in the order of ``domains``, the most likely
    ``domain``, ``rate``, and ``copies``, the rate stochastically rounded using a hash of the id.
    """

    domains: list[str]
    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    labelled_docs: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    max_evidence_words: int = 12,
    tolerance: float = 1e-3,
    max_steps: int = 64,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate between 0 and ``max_rate`` per document so that domain token shares match ``weights``.

    ``labelled_docs`` has ``text`` and ``domain``. Domains missing from ``weights`` are ignored, and weighted
    domains without examples are skipped; give a domain weight 0 to detect and remove it. If no domain has
    examples, all documents keep rate 1. ``total_tokens`` defaults to the corpus size, reduced if the scarcest
    domain cannot supply its share. A text counts as at most ``max_evidence_words`` independent words, which
    keeps the posteriors of long, mixed texts soft. Fitting stops when no domain's token count changes by more
    than ``tolerance`` of the total; infeasible targets give the closest achievable mixture.

    A null or blank text has no tokens, no domain and rate 0. Ties go to the first domain by name.
    Rows with a null id are dropped, and duplicate ids are reduced to the row with the greatest text.
    Other columns are ignored, texts may have any length, and an empty corpus returns no rows.
    """
    if (
        not 0 < len(weights) <= MAX_DOMAINS
        or min(weights.values()) < 0
        or not any(weights.values())
    ):
        raise ValueError(
            f"Give up to {MAX_DOMAINS} weights of zero or more, at least one above zero."
        )
    domains, likelihoods = _fit_classifier(labelled_docs, sorted(weights))
    scored_docs = write_step(
        _compute_posteriors(
            deduplicate_by_id(select_texts(docs)),
            likelihoods,
            len(domains),
            max_evidence_words,
        )
    )
    scored_docs = scored_docs.withColumns({"rate": lit(1.0), "move": lit(0.0)})

    _, *available = _compute_token_sums(scored_docs, len(domains))
    shares = [
        weights[domain] / (sum(weights[domain] for domain in domains) or 1)
        for domain in domains
    ]
    if total_tokens is None:
        # Leave headroom: with soft membership, a domain cannot reach its exact limit without affecting the others.
        limits = [
            0.9 * max_rate * tokens / share
            for tokens, share in zip(available, shares, strict=True)
            if share
        ]
        total_tokens = min([sum(available), *limits])
    targets = [share * total_tokens for share in shares]
    scored_docs, expected = _descend(
        scored_docs, available, targets, max_rate, tolerance * total_tokens, max_steps
    )

    has_words = col("n_tokens") > 0
    posteriors = col("posteriors")
    top_domain = get(
        lit(domains).cast("array<string>"),
        array_position(posteriors, array_max(posteriors)) - 1,
    )
    rate = when(has_words, least("rate", lit(float(max_rate)))).otherwise(0.0)
    copies = floor(rate + uniform(lit(f"mixture {seed}"), col("doc_id"))).cast("int")
    rates = scored_docs.select(
        "doc_id",
        "n_tokens",
        "posteriors",
        when(has_words, top_domain).alias("domain"),
        rate.alias("rate"),
        copies.alias("copies"),
    )
    return Mixture(
        domains,
        rates,
        dict(zip(domains, targets, strict=True)),
        dict(zip(domains, expected, strict=True)),
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each document, with all its columns, according to its ``copies`` in the mixture."""
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    sampled = join_by_id(
        rows, mixture.rates.filter("copies > 0").select("doc_id", "copies")
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _hash_words_to_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and a hash ``bucket`` for every word. A text without words is kept, with a null bucket."""
    words = rows.select(
        key, explode(split(lower(text_or_empty()), r"[^\p{L}\p{N}]+")).alias("word")
    )
    bucket = when(col("word") != "", pmod(xxhash64("word"), lit(WORD_BUCKETS)))
    return words.select(key, bucket.alias("bucket"))


def _fit_classifier(
    labelled_docs: DataFrame, candidate_domains: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return the domains that have examples, and a table of per-domain ``log_likelihoods`` for each ``bucket``.

    All domains use the same smoothing term, so unseen words do not favour the one with the fewest examples.
    """
    words = _hash_words_to_buckets(
        labelled_docs.filter(col("domain").isin(*candidate_domains)), "domain"
    ).filter("bucket IS NOT NULL")
    counts = array(*(count_if(col("domain") == domain) for domain in candidate_domains))
    bucket_counts = write_step(words.groupBy("bucket").agg(counts.alias("counts")))
    totals = bucket_counts.agg(
        *(F.sum(col("counts")[i]) for i in range(len(candidate_domains)))
    ).first()
    seen_indices = [i for i, total in enumerate(totals) if total]
    log_probs = array(
        *(log(col("counts")[i] / totals[i] + 1 / WORD_BUCKETS) for i in seen_indices)
    )
    return [candidate_domains[i] for i in seen_indices], bucket_counts.select(
        "bucket", log_probs.cast("array<double>").alias("log_likelihoods")
    )


def _compute_posteriors(
    texts: DataFrame, likelihoods: DataFrame, n_domains: int, max_evidence_words: int
) -> DataFrame:
    domain_scores = array(
        *(
            coalesce(F.sum(col("log_likelihoods")[i]), lit(0.0))
            for i in range(n_domains)
        )
    )
    scored = (
        _hash_words_to_buckets(texts, "doc_id")
        # Safe to broadcast: at most WORD_BUCKETS rows of MAX_DOMAINS values, regardless of input size.
        .join(broadcast(likelihoods), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            count("bucket").alias("n_tokens"),
            domain_scores.cast("array<double>").alias("scores"),
        )
    )
    damping = max_evidence_words / greatest("n_tokens", lit(max_evidence_words))
    odds = transform(
        "scores", lambda score: exp(damping * (score - array_max("scores")))
    )
    posteriors = aggregate(
        odds,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(odds, lambda x: x / total),
    )
    return scored.select("doc_id", "n_tokens", posteriors.alias("posteriors"))


def _compute_token_sums(scored_docs: DataFrame, n_domains: int) -> list[float]:
    """Return the token-weighted sum of squared rate updates (``move``), then each domain's expected tokens."""
    factors = [
        col("move") ** 2,
        *(col("rate") * col("posteriors")[i] for i in range(n_domains)),
    ]
    return [
        total or 0.0
        for total in scored_docs.agg(
            *(F.sum(col("n_tokens") * factor) for factor in factors)
        ).first()
    ]


def _descend(
    scored_docs: DataFrame,
    available: list[float],
    targets: list[float],
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Minimise ``sum((expected - targets)^2 / available)`` over the rates, one pass over the documents per step.

    Dividing each document's gradient by its token count makes the maximum curvature exactly 1. A step size
    of 1 therefore always descends, and converges in one step when domain membership is certain. Later step
    sizes follow the curvature of the last update (Barzilai and Borwein, 1988) and shrink if they overshoot.
    """

    def scaled_residuals(tokens: list[float]) -> list[float]:
        return [
            (actual - target) / (supply or 1)
            for actual, target, supply in zip(tokens, targets, available, strict=True)
        ]

    def squared_distance(left: list[float], right: list[float]) -> float:
        return sum(
            (a - b) ** 2 / (supply or 1)
            for a, b, supply in zip(left, right, available, strict=True)
        )

    expected, step_size = available, 1.0
    for step in range(1, max_steps + 1) if any(available) else []:
        if step % STEPS_PER_CHECKPOINT == 0:
            scored_docs = write_step(scored_docs)
        gradient = sum(
            col("posteriors")[i] * residual
            for i, residual in enumerate(scaled_residuals(expected))
        )
        projected = least(
            greatest(col("rate") - step_size * gradient, lit(0.0)), lit(float(max_rate))
        )
        trial_docs = scored_docs.withColumns(
            {"move": projected - col("rate"), "rate": projected}
        )
        update_sq_norm, *trial_expected = _compute_token_sums(trial_docs, len(targets))
        if step_size > 1 and squared_distance(
            trial_expected, targets
        ) > squared_distance(expected, targets):
            step_size = max(step_size / 4, 1.0)
            continue
        scored_docs, prev_expected, expected = trial_docs, expected, trial_expected
        if (
            max(
                abs(new - old) for new, old in zip(expected, prev_expected, strict=True)
            )
            <= abs_tolerance
        ):
            break
        step_size = max(update_sq_norm / squared_distance(expected, prev_expected), 1.0)
    return scored_docs, expected
