"""Tests for the computational cost and batching of response curve fitting."""

import numpy as np
import pytest

from tallyweek.models import media_mix, response_fit
from tests.support import collect_sorted_tuples


def generate_noisy_series(
    seed: int, length: int, num_channels: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return week numbers with gaps, weekly spend, and noisy revenue with one missing value."""
    rng = np.random.default_rng(seed)
    weeks = np.sort(rng.choice(length + 3, length, replace=False)).astype(float)
    spend, (decay_rates, saturations) = rng.uniform(
        0.2, 1.8, (length, num_channels)
    ), rng.uniform(0, 0.8, (2, num_channels))
    incremental = 100 * response_fit.apply_saturation(
        response_fit.apply_adstock(spend, weeks, decay_rates), saturations
    ).sum(axis=1)
    revenue = incremental + rng.normal(50, 8, length)
    revenue[rng.integers(length)] = np.nan
    return weeks, spend, revenue


def test_fit_computes_adstock_once_per_set_of_decay_rates(monkeypatch):
    weeks = np.arange(40.0)
    spend = np.random.default_rng(1).uniform(0.2, 1.8, (40, 1))
    revenue = (
        50
        + 100
        * response_fit.apply_saturation(
            response_fit.apply_adstock(spend, weeks, np.array([0.4])), 0.5
        )[:, 0]
    )
    calls = []
    original_adstock = response_fit._carried
    monkeypatch.setattr(
        response_fit,
        "_carried",
        lambda *args: calls.append(args[-1].tobytes()) or original_adstock(*args),
    )
    fit = response_fit.fit_responses(weeks, spend, revenue)
    assert [fit.rates[0], fit.bends[0], fit.effects[0]] == pytest.approx(
        [0.4, 0.5, 100], rel=1e-4
    )
    search_calls = calls[:-1]
    assert len(search_calls) == len(set(search_calls)) > 0


def test_batched_fits_match_individual_fits_with_fewer_adstock_calls(monkeypatch):
    shapes = [(20, 1)] * 60 + [(50, 2), (50, 2), (5, 1)]
    series = [generate_noisy_series(seed, *shape) for seed, shape in enumerate(shapes)]
    calls = []
    original_adstock = response_fit._carried
    monkeypatch.setattr(
        response_fit,
        "_carried",
        lambda *args: calls.append(1) or original_adstock(*args),
    )
    *batched_fits, short_series_fit = response_fit.fit_all_series(series)
    num_batched_calls = len(calls)
    for fit, single_series in zip(batched_fits, series[:-1], strict=True):
        assert np.hstack(fit) == pytest.approx(
            np.hstack(response_fit.fit_responses(*single_series)), rel=1e-9
        )
    assert (
        short_series_fit is None
        and 4 * num_batched_calls < len(calls) - num_batched_calls
    )


def test_channel_mix_is_independent_of_other_brands_in_batch(spark, monkeypatch):
    rows = [
        (
            f"brand {brand}",
            "search",
            int(week),
            float(spend[0]),
            None if np.isnan(revenue) else float(revenue),
        )
        for brand in range(40)
        for week, spend, revenue in zip(
            *generate_noisy_series(brand, 20, 1), strict=True
        )
    ]
    schema = (
        "campaign string, channel string, week_no int, spend double, all_revenue double"
    )
    weekly_df = spark.createDataFrame(rows, schema)
    batched = dict(
        collect_sorted_tuples(
            media_mix.fit_channel_mix(weekly_df), "campaign", "caused_revenue"
        )
    )
    monkeypatch.setattr(media_mix, "_ROWS_AT_ONCE", 1)
    unbatched = dict(
        collect_sorted_tuples(
            media_mix.fit_channel_mix(weekly_df), "campaign", "caused_revenue"
        )
    )
    assert len(batched) == 40 and batched == pytest.approx(unbatched, rel=1e-9)
