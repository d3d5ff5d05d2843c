"""Nonlinear least squares fit of a revenue series to multi-channel spend, with adstock and saturation.

    revenue = baseline + seasonality + sum(effect * adstock / (1 - bend + bend * adstock))

A channel's ``adstock`` is its mean-normalised spend, carried over from all earlier weeks at a geometric
rate. ``bend`` is the saturation parameter: 0 gives a linear response, and otherwise the half-saturation
point is at an adstock of ``(1 - bend) / bend``. Rates and bends are optimised continuously, not by grid search.

A series has only a few dozen weeks, so NumPy call overhead outweighs the computation. Series of equal
size are therefore stacked and optimised as a vectorised batch. Each series' result is independent of the others.
"""

import sys
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEASON_WEEKS = 52
# Upper bound on the carry-over rate and bend. Above it, a channel is indistinguishable from the baseline.
SHAPE_LIMIT = 0.98
# Maximum number of weekly spend values per batch, unless a single series exceeds it.
MAX_BATCH_VALUES = 1 << 16

_PARAMETER_LIMITS = np.array([[SHAPE_LIMIT], [SHAPE_LIMIT], [np.inf]])

# Weeks, spend by week and channel, and revenue by week.
Series = tuple[np.ndarray, np.ndarray, np.ndarray]


class ResponseFit(NamedTuple):
    """Per-channel carry-over rate, bend, weekly effect at mean spend and incremental revenue, plus overall R-squared."""

    rates: np.ndarray
    bends: np.ndarray
    effects: np.ndarray
    caused: np.ndarray
    r_squared: float


def apply_saturation(adstock: np.ndarray, bends: np.ndarray) -> np.ndarray:
    return adstock / (1 - bends + bends * adstock)


def apply_adstock(
    spend: np.ndarray, weeks: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Compute ``(1 - rate) * sum(spend[s] * rate ** (week - s))`` over all weeks to date, using a prefix scan."""
    return _carried(spend, _week_gaps(weeks), rates)


def fit_responses(
    weeks: np.ndarray, spend: np.ndarray, revenue: np.ndarray
) -> ResponseFit | None:
    """Fit mean-normalised ``spend`` by week and channel to ``revenue``, which is NaN where missing.

    An effect, carry-over or bend is kept only if it lowers the Bayesian information criterion (BIC), and
    is otherwise exactly zero. Seasonality requires nearly a year of data. Returns None if there are fewer
    than two observed weeks per parameter.
    """
    return fit_all_series([(weeks, spend, revenue)])[0]


def fit_all_series(series: Sequence[Series]) -> list[ResponseFit | None]:
    """Fit each series as in :func:`fit_responses`. A series with no channels also returns None."""
    indices_by_size, fits = defaultdict(list), {}
    for i, (_, spend, revenue) in enumerate(series):
        observed = revenue[~np.isnan(revenue)]
        num_params = 3 * spend.shape[1] + 1 + 2 * _can_fit_seasonality(len(observed))
        if spend.size and len(observed) >= 2 * num_params and np.ptp(observed) != 0:
            indices_by_size[*spend.shape, len(observed)].append(i)
    for (num_weeks, num_channels, _), indices in indices_by_size.items():
        batch_size = max(1, MAX_BATCH_VALUES // (num_weeks * num_channels))
        for batch_indices in (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        ):
            arrays = map(
                np.array, zip(*(series[i] for i in batch_indices), strict=True)
            )
            fits.update(zip(batch_indices, _fit_series_batch(*arrays), strict=True))
    return [fits.get(i) for i in range(len(series))]


def optimize_budget_split(
    spend: np.ndarray,
    effects: np.ndarray,
    bends: np.ndarray,
    min_factor: float,
    max_factor: float,
) -> np.ndarray:
    """Return per-channel ``spend`` multipliers that preserve the total and equalise marginal returns within the bounds."""
    # Small lower bounds keep marginal returns positive and strictly decreasing, so the bisection has a solution.
    bends = np.maximum(bends, 1e-4)
    returns = np.maximum(effects / spend, 1e-9) * (1 - bends)

    def compute_factors(log_marginal_return: float) -> np.ndarray:
        return (
            (np.sqrt(returns / np.exp(log_marginal_return)) - 1 + bends) / bends
        ).clip(min_factor, max_factor)

    low, high = -50.0, 50.0
    for _ in range(70):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if compute_factors(mid) @ spend > spend.sum() else (low, mid)
        )
    return compute_factors(high)


def _can_fit_seasonality(num_observed_weeks: int) -> bool:
    return num_observed_weeks >= 0.8 * SEASON_WEEKS


def _fit_series_batch(
    weeks: np.ndarray, spend: np.ndarray, revenue: np.ndarray
) -> list[ResponseFit]:
    """Fit series of equal size, stacked along the first axis."""
    model = _SeriesBatch(weeks, spend, revenue)
    all_idx = np.arange(len(weeks))
    num_observed_weeks = model.target.shape[1]
    num_channels = spend.shape[2]

    is_free = np.ones((len(weeks), 3, num_channels), bool)
    (params, loss), (trial_params, trial_loss) = (
        model.descend(all_idx, model.start(rate), is_free) for rate in (0.15, 0.6)
    )
    improved = trial_loss < loss
    params[improved], loss[improved] = trial_params[improved], trial_loss[improved]

    bic_penalty = num_observed_weeks ** (1 / num_observed_weeks)
    for param_rows in ([0, 1, 2], [1], [0]):
        for channel in range(num_channels):
            reduced_mask = is_free.copy()
            reduced_mask[:, param_rows, channel] = False
            num_dropped = (is_free != reduced_mask).sum(axis=(1, 2))
            if len(trial_idx := np.flatnonzero(num_dropped)):
                reduced_params, trial_loss = model.descend(
                    trial_idx,
                    (params * reduced_mask)[trial_idx],
                    reduced_mask[trial_idx],
                )
                is_accepted = (
                    trial_loss
                    <= (loss[trial_idx] + 1e-12) * bic_penalty ** num_dropped[trial_idx]
                )
                accepted_idx = trial_idx[is_accepted]
                params[accepted_idx], loss[accepted_idx], is_free[accepted_idx] = (
                    reduced_params[is_accepted],
                    trial_loss[is_accepted],
                    reduced_mask[accepted_idx],
                )

    rates = params[:, 0]
    bends = params[:, 1]
    effects = params[:, 2] * model.scale
    incremental_revenue = effects * apply_saturation(
        model.pressure(all_idx, rates), bends[:, None]
    ).sum(axis=1)
    return list(map(ResponseFit, rates, bends, effects, incremental_revenue, 1 - loss))


def _week_gaps(weeks: np.ndarray) -> np.ndarray:
    return np.diff(weeks, prepend=weeks[..., :1] - 1)[..., None]


def _carried(spend: np.ndarray, gaps: np.ndarray, rates: np.ndarray) -> np.ndarray:
    adstock, decay = spend * (1 - rates), rates**gaps
    for offset in (1 << step for step in range(gaps.shape[-2].bit_length())):
        adstock_tail = adstock[..., offset:, :]
        decay_tail = decay[..., offset:, :]
        adstock_tail += decay_tail * adstock[..., :-offset, :]
        decay[..., offset:, :] = decay_tail * decay[..., :-offset, :]
    return adstock


def _damped_step(
    jacobian: np.ndarray,
    neg_gradient: np.ndarray,
    moves: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Compute each series' step for the parameters in the ``moves`` mask, solving equal-sized systems as a batch."""
    step = np.zeros(neg_gradient.shape)
    sizes = moves.sum(axis=(1, 2))
    for size in set(sizes.tolist()) - {0}:
        series_mask = sizes == size
        param_mask = moves & series_mask[:, None, None]
        diagonal = np.arange(size)
        jacobian_t = jacobian.transpose(0, 2, 3, 1)[param_mask].reshape(
            -1, size, jacobian.shape[1]
        )
        hessian = jacobian_t @ jacobian_t.copy().mT
        hessian[:, diagonal, diagonal] += (
            damping[series_mask, None] * hessian[:, diagonal, diagonal] + 1e-14
        )
        step[param_mask] = np.linalg.solve(
            hessian, neg_gradient[param_mask].reshape(-1, size, 1)
        ).ravel()
    return step


class _SeriesBatch:
    """A batch of revenue series, each scaled to a total sum of squares of 1, with baseline and seasonality projected out.

    The first axis of every array indexes series, and ``series_idx`` gives their positions in the batch.
    A series' ``params`` matrix has three rows (rates, bends and effects) and one column per channel.
    """

    def __init__(self, weeks: np.ndarray, spend: np.ndarray, revenue: np.ndarray):
        self.gaps = _week_gaps(weeks)
        self.spend = spend
        self.known = ~np.isnan(revenue)
        weeks, revenue = (
            values[self.known].reshape(len(spend), -1) for values in (weeks, revenue)
        )
        angles = 2 * np.pi * weeks / SEASON_WEEKS
        fourier_terms = (
            [np.sin(angles), np.cos(angles)]
            if _can_fit_seasonality(angles.shape[1])
            else []
        )
        self.background = np.linalg.qr(
            np.stack([np.ones(angles.shape), *fourier_terms], axis=2)
        )[0]
        centered = revenue - revenue.mean(axis=1, keepdims=True)
        self.scale = np.sqrt(np.vecdot(centered, centered))[:, None]
        self.scale[self.scale == 0] = 1.0
        self.target = self._detrended(
            np.arange(len(spend)), (revenue / self.scale)[..., None]
        )[..., 0]
        self.pressures: dict[bytes, np.ndarray] = {}

    def start(self, rate: float) -> np.ndarray:
        series_idx = np.arange(len(self.spend))
        params = np.full(
            (len(series_idx), 3, self.spend.shape[2]), [[rate], [0.3], [0.0]]
        )
        responses = self._responses(
            series_idx, self.pressure(series_idx, params[:, 0]), params[:, 1]
        )
        params[:, 2] = np.maximum(
            [
                np.linalg.lstsq(*pair)[0]
                for pair in zip(responses, self.target, strict=True)
            ],
            1e-3,
        )
        return params

    def descend(
        self, series_idx: np.ndarray, params: np.ndarray, is_free: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run bounded Levenberg-Marquardt and return the best parameters and their fraction of variance unexplained.

        In each iteration, every active series attempts one step with its own damping factor.
        """
        params = params.copy()
        active_idx = np.arange(len(series_idx))
        adstock, responses, residuals, loss = self._errors(series_idx, params)
        jacobian = self._slopes(series_idx, params, adstock, responses)
        damping = np.full(len(series_idx), 1e-3)
        step_counts = np.zeros(len(series_idx), int)
        while len(active_idx):
            active_params = params[active_idx]
            active_jacobian = jacobian[active_idx]
            neg_gradient = (
                residuals[active_idx, None]
                @ active_jacobian.reshape(*active_jacobian.shape[:2], -1)
            ).reshape(active_params.shape)
            update_mask = is_free[active_idx] & np.where(
                neg_gradient > 0, active_params < _PARAMETER_LIMITS, active_params > 0
            )
            trial_params = (
                active_params
                + _damped_step(
                    active_jacobian, neg_gradient, update_mask, damping[active_idx]
                )
            ).clip(0, _PARAMETER_LIMITS)
            *trial_state, trial_loss = self._errors(
                series_idx[active_idx], trial_params
            )

            improved, should_continue = trial_loss < loss[active_idx], update_mask.any(
                axis=(1, 2)
            )
            damping[active_idx] *= np.where(improved, 1 / 8, 8)
            if len(updated_idx := active_idx[improved]):
                step_counts[updated_idx] += 1
                should_continue[improved] = (
                    1 - trial_loss[improved] / loss[updated_idx] >= 1e-5
                ) & (step_counts[updated_idx] < 100)
                accepted_state = (
                    values[improved]
                    for values in (trial_params, *trial_state, trial_loss)
                )
                (
                    params[updated_idx],
                    adstock[updated_idx],
                    responses[updated_idx],
                    residuals[updated_idx],
                    loss[updated_idx],
                ) = accepted_state
            if len(updated_idx := active_idx[improved & should_continue]):
                jacobian[updated_idx] = self._slopes(
                    series_idx[updated_idx],
                    params[updated_idx],
                    adstock[updated_idx],
                    responses[updated_idx],
                )
            active_idx = active_idx[should_continue & (damping[active_idx] < 1e6)]
        return params, loss

    def pressure(self, series_idx: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Return adstock for weeks with observed revenue. Cached, since rates that are fixed or at a bound recur every step."""
        if (cache_key := series_idx.tobytes() + rates.tobytes()) not in self.pressures:
            adstock = _carried(
                self.spend[series_idx], self.gaps[series_idx], rates[:, None]
            )
            self.pressures[cache_key] = adstock[self.known[series_idx]].reshape(
                len(series_idx), -1, rates.shape[1]
            )
        return self.pressures[cache_key].copy()

    def _errors(
        self, series_idx: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        adstock = self.pressure(series_idx, params[:, 0])
        responses = self._responses(series_idx, adstock, params[:, 1])
        residuals = (
            self.target[series_idx] - (responses @ params[:, 2, :, None])[..., 0]
        )
        return adstock, responses, residuals, np.vecdot(residuals, residuals)

    def _slopes(
        self,
        series_idx: np.ndarray,
        params: np.ndarray,
        adstock: np.ndarray,
        responses: np.ndarray,
    ) -> np.ndarray:
        rates = params[:, 0]
        bends = params[:, 1]
        effects = params[:, 2, None]
        rate_diff = (
            self._responses(series_idx, self.pressure(series_idx, rates + 1e-6), bends)
            - responses
        )
        bend_diff = self._responses(series_idx, adstock, bends + 1e-6) - responses
        return np.stack(
            [rate_diff * effects / 1e-6, bend_diff * effects / 1e-6, responses], axis=2
        )

    def _responses(
        self, series_idx: np.ndarray, adstock: np.ndarray, bends: np.ndarray
    ) -> np.ndarray:
        return self._detrended(series_idx, apply_saturation(adstock, bends[:, None]))

    def _detrended(self, series_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        basis = self.background[series_idx]
        return values - basis @ (basis.mT @ values)
