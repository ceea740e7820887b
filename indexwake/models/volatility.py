"""Standardize excess returns by their GARCH(1,1) volatility forecast (Bollerslev, 1986)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, pandas_udf

from indexwake.analysis.robustness import MAD_TO_STD
from indexwake.analysis.sessions import compute_session_returns
from indexwake.functions.dates import count_weekdays
from indexwake.functions.sql import assign
from indexwake.operators.lookup import join_lookup
from indexwake.operators.series import add_surrounding_rows
from indexwake.study.enrichment import HAS_EXCESS
from indexwake.study.hedges import DEFAULT_BENCHMARK

# The parameters are persistence (alpha + beta) and alpha's share of it. Both lower bounds are zero.
_UPPER_BOUNDS = np.array([[1 - 1e-6], [1.0]])
_START_GRID = [(p, share) for p in (0.3, 0.7, 0.9, 0.98) for share in (0.03, 0.2, 0.8)]
# Convergence threshold on a step's predicted improvement in twice the log-likelihood.
_TOLERANCE = 1e-6
_FIT_COLUMNS = (
    "garch_alpha",
    "garch_beta",
    "long_run_variance",
    "next_day_variance",
    "limited_shocks",
)


def standardize_by_garch(
    enriched: DataFrame,
    bars: DataFrame,
    lookback: int = 250,
    min_observations: int = 60,
    benchmark: str = DEFAULT_BENCHMARK,
    shock_limit: float | None = None,
) -> DataFrame:
    """Add the fitted parameters, the window's ``forecast_volatility`` and ``standardized_return``.

    Fits one model per ticker and announcement to the latest ``lookback`` daily abnormal returns up
    to the announcement, then sums its variance forecasts over the weekdays in the holding period.
    Only actions with an excess return are kept. The estimates are null if history is insufficient.

    In unadjusted prices a split looks like a crash. ``shock_limit`` clips each return to that many
    robust standard deviations, and ``limited_shocks`` counts the clipped returns.
    """
    keys = ["ticker", "ann_date"]
    results = enriched.where(HAS_EXCESS)
    returns = (
        compute_session_returns(bars, benchmark)
        .select("symbol", "date", "abnormal_return")
        .dropna()
    )
    announcements = results.select(*keys).distinct()

    @pandas_udf(", ".join(f"{name} double" for name in _FIT_COLUMNS))
    def fit_garch_udf(histories: pd.Series) -> pd.DataFrame:
        return fit_garch(histories, shock_limit)

    fits = (
        add_surrounding_rows(
            announcements, returns, "ticker", "ann_date", before=lookback
        )
        .selectExpr(
            *keys,
            "bigint(coalesce(array_size(earlier), 0)) AS observation_count",
            "earlier.abnormal_return AS past",
        )
        .withColumn(
            "past", expr(f"IF(observation_count >= {min_observations}, past, array())")
        )
        .select(*keys, "observation_count", inline(array(fit_garch_udf("past"))))
    )
    persistence = "(garch_alpha + garch_beta)"
    days = f"greatest({count_weekdays('entry_date', 'exit_date')}, 1)"
    volatility = (
        f"sqrt({days} * long_run_variance + (next_day_variance - long_run_variance) "
        f"* (1 - pow({persistence}, {days})) / (1 - {persistence}))"
    )
    return assign(
        join_lookup(results, fits, keys),
        limited_shocks="bigint(coalesce(limited_shocks, 0))",
        forecast_days=days,
        forecast_volatility=volatility,
        standardized_return=f"try_divide(excess_return, {volatility})",
    )


def fit_garch(histories: pd.Series, shock_limit: float | None = None) -> pd.DataFrame:
    """Fit a zero-mean GARCH(1,1) model to each array of returns, vectorized across series.

    The long-run variance is set to the sample variance (variance targeting). The Gaussian
    quasi-likelihood is maximized over all stationary models, starting from the best point of a
    coarse grid search. Empty and all-zero series yield NaN.
    """
    fits = pd.DataFrame(np.nan, index=histories.index, columns=_FIT_COLUMNS)
    nonzero_histories = histories[[history.any() for history in histories]]
    if nonzero_histories.empty:
        return fits
    abs_shocks, clipped_counts = _build_shock_matrix(nonzero_histories, shock_limit)
    long_run_var = np.nanmean(abs_shocks**2, axis=0)
    # Pad short series with shocks of the long-run size, which leave the variance unchanged.
    squared_shocks = np.nan_to_num(abs_shocks**2 / long_run_var, nan=1)

    grid = np.array(_START_GRID).T
    losses, _ = _run_garch_filter(squared_shocks, *grid[..., None])
    persistence, alpha_share = _run_fisher_scoring(
        squared_shocks, grid[:, losses.argmin(axis=0)]
    )
    _, next_day_var = _run_garch_filter(squared_shocks, persistence, alpha_share)
    alpha = persistence * alpha_share
    # When alpha is zero the variance is constant and beta is not identifiable.
    beta = np.where(alpha > 0, persistence - alpha, 0)
    fits.loc[nonzero_histories.index] = np.c_[
        alpha, beta, long_run_var, next_day_var * long_run_var, clipped_counts
    ]
    return fits


def _build_shock_matrix(
    histories: pd.Series, shock_limit: float | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return absolute shocks (days x series, front-padded with NaN) and clip counts per series."""
    abs_shocks = np.full((max(map(len, histories)), len(histories)), np.nan)
    for column, history in enumerate(histories):
        abs_shocks[-len(history) :, column] = np.abs(history)
    limits = np.inf
    if shock_limit is not None:
        limits = (
            shock_limit
            * MAD_TO_STD
            * np.nanmedian(np.where(abs_shocks > 0, abs_shocks, np.nan), axis=0)
        )
    return np.minimum(abs_shocks, limits), (abs_shocks > limits).sum(axis=0)


def _run_fisher_scoring(squared_shocks: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Run damped Fisher scoring within the parameter bounds until every series converges."""
    damping = np.ones(params.shape[1])
    active = np.arange(params.shape[1])
    while len(active):
        active_shocks = squared_shocks.take(active, axis=1)
        current = params[:, active]
        loss, gradient, hessian = _compute_loss_derivatives(active_shocks, *current)
        is_free = np.where(gradient > 0, current > 0, current < _UPPER_BOUNDS)
        gradient *= is_free
        hessian *= is_free * is_free[:, None]
        damped_hessian = hessian.T + damping[active, None, None] * np.eye(2)
        step = np.linalg.solve(damped_hessian, gradient.T[..., None])[..., 0].T

        candidate = np.clip(current - step, 0, _UPPER_BOUNDS)
        improvement = loss - _run_garch_filter(active_shocks, *candidate)[0]
        params[:, active] = np.where(improvement > 0, candidate, current)
        damping[active] *= np.where(
            improvement > np.abs((gradient * (current - candidate)).sum(axis=0)) / 4,
            0.2,
            8,
        )
        active = active[(gradient * step).sum(axis=0) > _TOLERANCE]
    return params


def _run_garch_filter(
    squared_shocks: np.ndarray, persistence: np.ndarray, alpha_share: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the variance recursion and return twice the negative log-likelihood and the forecast.

    Squared shocks and variances are in units of the long-run variance.
    """
    alpha = persistence * alpha_share
    beta = persistence * (1 - alpha_share)
    omega = 1 - persistence
    variance, loss = np.ones_like(alpha), 0
    for squared_shock in squared_shocks:
        loss = loss + np.log(variance) + squared_shock / variance
        variance = omega + alpha * squared_shock + beta * variance
    return loss, variance


def _compute_loss_derivatives(
    squared_shocks: np.ndarray, persistence: np.ndarray, alpha_share: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the loss of :func:`_run_garch_filter`, its gradient and its expected Hessian."""
    beta = persistence * (1 - alpha_share)
    variance = np.ones_like(beta)
    variance_grad = np.zeros((2, len(beta)))
    loss = gradient = hessian = 0
    for squared_shock in squared_shocks:
        log_variance_grad = variance_grad / variance
        squared_residual = squared_shock / variance
        loss = loss + np.log(variance) + squared_residual
        gradient = gradient + (1 - squared_residual) * log_variance_grad
        hessian = hessian + log_variance_grad * log_variance_grad[:, None]

        excess_variance = variance - 1 + alpha_share * (squared_shock - variance)
        variance_grad = beta * variance_grad + [
            excess_variance,
            persistence * (squared_shock - variance),
        ]
        variance = 1 + persistence * excess_variance
    return loss, gradient, hessian
