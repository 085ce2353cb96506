"""Per-symbol GARCH(1,1) models of volatility clustering (Bollerslev, 1986).

The next variance is ``omega + alpha * return^2 + beta * variance``. Spark aggregates trades to
one return per symbol and minute, which bounds each series by the number of minutes in the period,
and fits the symbols in parallel.

Every symbol is fitted by maximum a posteriori estimation, with a prior centred on the pooled
market parameters. The likelihood dominates for long series, while short ones shrink toward the prior.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, timestamp_micros, unix_micros

from wickwork.session import materialize

# About 8 standard deviations.
CLIP_MEDIANS = 12.0

# Prior standard deviations of alpha and beta around the pooled estimates.
PRIOR_SPREAD = (0.08, 0.2)
# Weight of the pooled variance, as an equivalent number of returns.
PRIOR_RETURNS = 1.0

MIN_VARIANCE = 1e-18
MAX_PERSISTENCE = 0.999
GRID_POINTS = 9
REFINEMENTS = 6
POOLED_ALPHAS = (0.0, 0.02, 0.05, 0.08, 0.12, 0.16, 0.22, 0.3)
POOLED_BETAS = (0.0, 0.3, 0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.95)

FIT_SCHEMA = (
    "currency string, last_window bigint, returns bigint, clipped_returns bigint, omega double, alpha double, "
    "beta double, long_run_variance double, next_variance double, log_likelihood double, "
    "constant_log_likelihood double, pooled_alpha double, pooled_beta double"
)


class PooledPrior(NamedTuple):
    alpha: float
    beta: float
    variance: float


class GarchEstimate(NamedTuple):
    log_posterior: float
    log_likelihood: float
    alpha: float
    beta: float
    next_variance: float


def fit_garch(
    returns: DataFrame, clip_medians: float | None = CLIP_MEDIANS
) -> DataFrame:
    """Fit each symbol's GARCH parameters and forecast the variance of the return after ``last_window``.

    ``constant_log_likelihood`` comes from a constant-variance baseline; the model is worth using
    where its ``log_likelihood`` is well above that. To keep bad prints from being mistaken for
    volatility spikes, returns are clipped at ``clip_medians`` times the symbol's median non-zero
    absolute return. ``None`` disables clipping.
    """
    series = materialize(
        returns.select(
            "currency", unix_micros("window_start").alias("at"), "log_return"
        ),
        "returns",
    )
    prior = _fit_pooled_prior(series, clip_medians)

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        model = _fit_symbol(*_clipped_squared_returns(group, clip_medians), prior)
        return pd.DataFrame(
            [
                {
                    "currency": group["currency"].iloc[0],
                    "last_window": group["at"].max(),
                    **model,
                }
            ]
        )

    fits = series.groupBy("currency").applyInPandas(fit_group, FIT_SCHEMA)
    return fits.withColumn("last_window", timestamp_micros("last_window"))


def _fit_pooled_prior(series: DataFrame, clip_medians: float | None) -> PooledPrior:
    """Find the grid point that maximizes the joint likelihood of all symbols with non-zero returns.

    The pooled variance is the geometric mean of their variances, weighted by return count.
    """

    def evaluate_grid(group: pd.DataFrame) -> pd.DataFrame:
        squared_returns, _ = _clipped_squared_returns(group, clip_medians)
        variance, rows = squared_returns.mean(), []
        for beta in POOLED_BETAS if variance > 0 else ():
            alphas = np.array(
                [alpha for alpha in POOLED_ALPHAS if alpha + beta <= MAX_PERSISTENCE]
            )
            log_likelihoods = _log_likelihood(
                squared_returns,
                _conditional_variances(squared_returns, variance, alphas, beta)[:, :-1],
            )
            rows += [
                (alpha, beta, loglik, np.log(variance), len(squared_returns))
                for alpha, loglik in zip(alphas, log_likelihoods)
            ]
        return pd.DataFrame(
            rows, columns=["alpha", "beta", "fit", "log_level", "returns"]
        )

    schema = "alpha double, beta double, fit double, log_level double, returns bigint"
    pooled_variance = exp(F.sum(col("log_level") * col("returns")) / F.sum("returns"))
    grid = (
        series.groupBy("currency")
        .applyInPandas(evaluate_grid, schema)
        .groupBy("alpha", "beta")
    )
    best = (
        grid.agg(pooled_variance, F.round(F.sum("fit"), 6).alias("fit"))
        .orderBy(desc("fit"), "alpha", "beta")
        .first()
    )
    return PooledPrior(*best[:3]) if best else PooledPrior(0.0, 0.0, 0.0)


def _clipped_squared_returns(
    series: pd.DataFrame, clip_medians: float | None
) -> tuple[np.ndarray, int]:
    """Return the clipped, squared returns in time order, and the number that were clipped."""
    abs_returns = np.abs(series.sort_values("at")["log_return"].to_numpy())
    limit = (
        clip_medians * np.median(abs_returns[abs_returns > 0])
        if clip_medians and abs_returns.any()
        else np.inf
    )
    return np.minimum(abs_returns, limit) ** 2, int((abs_returns > limit).sum())


def _fit_symbol(
    squared_returns: np.ndarray, num_clipped: int, prior: PooledPrior
) -> dict:
    long_run_variance = max(
        (squared_returns.sum() + PRIOR_RETURNS * prior.variance)
        / (len(squared_returns) + PRIOR_RETURNS),
        MIN_VARIANCE,
    )
    estimate = _maximize_posterior(squared_returns, long_run_variance, prior)
    return {
        "returns": len(squared_returns),
        "clipped_returns": num_clipped,
        "omega": long_run_variance * (1 - estimate.alpha - estimate.beta),
        "alpha": estimate.alpha,
        "beta": estimate.beta,
        "long_run_variance": long_run_variance,
        "next_variance": estimate.next_variance,
        "log_likelihood": estimate.log_likelihood,
        "constant_log_likelihood": _log_likelihood(squared_returns, long_run_variance),
        "pooled_alpha": prior.alpha,
        "pooled_beta": prior.beta,
    }


def _maximize_posterior(
    squared_returns: np.ndarray, long_run_variance: float, prior: PooledPrior
) -> GarchEstimate:
    """Maximize the Gaussian likelihood times the prior by coarse-to-fine grid search, with fixed long-run variance."""
    centre = np.array(prior[:2])
    radius = np.array([0.4, 0.8])
    best = None
    for _ in range(REFINEMENTS):
        alphas, betas = (
            np.linspace(centre - radius, centre + radius, GRID_POINTS)
            .clip(0, MAX_PERSISTENCE)
            .T
        )
        for beta in np.unique(betas):
            valid_alphas = np.unique(np.minimum(alphas, MAX_PERSISTENCE - beta))
            variances = _conditional_variances(
                squared_returns, long_run_variance, valid_alphas, beta
            )
            log_likelihoods = _log_likelihood(squared_returns, variances[:, :-1])
            penalties = ((valid_alphas - prior.alpha) / PRIOR_SPREAD[0]) ** 2 + (
                (beta - prior.beta) / PRIOR_SPREAD[1]
            ) ** 2
            log_posteriors = log_likelihoods - penalties / 2
            index = log_posteriors.argmax()
            if best is None or log_posteriors[index] > best.log_posterior + 1e-9:
                best = GarchEstimate(
                    log_posteriors[index],
                    log_likelihoods[index],
                    valid_alphas[index],
                    beta,
                    variances[index, -1],
                )
        centre = np.array([best.alpha, best.beta])
        radius = radius / 2
    return best


def _conditional_variances(
    squared_returns: np.ndarray,
    long_run_variance: float,
    alphas: np.ndarray,
    beta: float,
) -> np.ndarray:
    """For each alpha, compute the conditional variance of every return, followed by a one-step-ahead forecast.

    The excess over the long-run variance is alpha times a beta-discounted sum of past excess
    squared returns, so one exponentially weighted average can be reused for all alphas.
    """
    excess = pd.Series(np.concatenate([[0.0], squared_returns - long_run_variance]))
    discounted = excess.ewm(alpha=1 - beta, adjust=False).mean().to_numpy() / (1 - beta)
    return long_run_variance + np.outer(alphas, discounted)


def _log_likelihood(
    squared_returns: np.ndarray, variances: np.ndarray | float
) -> np.ndarray:
    return -0.5 * (np.log(2 * np.pi * variances) + squared_returns / variances).sum(
        axis=-1
    )
