"""Per-pair GARCH(1,1) model of volatility clustering.

The long-run variance s is fixed at the pair's mean squared return. After a return x with variance v, the next return
has variance s * (1 - alpha - beta) + alpha * x**2 + beta * v.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratemill.domain import PAIR_COLUMNS
from ratemill.learning.returns import (
    iter_chunks,
    get_trainable_histories,
    to_padded_matrix,
)
from ratemill.models.series import read_series

MAX_PERSISTENCE = 0.999

GARCH_FIT_SCHEMA = """
    base_currency string, target_currency string, return_count bigint,
    alpha double, beta double, log_likelihood double, next_volatility double
"""

_GRID_STEPS = 20
_REFINEMENTS = 6
_CHUNK_PAIRS = 128

# A variance in units of s lies between 0.001 and the number of returns, so a product of this many cannot overflow.
_STEPS_PER_LOG = 32


def fit_garch(histories_df: DataFrame) -> DataFrame:
    """Fit alpha and beta to each history by Gaussian maximum likelihood, and forecast the next day's volatility.

    The likelihood can have several local maxima, so the fit starts with a grid search over multiples of 0.05. The best
    candidate is then refined with decreasing step sizes, which never lowers the likelihood.
    """
    return histories_df.select(*PAIR_COLUMNS, "returns").mapInArrow(
        _fit_batches, GARCH_FIT_SCHEMA
    )


def _fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_PAIRS):
        longest_first = chunk.take(
            np.argsort(-chunk["returns"].value_lengths().to_numpy())
        )
        fit_results = _fit_chunk(*to_padded_matrix(longest_first["returns"]))
        yield pa.record_batch(
            {**{name: longest_first[name] for name in PAIR_COLUMNS}, **fit_results}
        )


def _fit_chunk(returns: np.ndarray, mask: np.ndarray) -> dict[str, np.ndarray]:
    counts = mask.sum(axis=1)
    pair_indices = np.arange(len(returns))
    mean_square = np.square(returns).sum(axis=1) / counts
    scaled_squares = np.square(returns) / mean_square[:, None]

    grid = np.array(
        [
            (alpha, beta)
            for alpha in range(_GRID_STEPS)
            for beta in range(_GRID_STEPS - alpha)
        ]
    )
    offsets = np.array([(alpha, beta) for alpha in (0, -1, 1) for beta in (0, -1, 1)])
    candidates = np.broadcast_to(grid / _GRID_STEPS, (len(returns), *grid.shape))
    for refinement in range(1, _REFINEMENTS + 2):
        costs, variances = _run_variance_recursion(
            scaled_squares, mask, candidates[..., 0].copy(), candidates[..., 1].copy()
        )
        best_indices = costs.argmin(axis=1)
        best_params = candidates[pair_indices, best_indices][:, None]
        proposals = best_params + offsets / (_GRID_STEPS * 2**refinement)
        is_feasible = (proposals >= 0).all(axis=2) & (
            proposals.sum(axis=2) <= MAX_PERSISTENCE
        )
        candidates = np.where(is_feasible[..., None], proposals, best_params)
    return {
        "return_count": counts,
        "alpha": best_params[:, 0, 0],
        "beta": best_params[:, 0, 1],
        "log_likelihood": -0.5
        * (
            counts * np.log(2 * np.pi * mean_square) + costs[pair_indices, best_indices]
        ),
        "next_volatility": np.sqrt(variances[pair_indices, best_indices] * mean_square),
    }


def _run_variance_recursion(
    scaled_squares: np.ndarray, mask: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of log v + x**2 / v and the final v for each pair and candidate, with v in units of s.

    Pairs must be sorted by history length, longest first.
    """
    omega = 1.0 - alpha - beta
    variance = np.ones_like(alpha)
    product = np.ones_like(alpha)
    cost = np.zeros_like(alpha)
    for step, num_active in enumerate(mask.sum(axis=0)):
        square = scaled_squares[:num_active, step, None]
        active_variance = variance[:num_active]
        cost[:num_active] += square / active_variance
        product[:num_active] *= active_variance
        active_variance *= beta[:num_active]
        active_variance += omega[:num_active]
        active_variance += alpha[:num_active] * square
        if step % _STEPS_PER_LOG == 0:
            cost += np.log(product)
            product[:] = 1.0
    return cost + np.log(product), variance


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH and forecast volatility for each pair in `data_dir` with at least 100 returns, not all zero."""
    return fit_garch(get_trainable_histories(read_series(spark, data_dir)))
