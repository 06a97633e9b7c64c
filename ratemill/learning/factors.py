"""Principal component factor model of all currencies' returns against one base currency."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratemill.learning.returns import (
    to_date_matrix,
    collect_calendar,
    get_histories_for_base,
    iter_chunks,
)
from ratemill.models.series import read_series
from ratemill.sources.scratch import materialize
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse

# Number of trial vectors per iteration, and the maximum number of basis vectors retained between iterations.
KRYLOV_BLOCK_SIZE = 32
MAX_BASIS_SIZE = 8 * KRYLOV_BLOCK_SIZE

# Convergence threshold for an eigenvector's residual norm, relative to the largest eigenvalue.
TOLERANCE = 1e-13

_CHUNK_ROWS = 500


@dataclass(frozen=True)
class FactorModel:
    """Factor time series and the fraction of each currency's squared returns that they explain."""

    factors: DataFrame
    explained: DataFrame


def fit_factor_model(histories_df: DataFrame, num_factors: int = 3) -> FactorModel:
    """Compute the top principal components of the return histories, without centring or scaling them.

    Neither the histories nor their Gram matrix is collected to the driver. Each iteration multiplies a block of trial
    vectors by all histories until the top components converge, so memory grows only with the number of dates.
    """
    histories_df = materialize(histories_df)
    calendar = collect_calendar(histories_df)
    components = _compute_top_eigenvectors(
        partial(_gram_product, histories_df, calendar), len(calendar), num_factors
    )
    components = components * np.where(components.sum(axis=0) < 0, -1.0, 1.0)

    def compute_explained_shares(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_ROWS):
            vectors = to_date_matrix(chunk, calendar)
            share = np.minimum(
                np.square(vectors @ components).sum(axis=1)
                / np.square(vectors).sum(axis=1),
                1.0,
            )
            return_counts = chunk["returns"].value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "currency_code": chunk["target_currency"],
                    "return_count": return_counts,
                    "explained_share": share,
                }
            )

    factor_columns = {
        f"factor_{index + 1}": component for index, component in enumerate(components.T)
    }
    return FactorModel(
        histories_df.sparkSession.createDataFrame(
            pa.table({"rate_date": calendar, **factor_columns})
        ),
        histories_df.mapInArrow(
            compute_explained_shares,
            "currency_code string, return_count bigint, explained_share double",
        ),
    )


def store_factors(warehouse: Warehouse, histories_df: DataFrame) -> DataFrame:
    """Fit and store the three factor series, and return the explained share for each currency."""
    model = fit_factor_model(histories_df)
    warehouse.store("learned", "return_factors", model.factors)
    return model.explained


def _compute_top_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], dim: int, num_vectors: int
) -> np.ndarray:
    """Compute the top eigenvectors by block Krylov iteration, extending the basis with the Ritz vectors' residuals."""
    basis = products = np.zeros((dim, 0))
    trial_vectors = np.random.default_rng(0).normal(size=(dim, KRYLOV_BLOCK_SIZE))
    while basis.shape[1] < dim:
        new_vectors = np.linalg.qr(np.hstack([basis, trial_vectors])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        products = np.hstack([products, matmul(new_vectors)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        top_indices = np.argsort(-eigenvalues)[:MAX_BASIS_SIZE]
        basis = basis @ rotation[:, top_indices]
        products = products @ rotation[:, top_indices]
        trial_vectors = (products - basis * eigenvalues[top_indices])[
            :, :KRYLOV_BLOCK_SIZE
        ]
        if (
            np.linalg.norm(trial_vectors[:, :num_vectors], axis=0).max()
            <= TOLERANCE * eigenvalues.max()
        ):
            break
    return basis[:, :num_vectors]


def _gram_product(
    histories_df: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute `X.T @ (X @ block)` as a sum over partitions, where each row of X is a return history."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for chunk in iter_chunks(batches, _CHUNK_ROWS):
            vectors = to_date_matrix(chunk, calendar)
            total += vectors.T @ (vectors @ block)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums_df = histories_df.select("dates", "returns").mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    return (
        partial_sums_df.groupBy("cell")
        .sum("value")
        .toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
        .reshape(block.shape)
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top three factors of the EUR-based returns in `data_dir` and return each currency's explained share."""
    return store_factors(
        create_scratch_warehouse(spark),
        get_histories_for_base(read_series(spark, data_dir)),
    )
