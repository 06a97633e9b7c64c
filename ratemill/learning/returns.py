"""Model inputs: log returns grouped per pair and clipped so that a single outlier cannot dominate a fit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY, HOME_BASE, PAIR_COLUMNS
from ratemill.functions.numeric import clip
from ratemill.models.series import with_previous_rate

RETURN_LIMIT = 0.03
MIN_RETURNS = 100


def compute_clipped_returns(series_df: DataFrame) -> DataFrame:
    """Compute each pair's log returns, dated by the later observation and clipped to +/-3%."""
    returns_df = with_previous_rate(series_df).filter(
        F.col("previous_rate").isNotNull()
    )
    return returns_df.select(
        *PAIR_COLUMNS,
        "rate_date",
        clip(F.col("log_return"), RETURN_LIMIT).alias("log_return"),
    )


def collect_return_histories(series_df: DataFrame) -> DataFrame:
    """Return one row per pair with date-ordered `dates` and `returns` arrays, bounded in size by the date range."""
    sorted_history = F.sort_array(F.collect_list(F.struct("rate_date", "log_return")))
    histories_df = (
        compute_clipped_returns(series_df)
        .groupBy(*PAIR_SHUFFLE_KEY)
        .agg(sorted_history.alias("history"))
    )
    return histories_df.selectExpr(
        *PAIR_COLUMNS, "history.rate_date AS dates", "history.log_return AS returns"
    )


def get_trainable_histories(
    series_df: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Return the histories that have at least `min_returns` returns, not all of them zero."""
    has_nonzero_return = (F.array_min("returns") < 0.0) | (F.array_max("returns") > 0.0)
    return collect_return_histories(series_df).filter(
        (F.size("returns") >= min_returns) & has_nonzero_return
    )


def get_histories_for_base(series_df: DataFrame, base: str = HOME_BASE) -> DataFrame:
    """Return the trainable histories for a base currency, one per target currency."""
    return get_trainable_histories(series_df.filter(F.col("base_currency") == base))


def collect_calendar(histories_df: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct dates on which any history has a return."""
    date_rows = histories_df.select(F.explode("dates")).distinct().collect()
    return np.array(sorted(day for (day,) in date_rows), dtype="datetime64[D]")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of at most `chunk_size` rows to keep intermediate arrays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)


def to_padded_matrix(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a list array to a zero-padded matrix with one row per list, and a mask of the non-padding cells."""
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    mask = np.arange(lengths.max()) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix, mask


def from_padded_matrix(
    matrix: np.ndarray, mask: np.ndarray | None = None
) -> pa.ListArray:
    """Convert the rows of a matrix to a list array; the inverse of `to_padded_matrix`."""
    mask = np.ones(matrix.shape, bool) if mask is None else mask
    return pa.ListArray.from_arrays(
        np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32), matrix[mask]
    )


def to_date_matrix(histories: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per history and one column per calendar date, filling missing returns with 0."""
    dates = histories["dates"]
    rows = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy())
    columns = np.searchsorted(calendar, dates.flatten().to_numpy(zero_copy_only=False))
    matrix = np.zeros((len(dates), len(calendar)))
    matrix[rows, columns] = histories["returns"].flatten().to_numpy()
    return matrix
