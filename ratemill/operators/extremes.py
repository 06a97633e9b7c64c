"""Select one row per key with an aggregate, so that partial aggregation shrinks hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols`. Nulls sort first."""
    return _select_row_per_key(df, key_cols, order_cols, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_cols`. Nulls sort first."""
    return _select_row_per_key(df, key_cols, order_cols, F.max)


def _select_row_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    payload_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    aggregated_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*order_cols, *payload_cols)).alias("chosen")
    )
    return aggregated_df.selectExpr(
        *[name if name in key_cols else f"chosen.{name}" for name in df.columns]
    )
