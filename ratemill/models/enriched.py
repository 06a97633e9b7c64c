"""Intermediate model: staged rates enriched with the previous rate, rolling measures and calendar columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY, LONG_WINDOW_ROWS, SHORT_WINDOW_ROWS
from ratemill.functions.caching import built_once
from ratemill.functions.dates import month_number, year_number
from ratemill.functions.rates import rate_key
from ratemill.models.staging import read_staged

ROW_ORDER = ("rate_date", "loaded_at", "exchange_rate")
ROLLING_MEASURES = (
    "prev_day_rate",
    "rolling_7d_avg",
    "rolling_30d_avg",
    "rolling_30d_max",
    "rolling_30d_min",
)

# Must divide LONG_WINDOW_ROWS evenly and not exceed SHORT_WINDOW_ROWS.
_CHUNK_ROWS = 6


@built_once
def pair_rows() -> WindowSpec:
    """Return the ordered window over a currency pair's staged rows. Ties are identical, so results are deterministic.

    The raw table's key allows one row per pair, date and code spelling, so partition size is bounded by the date range.
    A skewed base currency with a third of all rows is spread over one partition per target currency.
    """
    return Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy(*ROW_ORDER)


def with_rolling_measures(rates: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the previous rate and the 7-row and 30-row rolling measures of `exchange_rate`, which must not be null.

    A sliding frame would re-aggregate all 30 rates for every row. Instead, each row pre-aggregates its trailing chunk
    of six rates, and the full frame combines five such chunks. Both passes share one shuffle and one sort.
    """
    lag_cols, chunk_cols, measure_cols = _build_rolling_stages(window)
    return (
        rates.withColumns(lag_cols)
        .withColumns(chunk_cols)
        .withColumns(measure_cols)
        .drop(*lag_cols, *chunk_cols)
    )


@built_once
def _build_rolling_stages(window: WindowSpec) -> tuple[dict[str, Column], ...]:
    lag_cols = {
        f"rate_{offset}": F.lag("exchange_rate", offset).over(window)
        for offset in range(1, SHORT_WINDOW_ROWS)
    }
    recent_rates = [F.col(name) for name in ("exchange_rate", *lag_cols)]
    agg_funcs = {
        "piece_sum": _sum_ignoring_nulls,
        "piece_max": F.greatest,
        "piece_min": F.least,
    }

    def combine_chunks(chunk_col: str) -> Column:
        previous_chunks = [
            F.lag(chunk_col, offset).over(window)
            for offset in range(_CHUNK_ROWS, LONG_WINDOW_ROWS, _CHUNK_ROWS)
        ]
        return agg_funcs[chunk_col](F.col(chunk_col), *previous_chunks)

    measures = (
        recent_rates[1],
        _sum_ignoring_nulls(*recent_rates)
        / F.least("rows_so_far", F.lit(SHORT_WINDOW_ROWS)),
        combine_chunks("piece_sum") / F.least("rows_so_far", F.lit(LONG_WINDOW_ROWS)),
        combine_chunks("piece_max"),
        combine_chunks("piece_min"),
    )
    return (
        {**lag_cols, "rows_so_far": F.row_number().over(window)},
        {
            chunk_col: agg_func(*recent_rates[:_CHUNK_ROWS])
            for chunk_col, agg_func in agg_funcs.items()
        },
        dict(zip(ROLLING_MEASURES, measures, strict=True)),
    )


def _sum_ignoring_nulls(*values: Column) -> Column:
    """Sum the columns. Like `greatest` and `least`, ignore the nulls that `lag` returns at the start of a series."""
    return reduce(operator.add, map(F.zeroifnull, values))


def enrich_rates(staged_df: DataFrame) -> DataFrame:
    """Add rolling measures and calendar columns to staged rates. Frames are row-based and ignore date gaps."""
    # Drop the string key and rebuild it after the window to keep it out of the shuffle.
    return with_rolling_measures(staged_df.drop("rate_key"), pair_rows()).select(
        rate_key().alias("rate_key"),
        "*",
        F.trunc("rate_date", "month").alias("rate_month"),
        F.trunc("rate_date", "year").alias("rate_year"),
        year_number("rate_date").alias("year_num"),
        month_number("rate_date").alias("month_num"),
    )


def int_fx_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the intermediate model from the raw rates in `data_dir`. It is never materialized."""
    return enrich_rates(read_staged(spark, data_dir))
