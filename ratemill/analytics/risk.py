"""Risk metrics per currency pair. Outliers are treated as part of the history and are not filtered out."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import LONG_WINDOW_ROWS, PAIR_COLUMNS
from ratemill.functions.dates import year_number
from ratemill.functions.rates import is_pair
from ratemill.models.series import pair_days, read_series, with_previous_rate
from ratemill.operators.smoothing import decayed_sums

TRADING_DAYS_PER_YEAR = 252


def compute_annualised_volatility(
    series: DataFrame, window_size: int = LONG_WINDOW_ROWS
) -> DataFrame:
    """Compute each observation's log return and the annualised standard deviation of the last `window_size` returns.

    Volatility is null until the window is full.
    """
    window = pair_days()
    rolling_stddev = F.stddev_samp("log_return").over(
        window.rowsBetween(1 - window_size, Window.currentRow)
    )
    volatility = F.when(
        F.row_number().over(window) > window_size,
        rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
    )
    return with_previous_rate(series).select(
        *PAIR_COLUMNS, "rate_date", "log_return", volatility.alias("annual_volatility")
    )


def compute_ewma(
    series: DataFrame, rate_decay: float = 29 / 31, variance_decay: float = 0.94
) -> DataFrame:
    """Compute the EWMA rate and daily volatility over each pair's full history, seeded with the first values."""
    observation_no = F.col("observation_no")
    weighted_inputs = {
        "smoothed_rate": F.col("exchange_rate")
        * F.when(observation_no == 1, 1.0).otherwise(1 - rate_decay),
        "variance": F.col("log_return")
        * F.col("log_return")
        * F.when(observation_no == 2, 1.0).otherwise(1 - variance_decay),
    }
    numbered = with_previous_rate(series).withColumn(
        "observation_no", F.row_number().over(pair_days())
    )
    decay_factors = {"smoothed_rate": rate_decay, "variance": variance_decay}
    smoothed = decayed_sums(
        numbered.withColumns(weighted_inputs),
        PAIR_COLUMNS,
        "observation_no",
        decay_factors,
    )
    return smoothed.select(
        *PAIR_COLUMNS,
        "rate_date",
        "smoothed_rate",
        F.sqrt("variance").alias("daily_volatility"),
    )


def compute_max_drawdown(series: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown as a fraction of the prior peak, with its peak, trough and recovery dates."""
    rate_date = F.col("rate_date")
    rate = F.col("exchange_rate")
    peak = F.col("peak")
    trough = F.col("worst")
    drawdown = F.struct(((rate - peak) / peak).alias("change"), rate_date, peak)

    def first_date_where(condition: Column) -> Column:
        return F.min(F.when((trough.change < 0.0) & condition, rate_date))

    full_window = pair_days().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        series.withColumn(
            "peak",
            F.max(rate).over(pair_days().rowsBetween(Window.unboundedPreceding, 0)),
        )
        .withColumn("worst", F.min(drawdown).over(full_window))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.abs(F.min(trough.change)).alias("max_drawdown"),
            first_date_where(rate == trough.peak).alias("peak_date"),
            first_date_where(rate_date == trough.rate_date).alias("trough_date"),
            first_date_where(
                (rate_date > trough.rate_date) & (rate >= trough.peak)
            ).alias("recovery_date"),
        )
    )


def compute_month_end_risk(
    series: DataFrame, window_size: int = 250, min_periods: int = 100
) -> DataFrame:
    """Compute historical one-day 95% value at risk and expected shortfall at each pair's last observation per month.

    Each pair's returns are collected into one array, so the trailing window is sorted only at month ends instead of in
    a sliding frame on every row.
    """
    window = pair_days()
    is_month_end = ~F.trunc(F.lead("rate_date").over(window), "month").eqNullSafe(
        F.trunc("rate_date", "month")
    )
    returns = (
        with_previous_rate(series)
        .filter(F.col("log_return").isNotNull())
        .withColumns(
            {"return_no": F.row_number().over(window), "ends_month": is_month_end}
        )
    )
    month_end = F.when(
        F.col("ends_month") & (F.col("return_no") >= min_periods),
        F.struct("rate_date", "return_no"),
    )
    returns_by_pair = returns.groupBy(*PAIR_COLUMNS).agg(
        F.sort_array(
            F.collect_list(F.struct("return_no", "log_return"))
        ).log_return.alias("returns"),
        F.collect_list(month_end).alias("month_ends"),
    )
    trailing_returns = F.slice(
        "returns", F.col("return_no") - F.col("return_count") + 1, "return_count"
    )
    threshold = F.array_max("worst")
    total_excess_loss = F.aggregate(
        "worst", F.lit(0.0), lambda acc, x: acc + (F.col("threshold") - x)
    )
    return (
        returns_by_pair.select(*PAIR_COLUMNS, "returns", F.inline("month_ends"))
        .withColumn("return_count", F.least("return_no", F.lit(window_size)))
        .withColumn(
            "worst",
            F.slice(
                F.sort_array(trailing_returns),
                1,
                F.ceil(F.col("return_count") / 20).cast("int"),
            ),
        )
        .withColumn("threshold", threshold)
        .select(
            *PAIR_COLUMNS,
            "rate_date",
            "return_count",
            (0.0 - F.col("threshold")).alias("var_95"),
            # Average the excess loss over the threshold so that rounding errors cannot push the shortfall below VaR.
            (total_excess_loss / F.size("worst") - F.col("threshold")).alias(
                "shortfall_95"
            ),
        )
    )


def compute_yearly_beta(
    series: DataFrame,
    benchmark: tuple[str, str] = ("EUR", "USD"),
    min_matches: int = 20,
) -> DataFrame:
    """Compute each pair's yearly beta and correlation to a benchmark pair, joining returns on start and end date."""
    returns = with_previous_rate(series).filter(F.col("log_return").isNotNull())
    # The benchmark has at most one return per calendar day, so it is small enough to broadcast.
    market_returns = returns.filter(is_pair(*benchmark)).selectExpr(
        "previous_date", "rate_date", "log_return AS market_return"
    )

    def variance_or_null(col_name: str) -> Column:
        return F.when(F.min(col_name) < F.max(col_name), F.var_pop(col_name))

    covariance = F.covar_pop("log_return", "market_return")
    return (
        returns.join(F.broadcast(market_returns), ["previous_date", "rate_date"])
        .groupBy(*PAIR_COLUMNS, year_number("rate_date").alias("year_num"))
        .agg(
            F.count("*").alias("matches"),
            F.try_divide(covariance, variance_or_null("market_return")).alias("beta"),
            F.try_divide(
                covariance,
                F.sqrt(
                    variance_or_null("log_return") * variance_or_null("market_return")
                ),
            ).alias("correlation"),
        )
        .filter(F.col("matches") >= min_matches)
    )


def rolling_return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over a rolling window of 30 returns for every pair in `data_dir`."""
    return compute_annualised_volatility(read_series(spark, data_dir))


def ewma_rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EWMA rate and daily volatility for every pair in `data_dir`."""
    return compute_ewma(read_series(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown for every pair in `data_dir`."""
    return compute_max_drawdown(read_series(spark, data_dir))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end value at risk for every pair in `data_dir`."""
    return compute_month_end_risk(read_series(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly beta and correlation to EUR/USD for every pair in `data_dir`."""
    return compute_yearly_beta(read_series(spark, data_dir))
