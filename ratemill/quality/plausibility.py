"""Plausibility checks for stored rates: gaps, spikes and cross-rate mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import PAIR_COLUMNS, RATE_KEY
from ratemill.models.series import (
    build_daily_series,
    pair_days,
    read_series,
    filter_valid_rates,
    with_previous_rate,
)
from ratemill.operators.skew import salted_join
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize


def find_gap_days(raw: DataFrame) -> DataFrame:
    """Return each missing weekday between two observations of a pair as `day`, with the next observation's `rate_date`."""
    gap_dates = F.sequence(F.date_add("previous_date", 1), F.date_sub("rate_date", 1))
    rates_after_gap = with_previous_rate(build_daily_series(raw)).filter(
        F.datediff("rate_date", "previous_date") > 1
    )
    return rates_after_gap.select(*RATE_KEY, F.explode(gap_dates).alias("day")).filter(
        F.weekday("day") < 5
    )


def find_gaps(raw: DataFrame) -> DataFrame:
    """Return the consecutive missing weekdays between two observations of a pair as date ranges to refetch.

    `trading_days` counts the days in the gap on which any pair has a rate. A value of 0 means the market was closed or
    the whole load was missed.
    """
    # At most one row per calendar day, so it is safe to broadcast.
    trading_days = (
        filter_valid_rates(raw)
        .select(F.col("rate_date").alias("day"), F.lit(True).alias("traded"))
        .distinct()
    )
    return (
        find_gap_days(raw)
        .join(F.broadcast(trading_days), "day", "left")
        .groupBy(*RATE_KEY)
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").cast("int").alias("weekdays"),
            F.count("traded").cast("int").alias("trading_days"),
        )
        .drop("rate_date")
    )


def find_spikes(
    series: DataFrame,
    half_window: int = 3,
    min_observations: int = 5,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return the rates that deviate from their centered rolling median by more than the relative `tolerance`.

    The window covers the current row and `half_window` observations on each side. For an even number of rates the lower
    median is used, so the median is always an actual quoted rate.
    """
    window_rates = F.collect_list("exchange_rate").over(
        pair_days().rowsBetween(-half_window, half_window)
    )
    return (
        series.withColumn("nearby", window_rates)
        .filter(F.size("nearby") >= min_observations)
        .select(
            *RATE_KEY,
            "exchange_rate",
            F.expr("sort_array(nearby)[(size(nearby) - 1) div 2] AS local_median"),
        )
        .withColumn("ratio", F.col("exchange_rate") / F.col("local_median"))
        .filter(~F.col("ratio").between(1 - tolerance, 1 + tolerance))
    )


def find_triangulation_mismatches(
    series: DataFrame, pivot_currency: str = "USD", tolerance: float = 0.001
) -> DataFrame:
    """Return the rates that deviate by more than `tolerance` from the same-day cross rate through `pivot_currency`."""
    series, (base, target) = materialize(series.drop("loaded_at")), map(
        F.col, PAIR_COLUMNS
    )
    first_legs = series.filter(target == pivot_currency).selectExpr(
        "rate_date", "base_currency", "exchange_rate AS first_leg"
    )
    second_legs = series.filter(base == pivot_currency).selectExpr(
        "rate_date", "target_currency", "exchange_rate AS second_leg"
    )
    # Salt the join to handle skew: a few base currencies account for most rows on each date.
    direct_rates = series.filter((base != pivot_currency) & (target != pivot_currency))
    return (
        salted_join(
            direct_rates,
            first_legs,
            ["rate_date", "base_currency"],
            ["target_currency"],
        )
        .join(second_legs, ["rate_date", "target_currency"])
        .select(
            *RATE_KEY,
            "exchange_rate",
            (F.col("first_leg") * F.col("second_leg")).alias("implied_rate"),
        )
        .withColumn(
            "ratio",
            F.coalesce(
                F.try_divide("exchange_rate", "implied_rate"), F.lit(float("inf"))
            ),
        )
        .filter(~F.col("ratio").between(1 - tolerance, 1 + tolerance))
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the rates in `data_dir`."""
    return find_gaps(read_source(spark, data_dir, "raw_fx_rates"))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates in `data_dir` that deviate by more than 5% from their rolling median."""
    return find_spikes(read_series(spark, data_dir))


def triangular_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates in `data_dir` that deviate by more than 0.1% from the cross rate implied through USD."""
    return find_triangulation_mismatches(read_series(spark, data_dir))
