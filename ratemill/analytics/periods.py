"""Calendar-period aggregations per pair. They reuse the series' partitioning by pair and need no extra shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import PAIR_COLUMNS
from ratemill.functions.dates import explode_periods
from ratemill.functions.numeric import percent_change
from ratemill.models.series import read_series

BAR_GRAINS = ("week", "month", "quarter", "year")


def resample_ohlc(series: DataFrame, grains: Sequence[str] = BAR_GRAINS) -> DataFrame:
    """Compute the open, high, low, close and mean rate per pair, grain and period, including incomplete periods."""
    return (
        series.select("*", explode_periods("rate_date", grains))
        .groupBy(*PAIR_COLUMNS, "grain", "period_start")
        .agg(
            F.min_by("exchange_rate", "rate_date").alias("open_rate"),
            F.max("exchange_rate").alias("high_rate"),
            F.min("exchange_rate").alias("low_rate"),
            F.max_by("exchange_rate", "rate_date").alias("close_rate"),
            F.avg("exchange_rate").alias("avg_rate"),
            F.count("*").alias("observations"),
        )
    )


def compute_month_end_changes(series: DataFrame) -> DataFrame:
    """Compute the month-on-month, year-to-date and year-on-year percentage change of each monthly close.

    Year-to-date is measured from the previous December. A change is null if the pair has no rate in the reference month.
    """

    def pct_change_since(month: Column) -> Column:
        return percent_change(F.col("close_rate"), F.try_element_at("closes", month))

    closes = series.groupBy(
        *PAIR_COLUMNS, F.trunc("rate_date", "month").alias("rate_month")
    )
    closes = closes.agg(F.max_by("exchange_rate", "rate_date").alias("close_rate"))
    close_by_month = F.map_from_entries(
        F.collect_list(F.struct("rate_month", "close_rate"))
    )
    return (
        closes.groupBy(*PAIR_COLUMNS)
        .agg(close_by_month.alias("closes"))
        .select("*", F.explode("closes").alias("rate_month", "close_rate"))
        .withColumn("mom_pct", pct_change_since(F.add_months("rate_month", -1)))
        .withColumn(
            "ytd_pct", pct_change_since(F.add_months(F.trunc("rate_month", "year"), -1))
        )
        .withColumn("yoy_pct", pct_change_since(F.add_months("rate_month", -12)))
        .drop("closes")
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly, quarterly and yearly OHLC bars for every pair in `data_dir`."""
    # Weight by the number of grains: a task keeps all its bars in memory, and each rate of a sparse pair adds one per grain.
    return resample_ohlc(read_series(spark, data_dir, weight=len(BAR_GRAINS)))


def month_end_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month, year-to-date and year-on-year changes for every pair in `data_dir`."""
    return compute_month_end_changes(read_series(spark, data_dir))
