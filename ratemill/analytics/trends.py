"""Trend analytics: streaks and moving-average crossovers per pair, and a strength index per base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import LONG_WINDOW_ROWS, PAIR_COLUMNS
from ratemill.functions.numeric import nearly_equal
from ratemill.functions.rates import trend_label
from ratemill.models.enriched import with_rolling_measures
from ratemill.models.series import pair_days, read_series, with_previous_rate


def find_streaks(series: DataFrame, min_moves: int = 5) -> DataFrame:
    """Find streaks of at least `min_moves` consecutive moves with the same trend. Missing dates do not break a streak."""
    window, trend = pair_days(), F.col("daily_trend")
    moves = (
        with_previous_rate(series)
        .filter(F.col("previous_rate").isNotNull())
        .withColumn(
            "daily_trend", trend_label(F.col("exchange_rate"), F.col("previous_rate"))
        )
        .withColumns(
            {
                "turns": trend != F.lag(trend).over(window),
                "is_last": F.lead(trend).over(window).isNull(),
            }
        )
        .withColumn(
            "streak_no",
            F.count_if("turns").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    streaks = moves.groupBy(*PAIR_COLUMNS, "streak_no", "daily_trend").agg(
        F.min("rate_date").alias("start_date"),
        F.max("rate_date").alias("end_date"),
        F.count("*").alias("moves"),
        F.min_by("previous_rate", "rate_date").alias("from_rate"),
        F.max_by("exchange_rate", "rate_date").alias("to_rate"),
        F.max("is_last").alias("is_open"),
    )
    output_cols = (
        "start_date",
        "end_date",
        "daily_trend",
        "moves",
        "from_rate",
        "to_rate",
        "is_open",
    )
    return streaks.filter(F.col("moves") >= min_moves).select(
        *PAIR_COLUMNS, *output_cols
    )


def find_crossovers(series: DataFrame) -> DataFrame:
    """Find the dates on which the 7-row moving average crosses the 30-row moving average.

    Rows are ignored until the 30-row window is full, and wherever the two averages are equal within tolerance.
    """
    window = pair_days()
    short_avg = F.col("rolling_7d_avg")
    long_avg = F.col("rolling_30d_avg")
    return (
        with_rolling_measures(
            series.withColumn("observation_no", F.row_number().over(window)), window
        )
        .filter(
            (F.col("observation_no") >= LONG_WINDOW_ROWS)
            & ~nearly_equal(short_avg, long_avg)
        )
        .withColumn("side", F.when(short_avg > long_avg, "above").otherwise("below"))
        .withColumn("previous_side", F.lag("side").over(window))
        .filter(F.col("side") != F.col("previous_side"))
        .select(*PAIR_COLUMNS, "rate_date", "side", short_avg, long_avg)
    )


def compute_strength_index(series: DataFrame) -> DataFrame:
    """Compound each base currency's mean daily log return into an index starting from 100.

    Pairs may enter or leave the index at any time. Returns are aggregated to one row per base currency and date before
    the window is applied.
    """
    log_return = F.col("log_return")
    daily_stats = (
        with_previous_rate(series)
        .filter(log_return.isNotNull())
        .groupBy("base_currency", "rate_date")
    )
    daily_stats = daily_stats.agg(
        F.count("*").alias("pairs"),
        F.count_if(log_return > 0.0).alias("rising"),
        F.count_if(log_return < 0.0).alias("falling"),
        F.avg(log_return).alias("mean_return"),
    )
    cumulative_return = F.sum("mean_return").over(
        Window.partitionBy("base_currency").orderBy("rate_date")
    )
    return daily_stats.withColumn("index_value", F.exp(cumulative_return) * 100.0).drop(
        "mean_return"
    )


def trend_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more moves for every pair in `data_dir`."""
    return find_streaks(read_series(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find moving-average crossovers for every pair in `data_dir`."""
    return find_crossovers(read_series(spark, data_dir))


def currency_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strength index for every base currency in `data_dir`."""
    return compute_strength_index(read_series(spark, data_dir))
