"""Daily time series used by the analyses: at most one valid rate per currency pair and date.

A pair's row count is bounded by the number of calendar days, so it is safe to hold a whole pair in one window partition
or array regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY
from ratemill.functions.caching import built_once
from ratemill.functions.numeric import is_valid_rate, log_ratio
from ratemill.functions.rates import clean_pair_columns
from ratemill.models.enriched import pair_rows
from ratemill.operators.spread import spread
from ratemill.sources.inputs import read_source


@built_once
def pair_days() -> WindowSpec:
    """Return a window partitioned by currency pair and ordered by date."""
    return Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy("rate_date")


def filter_valid_rates(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive rate and normalise currency codes. Duplicates per pair and date may remain."""
    return raw_df.filter(is_valid_rate(F.col("exchange_rate"))).withColumns(
        clean_pair_columns()
    )


def deduplicate_daily_rates(rates: DataFrame) -> DataFrame:
    """Keep the most recently loaded rate for each pair and date, breaking ties by the highest rate.

    The result is partitioned by pair and sorted by date, so `pair_days` windows need no further shuffle or sort.
    """
    is_last = ~F.lead("rate_date").over(pair_rows()).eqNullSafe(F.col("rate_date"))
    return rates.withColumn("is_last", is_last).filter("is_last").drop("is_last")


def build_daily_series(raw_df: DataFrame, weight: int = 1) -> DataFrame:
    """Return one valid rate per pair and date. Counts the raw table first to size the partitions.

    `weight` is the maximum number of rows an analysis holds in memory per rate. Partitions shrink by that factor.
    """
    return deduplicate_daily_rates(
        spread(filter_valid_rates(raw_df), PAIR_SHUFFLE_KEY, raw_df.count(), weight)
    )


def with_previous_rate(series: DataFrame) -> DataFrame:
    """Add `previous_date`, `previous_rate` and `log_return`, ignoring date gaps. All are null on a pair's first day."""
    lag_cols = {
        "previous_date": F.lag("rate_date").over(pair_days()),
        "previous_rate": F.lag("exchange_rate").over(pair_days()),
    }
    log_return = log_ratio(F.col("exchange_rate"), F.col("previous_rate"))
    return series.withColumns(lag_cols).withColumn("log_return", log_return)


def read_series(spark: SparkSession, data_dir: str, weight: int = 1) -> DataFrame:
    """Build the daily series from the raw rates in `data_dir`."""
    return build_daily_series(read_source(spark, data_dir, "raw_fx_rates"), weight)
