"""Fact table: one row per staged rate, with daily changes, volatility range and trend labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.domain import PAIR_SHUFFLE_KEY
from ratemill.functions.caching import built_once
from ratemill.functions.numeric import nearly_equal, percent_change, round_half_away
from ratemill.functions.rates import pair_label, trend_label
from ratemill.models.enriched import enrich_rates
from ratemill.models.staging import read_staged
from ratemill.operators.spread import spread
from ratemill.sources import schemas
from ratemill.sources.warehouse import create_scratch_warehouse


def build_facts(staged_df: DataFrame) -> DataFrame:
    """Build fact rows from staged rates with one shuffle by pair. Counts the input first to size the partitions."""
    partitioned_df = spread(staged_df, PAIR_SHUFFLE_KEY, staged_df.count())
    return with_fact_columns(partitioned_df).selectExpr(
        *StructType.fromDDL(schemas.FACTS_SCHEMA).names
    )


def with_fact_columns(staged_df: DataFrame) -> DataFrame:
    """Add the fact table columns to staged rates, preserving any extra columns."""
    return enrich_rates(staged_df).withColumns(_derived_columns())


@built_once
def _derived_columns() -> dict[str, Column]:
    rate = F.col("exchange_rate")
    previous_rate = F.col("prev_day_rate")
    return {
        "currency_pair": pair_label(),
        "daily_change": round_half_away(rate - previous_rate, 6),
        "daily_change_pct": round_half_away(percent_change(rate, previous_rate), 4),
        "volatility_30d_range": round_half_away(
            F.col("rolling_30d_max") - F.col("rolling_30d_min"), 6
        ),
        "vs_30d_avg_label": _label_vs_average(rate, F.col("rolling_30d_avg")),
        "daily_trend": trend_label(rate, previous_rate),
    }


def _label_vs_average(rate: Column, average: Column) -> Column:
    """Label a rate against its average, tolerating the floating-point error in the mean of a constant rate."""
    return (
        F.when(nearly_equal(rate, average), "at_average")
        .when(rate > average, "above_average")
        .otherwise("below_average")
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for `data_dir` without materializing them, so Spark can prune unused columns."""
    return build_facts(read_staged(spark, data_dir))


def fct_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table for `data_dir`, and return the written table."""
    table = create_scratch_warehouse(spark).mart("dev_marts", "fct_exchange_rates")
    return table.replace(read_facts(spark, data_dir))
