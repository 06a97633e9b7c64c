"""Validation of the feed of fetched rates. The feed has no unique key and may be heavily skewed toward one pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RATE_SHUFFLE_KEY, PAIR_COLUMNS
from ratemill.functions.caching import built_once
from ratemill.functions.numeric import is_finite, is_valid_rate
from ratemill.functions.rates import clean_code, clean_pair_columns
from ratemill.operators.extremes import last_per_key
from ratemill.sources.inputs import read_source

FETCH_ORDER = ("loaded_at", "exchange_rate")
FETCH_KEY = (*FETCH_ORDER, *RATE_SHUFFLE_KEY)


@built_once
def rejection_reason() -> Column:
    """Return the first validation rule that a fetched row fails, or null if the row is valid."""
    base, target = (
        F.coalesce(clean_code(col_name), F.lit("")) for col_name in PAIR_COLUMNS
    )
    rate = F.col("exchange_rate")
    return (
        F.when(F.col("rate_date").isNull(), "null_date")
        .when((base == "") | (target == ""), "missing_code")
        .when(base == target, "self_pair")
        .when(rate.isNull(), "null_rate")
        .when(~is_finite(rate), "not_finite")
        .when(rate <= 0.0, "not_positive")
    )


def get_rejected_fetches(incoming_df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their original values and a `reason` column."""
    return incoming_df.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def get_accepted_fetches(incoming_df: DataFrame) -> DataFrame:
    """Return the rows not rejected by `get_rejected_fetches`, with normalized codes. Supports streaming DataFrames.

    The rules are written as plain comparisons here to allow predicate pushdown. Duplicates are kept: most downstream
    jobs take a minimum or maximum, so deduplicating first would add an unnecessary shuffle.
    """
    base, target = (F.col(col_name) for col_name in PAIR_COLUMNS)
    return (
        incoming_df.filter(
            F.col("rate_date").isNotNull() & is_valid_rate(F.col("exchange_rate"))
        )
        .filter((F.trim(base) != "") & (F.trim(target) != ""))
        .withColumns(clean_pair_columns())
        .filter(base != target)
    )


def get_daily_closes(fetches_df: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each pair and date, breaking ties by the highest rate."""
    return last_per_key(fetches_df, RATE_SHUFFLE_KEY, FETCH_ORDER)


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched rows in `data_dir` that pass validation."""
    return get_accepted_fetches(read_source(spark, data_dir, "incoming_rates"))
