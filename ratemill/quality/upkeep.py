"""Data maintenance reports: source freshness, backfill requests and currency list coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import ACCEPTED_BASES, PAIR_COLUMNS, RATE_KEY
from ratemill.functions.dates import count_weekdays_between
from ratemill.functions.numeric import is_valid_rate
from ratemill.functions.rates import clean_code, clean_pair_columns
from ratemill.models.series import filter_valid_rates
from ratemill.models.staging import read_staged
from ratemill.operators.long_groups import split_into_blocks
from ratemill.quality.plausibility import find_gap_days
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize

# Maximum number of target currencies per request to the rate service.
BASKET_SIZE = 14


def check_freshness(
    raw_df: DataFrame, expected_date: date | None = None, max_lag_weekdays: int = 3
) -> DataFrame:
    """Report how far each base's latest valid rate lags `expected_date` (default: the latest date across all bases).

    `status` is `stale` if the lag exceeds `max_lag_weekdays` and `late` for any shorter lag. An up-to-date base is
    `fresh`, or `partial` if only some of its pairs are up to date.
    """
    rates_df = filter_valid_rates(raw_df)
    due_date = (
        rates_df.select(F.max("rate_date")).scalar()
        if expected_date is None
        else F.lit(expected_date)
    )
    pairs_df = rates_df.groupBy(*PAIR_COLUMNS).agg(
        F.max("rate_date").alias("rate_date"), F.max("loaded_at").alias("loaded_at")
    )
    lags_df = pairs_df.withColumn("due", due_date).withColumn(
        "lag", count_weekdays_between(F.col("rate_date"), F.col("due"))
    )
    bases_df = lags_df.groupBy("base_currency").agg(
        F.max("rate_date").alias("last_rate_date"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("pairs"),
        F.count_if(F.col("lag") > 0).alias("lagging_pairs"),
        F.greatest(F.min("lag"), F.lit(0)).alias("weekdays_behind"),
    )
    status = (
        F.when(F.col("weekdays_behind") > max_lag_weekdays, "stale")
        .when(F.col("weekdays_behind") > 0, "late")
        .when(F.col("lagging_pairs") > 0, "partial")
        .otherwise("fresh")
    )
    return bases_df.withColumn("status", status)


def build_gap_requests(
    raw_df: DataFrame,
    bases: Sequence[str] = ACCEPTED_BASES,
    basket_size: int = BASKET_SIZE,
) -> DataFrame:
    """Build the history requests for the given bases whose responses feed `backfill_gaps`.

    Dates missing for all pairs are also requested: the load may have been missed, and a holiday only costs an empty
    response. `missing_rates` is the number of rates a request should return. `corrections` counts those that are
    already stored with an invalid rate, which a backfill would not overwrite.

    Targets with the same base and missing date range are batched into requests in alphabetical order. An outage can
    affect all of a base's targets at once, so they are numbered without shuffling them to a single task.
    """
    request_key = ("base_currency", "start_date", "end_date")
    raw_df = raw_df.filter(clean_code("base_currency").isin(*bases))
    invalid_df = raw_df.filter(
        ~is_valid_rate(F.col("exchange_rate")) | F.isnan("exchange_rate")
    ).withColumns(clean_pair_columns())
    invalid_keys_df = invalid_df.selectExpr(
        *PAIR_COLUMNS, "rate_date AS day", "true AS is_stored"
    ).distinct()
    grouped_gaps = (
        find_gap_days(raw_df)
        .join(invalid_keys_df, [*PAIR_COLUMNS, "day"], "left")
        .groupBy(*RATE_KEY)
    )
    gap_ranges_df = grouped_gaps.agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count("*").alias("missing_rates"),
        F.count("is_stored").alias("corrections"),
    )
    numbered_df, _ = split_into_blocks(
        materialize(gap_ranges_df), request_key, ["target_currency"], lookback=0
    )
    baskets = numbered_df.groupBy(
        *request_key, F.expr(f"(seq_no - 1) div {basket_size} + 1").alias("basket_no")
    )
    return baskets.agg(
        F.array_join(F.sort_array(F.collect_list("target_currency")), ",").alias(
            "targets"
        ),
        *(F.sum(name).alias(name) for name in ("missing_rates", "corrections")),
    )


def check_currency_list_coverage(
    staged_df: DataFrame, currency_list_df: DataFrame
) -> DataFrame:
    """Report the usage count and currency list status of every quoted or listed code.

    The dimension joins on the list's exact spelling, so a quoted code is `described` only if exactly one entry matches
    it exactly. Otherwise it is `repeated`, `misspelled` or `unlisted`. A listed code with no rates is `unused`.
    """
    usage = staged_df.select(
        "rate_date", F.explode(F.array(*PAIR_COLUMNS)).alias("currency_code")
    ).groupBy("currency_code")
    usage = usage.agg(
        F.count("*").alias("mentions"), F.max("rate_date").alias("last_rate_date")
    )
    entries_df = currency_list_df.filter(
        F.col("currency_code").isNotNull()
    ).withColumnRenamed("currency_code", "spelled")
    entry_counts_df = entries_df.groupBy(
        clean_code("spelled").alias("currency_code")
    ).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("spelled") == clean_code("spelled")).alias("exact_entries"),
    )
    status = (
        F.when(F.col("mentions") == 0, "unused")
        .when(F.col("entries") == 0, "unlisted")
        .when(F.col("exact_entries") == 0, "misspelled")
        .when(F.col("exact_entries") > 1, "repeated")
        .otherwise("described")
    )
    return (
        usage.join(entry_counts_df, "currency_code", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each base lags the latest rate date in `data_dir`."""
    return check_freshness(read_source(spark, data_dir, "raw_fx_rates"))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history requests needed to backfill the rate gaps in `data_dir`."""
    return build_gap_requests(read_source(spark, data_dir, "raw_fx_rates"))


def currency_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the currency list in `data_dir` covers the codes used in the rates."""
    return check_currency_list_coverage(
        read_staged(spark, data_dir), read_source(spark, data_dir, "currency_meta")
    )
