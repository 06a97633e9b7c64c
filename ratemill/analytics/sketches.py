"""Sketch-based estimates and counts that are partially aggregated in each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import PAIR_COLUMNS, RATE_KEY
from ratemill.functions.dates import explode_periods, year_number
from ratemill.functions.numeric import is_finite
from ratemill.functions.rates import clean_pair_columns
from ratemill.ingest.feed import read_fetches
from ratemill.models.currencies import with_target_region
from ratemill.models.staging import read_staged
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize_with_metric

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Distinct counts are exact up to 2**14, with a standard error of 0.8% above that.
THETA_LG_NOM_ENTRIES = 14


def estimate_quantiles_by_region(
    staged: DataFrame, currency_list: DataFrame
) -> DataFrame:
    """Compute the exact count and approximate percentiles of finite rates per target region and year."""
    rates = with_target_region(
        staged.filter(is_finite(F.col("exchange_rate"))), currency_list
    )
    region_stats = rates.groupBy(
        "region", year_number("rate_date").alias("year_num")
    ).agg(
        F.count("*").alias("rate_rows"),
        F.percentile_approx(
            "exchange_rate", list(PERCENTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    percentile_cols = {
        name: F.col("estimates")[i] for i, name in enumerate(PERCENTILES)
    }
    return region_stats.withColumns(percentile_cols).drop("estimates")


def estimate_distinct_counts(fetches: DataFrame) -> DataFrame:
    """Estimate distinct pairs and rate keys per load day, week and month by merging daily theta sketches.

    A theta sketch retains the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    keys_by_metric = {"pairs": PAIR_COLUMNS, "rate_keys": RATE_KEY}
    last_loaded_at = F.max("loaded_at").alias("last_loaded_at")
    sketches = [
        F.theta_sketch_agg(F.xxhash64(*key), THETA_LG_NOM_ENTRIES).alias(name)
        for name, key in keys_by_metric.items()
    ]
    daily_sketches = fetches.groupBy(F.col("loaded_at").cast("date").alias("day")).agg(
        last_loaded_at, *sketches
    )
    by_period = daily_sketches.select(
        "*", explode_periods("day", ("day", "week", "month"))
    ).groupBy("grain", "period_start")
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, THETA_LG_NOM_ENTRIES)).alias(
            name
        )
        for name in keys_by_metric
    ]
    return by_period.agg(F.max("last_loaded_at").alias("last_loaded_at"), *estimates)


def get_top_pairs_by_fetch_count(incoming: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` pairs by fetched row count, including invalid rows, along with the total across all pairs.

    Ties are broken by pair in ascending order.
    """
    pairs = incoming.filter(F.col("target_currency").isNotNull()).withColumns(
        clean_pair_columns()
    )
    counts = pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("estimated_rows"))
    counts, total_rows = materialize_with_metric(counts, F.sum("estimated_rows"))
    top_pairs = counts.orderBy(F.desc("estimated_rows"), *PAIR_COLUMNS).limit(top_n)
    sorted_pairs = F.sort_array(
        F.collect_list(F.struct(-F.col("estimated_rows"), *counts.columns))
    )
    ranked = top_pairs.agg(sorted_pairs.alias("leaders")).select(
        F.posexplode("leaders").alias("place", "leader")
    )
    output_cols = [f"leader.{name}" for name in counts.columns]
    return ranked.selectExpr(
        "place + 1 AS busy_rank", *output_cols, f"{total_rows or 0}L AS total_rows"
    )


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the rates in `data_dir` per region and year."""
    return estimate_quantiles_by_region(
        read_staged(spark, data_dir), read_source(spark, data_dir, "currency_meta")
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pairs and rate keys per period for the fetches in `data_dir`."""
    return estimate_distinct_counts(read_fetches(spark, data_dir))


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 pairs in `data_dir` by fetched row count."""
    return get_top_pairs_by_fetch_count(read_source(spark, data_dir, "incoming_rates"))
