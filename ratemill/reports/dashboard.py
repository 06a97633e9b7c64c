"""Dashboard metrics: latest rates, daily movers, the trend chart, volatility by base and rates by region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import (
    PAIR_SHUFFLE_KEY,
    LONG_WINDOW_ROWS,
    PAIR_COLUMNS,
    TREND_LABELS,
)
from ratemill.functions.numeric import is_finite
from ratemill.functions.rates import is_pair, pair_label
from ratemill.models.currencies import with_target_region
from ratemill.models.facts import build_facts, read_facts
from ratemill.models.monthly import read_monthly_summary
from ratemill.models.series import (
    deduplicate_daily_rates,
    pair_days,
    read_series,
    filter_valid_rates,
    with_previous_rate,
)
from ratemill.models.staging import read_staged
from ratemill.operators.long_groups import exact_median
from ratemill.operators.lookback import filter_since_with_lookback
from ratemill.sources.inputs import read_source

TREND_DAYS = 90


def latest_per_pair(raw_df: DataFrame) -> DataFrame:
    """Return each pair's latest rate, its previous rate, and its lag in days behind the latest date across all pairs.

    The rank filter is applied before the shuffle, so each task emits only its latest two dates per pair.
    """
    rates_df = filter_valid_rates(raw_df)
    recency_rank = F.dense_rank().over(
        Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy(F.desc("rate_date"))
    )
    recent_df = rates_df.withColumn("recency", recency_rank).filter("recency <= 2")
    return (
        with_previous_rate(deduplicate_daily_rates(recent_df))
        .withColumn("next_date", F.lead("rate_date").over(pair_days()))
        .filter(F.col("next_date").isNull())
        .select(
            *PAIR_COLUMNS,
            pair_label().alias("currency_pair"),
            "rate_date",
            "exchange_rate",
            "loaded_at",
            "previous_rate",
        )
        .withColumn("days_behind", F.datediff(_max_rate_date(rates_df), "rate_date"))
    )


def derive_headline_rates(series_df: DataFrame) -> DataFrame:
    """Return EUR/USD, USD/INR and EUR/INR per date. INR is never a target, so the last two are derived from INR/USD."""
    leg_filters = {"eur_usd": is_pair("EUR", "USD"), "inr_usd": is_pair("INR", "USD")}
    pivoted_df = (
        series_df.filter(leg_filters["eur_usd"] | leg_filters["inr_usd"])
        .groupBy("rate_date")
        .agg(
            *[
                F.max(F.when(is_leg, F.col("exchange_rate"))).alias(name)
                for name, is_leg in leg_filters.items()
            ]
        )
        .dropna()
    )
    unpivot_expr = """
        stack(3, 'EUR/USD', eur_usd, 'quoted', 'USD/INR', 1 / inr_usd, 'inverse', 'EUR/INR', eur_usd / inr_usd, 'cross')
        AS (currency_pair, exchange_rate, derivation)
    """
    return pivoted_df.selectExpr("rate_date", unpivot_expr).withColumn(
        "is_latest", F.col("rate_date") == _max_rate_date(pivoted_df)
    )


def top_movers(facts_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by percentage change. Each task shuffles only its local `top_n`."""
    change_pct = F.col("daily_change_pct")
    rank_window = Window.partitionBy("rate_date", "side").orderBy(
        F.abs(change_pct).desc(), "currency_pair", "exchange_rate"
    )
    return (
        facts_df.filter(is_finite(change_pct) & (change_pct != 0.0))
        .withColumn("side", F.when(change_pct > 0.0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top_n)
        .select(
            "rate_date",
            "side",
            "mover_rank",
            "currency_pair",
            "exchange_rate",
            "daily_change_pct",
        )
        .withColumn("is_latest", F.col("rate_date") == _max_rate_date(facts_df))
    )


def trend_between(staged_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return trend chart rows from `start` to `end`. Values match the full fact table without building all of it."""
    with_lookback_df = filter_since_with_lookback(
        staged_df.filter(F.col("rate_date") <= end), start, LONG_WINDOW_ROWS - 1
    )
    output_columns = (
        "rate_date",
        "currency_pair",
        "exchange_rate",
        "rolling_30d_avg",
        "vs_30d_avg_label",
    )
    return (
        build_facts(with_lookback_df)
        .filter(F.col("rate_date") >= start)
        .select(*output_columns)
    )


def recent_trend(staged_df: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Return trend chart rows for the last `days` calendar days, ending on the latest rate date."""
    end = staged_df.agg(F.max("rate_date")).first()[0] or date.max
    return trend_between(staged_df, end - timedelta(days=days - 1), end)


def volatility_by_base(summary_df: DataFrame) -> DataFrame:
    """Aggregate the pairs' monthly ranges by month and base, and identify the target with the widest range."""
    monthly_range = F.col("monthly_range")
    return (
        summary_df.filter(is_finite(monthly_range))
        .groupBy("rate_month", "base_currency")
        .agg(
            F.count("*").alias("pairs"),
            F.avg(monthly_range).alias("avg_monthly_range"),
            F.max(monthly_range).alias("max_monthly_range"),
            F.avg(F.try_divide(monthly_range * 100.0, "avg_rate")).alias(
                "avg_range_pct"
            ),
            F.min(F.struct(-monthly_range, "target_currency")).target_currency.alias(
                "widest_target"
            ),
        )
    )


def rates_by_region(facts_df: DataFrame, currency_list_df: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and exact median of the rates by target currency region."""
    rates_df = facts_df.filter(is_finite(F.col("exchange_rate"))).select(
        *PAIR_COLUMNS, "exchange_rate"
    )
    pair_stats_df = rates_df.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min("exchange_rate").alias("low"),
        F.max("exchange_rate").alias("high"),
        F.sum("exchange_rate").alias("total"),
    )
    by_region = with_target_region(pair_stats_df, currency_list_df).groupBy("region")
    region_stats_df = by_region.agg(
        F.sum("rows").alias("rate_rows"),
        F.count("*").alias("pairs"),
        F.min("low").alias("min_rate"),
        F.max("high").alias("max_rate"),
        (F.sum("total") / F.sum("rows")).alias("avg_rate"),
    )
    medians_df = exact_median(
        with_target_region(rates_df, currency_list_df), ["region"], "exchange_rate"
    )
    return region_stats_df.join(
        medians_df.withColumnRenamed("median", "median_rate"), "region"
    )


def build_label_cube(facts_df: DataFrame, currency_list_df: DataFrame) -> DataFrame:
    """Count the fact table's labels for every combination of month, base and region, including subtotals.

    Rows are pre-aggregated by pair and month before the cube expands them into eight grouping sets.
    """
    label_filters = {label: F.col("daily_trend") == label for label in TREND_LABELS}
    label_filters.update(
        {
            label: F.col("vs_30d_avg_label") == label
            for label in ("above_average", "below_average")
        }
    )
    counts = [
        F.count("*").alias("rate_rows"),
        *[
            F.count_if(condition).alias(label)
            for label, condition in label_filters.items()
        ],
    ]
    is_first_month = (
        F.row_number().over(Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy("rate_month"))
        == 1
    )
    pair_months_df = (
        facts_df.groupBy(*PAIR_COLUMNS, "rate_month")
        .agg(*counts)
        .withColumn("is_first_month", is_first_month)
    )
    # Each pair has one row per month and exactly one first month, so row counts can replace a distinct count of pairs.
    pair_count = F.when(F.grouping("rate_month") == 0, F.count("*")).otherwise(
        F.count_if("is_first_month")
    )
    cube = with_target_region(pair_months_df, currency_list_df).cube(
        "rate_month", "base_currency", "region"
    )
    return cube.agg(
        F.sum("rate_rows").alias("rate_rows"),
        pair_count.alias("pairs"),
        *[F.sum(label).alias(label) for label in label_filters],
    )


def _max_rate_date(df: DataFrame) -> Column:
    return df.select(F.max("rate_date")).scalar()


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each pair in `data_dir`."""
    return latest_per_pair(read_source(spark, data_dir, "raw_fx_rates"))


def headline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three headline rates for each date in `data_dir`."""
    return derive_headline_rates(read_series(spark, data_dir))


def daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each date in `data_dir`."""
    return top_movers(read_facts(spark, data_dir))


def rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend chart rows for all pairs over the last 90 calendar days in `data_dir`."""
    return recent_trend(read_staged(spark, data_dir))


def monthly_volatility_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly volatility of each base in `data_dir`."""
    return volatility_by_base(read_monthly_summary(spark, data_dir))


def region_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the rates in `data_dir` by region."""
    return rates_by_region(
        read_facts(spark, data_dir), read_source(spark, data_dir, "currency_meta")
    )


def trend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's cube of label counts from `data_dir`."""
    return build_label_cube(
        read_facts(spark, data_dir), read_source(spark, data_dir, "currency_meta")
    )
