"""Trend chart data for selected currency pairs, including pairs with no direct quote."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import LONG_WINDOW_ROWS
from ratemill.functions.rates import is_pair
from ratemill.models.series import filter_valid_rates
from ratemill.sources.inputs import read_source


class ChartRequest(NamedTuple):
    """A currency pair, as normalized codes, and the inclusive date range to chart."""

    base: str
    target: str
    start: date = date.min
    end: date = date.max


DASHBOARD_CHARTS = (
    ChartRequest("EUR", "USD", date(2025, 1, 1), date(2025, 6, 30)),
    ChartRequest("USD", "INR", date(2024, 1, 1), date(2024, 12, 31)),
    ChartRequest("EUR", "INR", date(2025, 6, 1), date(2025, 12, 31)),
    ChartRequest("GBP", "USD", date(2024, 2, 1), date(2024, 6, 30)),
)


def build_trend_chart(
    raw_df: DataFrame, requests: Sequence[ChartRequest], via: str = "USD"
) -> DataFrame:
    """Return each requested pair's rate and 30-row rolling average for the requested dates that have a rate.

    `derivation` is the first method available on that date: `quoted`, the `inverse` of the opposite pair, or the
    `cross` of two legs through `via`. The rolling window includes rows before the range, so values do not depend on
    the range requested. The scan is filtered to the relevant quotes, which are pivoted to one row per date.
    """
    if not requests:
        raise ValueError("name at least one pair")
    pairs = sorted({request[:2] for request in requests})
    legs = {
        leg
        for base, target in pairs
        for leg in ((base, target), (base, via), (via, target))
    }
    leg_columns = {
        leg: f"quote_{index}"
        for index, leg in enumerate(sorted(legs | {leg[::-1] for leg in legs}))
    }
    codes = sorted({code for leg in legs for code in leg})
    is_relevant = F.col("base_currency").isin(codes) & F.col("target_currency").isin(
        codes
    )
    quotes_df = filter_valid_rates(raw_df).filter(
        is_relevant & (F.col("rate_date") <= max(request.end for request in requests))
    )
    quote = F.struct("loaded_at", "exchange_rate")
    pivoted_df = quotes_df.groupBy("rate_date").agg(
        *(
            F.max(F.when(is_pair(*leg), quote)).exchange_rate.alias(name)
            for leg, name in leg_columns.items()
        )
    )

    def get_direct_or_inverse(base: str, target: str) -> Column:
        return F.coalesce(
            leg_columns[base, target], 1 / F.col(leg_columns[target, base])
        )

    def build_pair_struct(base: str, target: str) -> Column:
        rate = F.coalesce(
            get_direct_or_inverse(base, target),
            get_direct_or_inverse(base, via) * get_direct_or_inverse(via, target),
        )
        derivation = F.when(F.isnotnull(leg_columns[base, target]), "quoted").when(
            F.isnotnull(leg_columns[target, base]), "inverse"
        )
        in_range_flags = F.array(
            *(
                F.col("rate_date").between(*req[2:])
                for req in requests
                if req[:2] == (base, target)
            )
        )
        return F.struct(
            F.lit(f"{base}/{target}").alias("currency_pair"),
            "rate_date",
            rate.alias("exchange_rate"),
            derivation.otherwise("cross").alias("derivation"),
            F.array_max(in_range_flags).alias("is_shown"),
        )

    rates_df = pivoted_df.select(
        F.inline(F.array(*(build_pair_struct(*pair) for pair in pairs)))
    ).filter("exchange_rate IS NOT NULL")
    window = (
        Window.partitionBy("currency_pair")
        .orderBy("rate_date")
        .rowsBetween(1 - LONG_WINDOW_ROWS, 0)
    )
    return (
        rates_df.withColumn("rolling_30d_avg", F.avg("exchange_rate").over(window))
        .filter("is_shown")
        .drop("is_shown")
    )


def pair_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four default dashboard charts from `data_dir`."""
    return build_trend_chart(
        read_source(spark, data_dir, "raw_fx_rates"), DASHBOARD_CHARTS
    )
