"""Currency conversion: rates pivoted by base, rebased rates, forward-filled daily rates and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import ACCEPTED_BASES, PAIR_COLUMNS, RETIRED_BASE
from ratemill.models.series import pair_days, read_series, filter_valid_rates
from ratemill.operators.extremes import last_per_key
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize

REPORTING_CURRENCIES = ("EUR", "INR", "GBP")


def build_rate_sheet(
    rates_df: DataFrame, bases: Sequence[str] = ACCEPTED_BASES
) -> DataFrame:
    """Pivot the output of `filter_valid_rates` to one row per date and target, with a column per base (e.g. `per_eur`).

    Deduplication and pivoting happen in a single aggregation, so they need only one shuffle.
    """

    def get_latest_rate(base: str) -> Column:
        quote = F.when(
            F.col("base_currency") == base, F.struct("loaded_at", "exchange_rate")
        )
        return F.max(quote).exchange_rate.alias(_rate_column_name(base))

    grouped = rates_df.filter(F.col("base_currency").isin(*bases)).groupBy(
        "target_currency", "rate_date"
    )
    return grouped.agg(*map(get_latest_rate, bases)).select(
        "rate_date", "target_currency", *map(_rate_column_name, bases)
    )


def rebase_rates(
    rates_df: DataFrame, new_base: str, via: Sequence[str] = ACCEPTED_BASES
) -> DataFrame:
    """Compute cross rates per unit of `new_base`, using the first base in `via` that quotes both currencies that day."""
    base, target = (F.col(name) for name in PAIR_COLUMNS)
    anchor_df = rates_df.filter(target == new_base)
    identity_df = anchor_df.withColumns(
        {"target_currency": base, "exchange_rate": F.lit(1.0)}
    )
    sheet_df = build_rate_sheet(
        rates_df.filter((target != new_base) & (target != base)).unionByName(
            identity_df
        ),
        via,
    )
    # At most one row per calendar day, so it is safe to broadcast.
    anchor_sheet_df = build_rate_sheet(anchor_df, via).select(
        "rate_date", F.struct(*map(_rate_column_name, via)).alias("anchor")
    )

    def compute_cross_rate(code: str) -> Column:
        rate = F.col(_rate_column_name(code)) / F.col("anchor")[_rate_column_name(code)]
        return F.when(
            rate.isNotNull(),
            F.struct(F.lit(code).alias("via_currency"), rate.alias("exchange_rate")),
        )

    return (
        sheet_df.join(F.broadcast(anchor_sheet_df), "rate_date")
        .withColumn("cross", F.coalesce(*map(compute_cross_rate, via)))
        .filter(F.col("cross").isNotNull())
        .select("rate_date", "target_currency", "cross.*")
    )


def forward_fill_rates(series_df: DataFrame) -> DataFrame:
    """Forward-fill each pair's rate to every calendar day between its first and last observation."""
    valid_through = F.coalesce(
        F.date_sub(F.lead("rate_date").over(pair_days()), 1), "rate_date"
    )
    return (
        series_df.withColumn("valid_through", valid_through)
        .withColumn(
            "calendar_date", F.explode(F.sequence("rate_date", "valid_through"))
        )
        .select(
            *PAIR_COLUMNS,
            "calendar_date",
            "exchange_rate",
            F.col("rate_date").alias("source_date"),
        )
        .withColumn("age_days", F.datediff("calendar_date", "source_date"))
    )


def convert_amounts(
    amounts_df: DataFrame,
    series_df: DataFrame,
    from_currency: str = "USD",
    to_currencies: Sequence[str] = REPORTING_CURRENCIES,
) -> DataFrame:
    """Convert each `amount` into `to_currencies` at the latest rate on or before the date of its `ts`.

    A direct rate from `from_currency` is preferred, falling back to the inverse of the opposite pair. The as-of join is
    an equi-join against a lookup table with one row per currency and calendar day. The lookup table is broadcast, so
    the amounts are never shuffled.
    """
    base = F.col("base_currency")
    target = F.col("target_currency")
    rate = F.col("exchange_rate")
    is_direct = (base == from_currency) & target.isin(*to_currencies)
    quotes_df = series_df.filter(
        is_direct | ((target == from_currency) & base.isin(*to_currencies))
    ).select(
        "rate_date",
        F.when(is_direct, target).otherwise(base).alias("currency_code"),
        F.when(is_direct, rate).otherwise(1.0 / rate).alias("exchange_rate"),
        is_direct.alias("is_direct"),
    )
    quotes_df = materialize(
        last_per_key(quotes_df, ["rate_date", "currency_code"], ["is_direct"])
    )
    max_date = F.lit(quotes_df.agg(F.max("rate_date")).first()[0]).cast("date")
    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    lookup_df = quotes_df.withColumn(
        "valid_through", F.coalesce(F.date_sub(next_date, 1), max_date)
    )
    lookup_df = lookup_df.withColumn(
        "sheet_day", F.explode(F.sequence("rate_date", "valid_through"))
    )

    amount_date = F.col("ts").cast("date")
    return (
        amounts_df.withColumn("currency_code", F.explode(F.lit(list(to_currencies))))
        .withColumn(
            "sheet_day", F.when(amount_date > max_date, max_date).otherwise(amount_date)
        )
        .join(F.broadcast(lookup_df), ["currency_code", "sheet_day"], "left")
        .select(*amounts_df.columns, "currency_code", "rate_date", "exchange_rate")
        .withColumn("converted_amount", F.col("amount") * rate)
    )


def convert_events(events_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Convert each event's `value` from USD into the reporting currencies."""
    return convert_amounts(events_df.withColumnRenamed("value", "amount"), series_df)


def _rate_column_name(base: str) -> str:
    return f"per_{base.lower()}"


def rates_by_base_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the rates in `data_dir` to one column per accepted base."""
    return build_rate_sheet(
        filter_valid_rates(read_source(spark, data_dir, "raw_fx_rates"))
    )


def rebased_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase the rate history in `data_dir` to GBP, a base that is no longer fetched."""
    return rebase_rates(
        filter_valid_rates(read_source(spark, data_dir, "raw_fx_rates")), RETIRED_BASE
    )


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the rates in `data_dir` to every calendar day."""
    return forward_fill_rates(read_series(spark, data_dir))


def convert_amounts_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the event values in `data_dir` from USD into EUR, INR and GBP."""
    return convert_events(
        read_source(spark, data_dir, "events"), read_series(spark, data_dir)
    )
