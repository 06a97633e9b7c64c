"""Intraday streaming jobs that aggregate rates by fetch time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY, PAIR_COLUMNS
from ratemill.functions.dates import hour_start
from ratemill.ingest.feed import FETCH_ORDER, get_accepted_fetches
from ratemill.sources.inputs import stream_source
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse
from ratemill.streaming.job import (
    StreamJob,
    get_time_partitioned_table,
    log_and_get_pending_fetches,
)

SESSION_GAP = timedelta(minutes=30)

_FETCH_STRUCT = "struct<loaded_at timestamp_ntz, exchange_rate double>"

BARS_SCHEMA = f"""
    base_currency string, target_currency string, hour_start timestamp_ntz,
    opening {_FETCH_STRUCT}, high_rate double, low_rate double, closing {_FETCH_STRUCT}, fetches bigint
"""

CROSS_RATES_SCHEMA = f"hour_start timestamp_ntz, via_currency string, eur {_FETCH_STRUCT}, inr {_FETCH_STRUCT}, eur_inr_rate double"

SESSIONS_SCHEMA = """
    base_currency string, target_currency string, session_start timestamp_ntz, session_end timestamp_ntz,
    fetches bigint, corrections bigint
"""


def hourly_bars(warehouse: Warehouse, incoming_df: DataFrame) -> StreamJob:
    """Maintain OHLC bars per pair and clock hour. A late row updates its existing bar."""
    bars_table = get_time_partitioned_table(
        warehouse, "hourly_bars", BARS_SCHEMA, "hour_start"
    )

    def process_batch(batch_df: DataFrame) -> None:
        pending_df, log_offset = log_and_get_pending_fetches(
            warehouse, "hourly_bars", bars_table, batch_df
        )
        fetch = F.struct(*FETCH_ORDER)
        rate = F.col("exchange_rate")
        bar_columns = {
            "opening": fetch,
            "high_rate": rate,
            "low_rate": rate,
            "closing": fetch,
            "fetches": F.lit(1),
        }
        single_fetch_bars_df = pending_df.withColumns(
            {"hour_start": hour_start("loaded_at"), **bar_columns}
        )
        bars_table.merge(
            single_fetch_bars_df.select(*bars_table.schema.names),
            _combine_bars,
            log_offset,
        )

    def read_result() -> DataFrame:
        rate_exprs = (
            "opening.exchange_rate AS open_rate",
            "high_rate",
            "low_rate",
            "closing.exchange_rate AS close_rate",
        )
        return bars_table.read().selectExpr(
            *PAIR_COLUMNS, "hour_start", *rate_exprs, "fetches"
        )

    return StreamJob(
        warehouse,
        "hourly_bars",
        _filter_same_day_fetches(incoming_df),
        process_batch,
        read_result,
    )


def _combine_bars(existing: DataFrame, new: DataFrame) -> DataFrame:
    return (
        existing.unionByName(new)
        .groupBy(*PAIR_SHUFFLE_KEY, "hour_start")
        .agg(
            F.min("opening").alias("opening"),
            F.max("high_rate").alias("high_rate"),
            F.min("low_rate").alias("low_rate"),
            F.max("closing").alias("closing"),
            F.sum("fetches").alias("fetches"),
        )
    )


def stream_hourly_cross_rates(
    warehouse: Warehouse, incoming_df: DataFrame
) -> StreamJob:
    """Maintain the implied EUR/INR cross rate per target currency and hour, from the latest fetch of each base.

    The two legs are combined with an aggregation because a join would match every EUR fetch with every INR fetch. An
    hour with only one leg is stored with a null cross rate until the other leg arrives.
    """
    table = get_time_partitioned_table(
        warehouse, "cross_rates", CROSS_RATES_SCHEMA, "hour_start"
    )
    base_currency = F.col("base_currency")
    leg_columns = [
        F.when(base_currency == leg.upper(), F.struct(*FETCH_ORDER)).alias(leg)
        for leg in ("eur", "inr")
    ]
    hour = hour_start("loaded_at").alias("hour_start")
    via_currency = F.col("target_currency").alias("via_currency")
    quotes_df = (
        _filter_same_day_fetches(incoming_df)
        .filter(base_currency.isin("EUR", "INR"))
        .select(hour, via_currency, *leg_columns)
    )

    def merge_cross_rates(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        grouped = (
            existing_df.drop("eur_inr_rate")
            .unionByName(batch_df)
            .groupBy("via_currency", "hour_start")
        )
        latest_legs_df = grouped.agg(
            F.max("eur").alias("eur"), F.max("inr").alias("inr")
        )
        return latest_legs_df.withColumn(
            "eur_inr_rate", F.col("eur.exchange_rate") / F.col("inr.exchange_rate")
        )

    def read_result() -> DataFrame:
        rate_exprs = (
            "eur.exchange_rate AS eur_rate",
            "inr.exchange_rate AS inr_rate",
            "eur_inr_rate",
        )
        return (
            table.read()
            .filter("eur_inr_rate IS NOT NULL")
            .selectExpr("hour_start", "via_currency", *rate_exprs)
        )

    return StreamJob(
        warehouse,
        "cross_rates",
        quotes_df,
        lambda batch_df: table.merge(batch_df, merge_cross_rates),
        read_result,
    )


def fetch_sessions(
    warehouse: Warehouse, incoming_df: DataFrame, max_gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Sessionize each pair's fetches, splitting on gaps longer than `max_gap`. A late row can merge two sessions.

    Fetches are pre-aggregated into tumbling windows of length `max_gap`, which cannot contain a session boundary. The
    window function that merges them therefore sees only a few dozen rows per pair and day, regardless of fetch volume.
    """
    sessions_table = get_time_partitioned_table(
        warehouse, "fetch_sessions", SESSIONS_SCHEMA, "session_end"
    )

    def process_batch(batch_df: DataFrame) -> None:
        pending_df, log_offset = log_and_get_pending_fetches(
            warehouse, "fetch_sessions", sessions_table, batch_df
        )
        min_loaded_at = pending_df.agg(F.min("loaded_at")).first()[0]
        if min_loaded_at is None:
            return
        windowed_df = pending_df.groupBy(
            *PAIR_COLUMNS,
            F.window("loaded_at", f"{max_gap.total_seconds():.0f} seconds"),
        ).agg(
            F.min("loaded_at").alias("session_start"),
            F.max("loaded_at").alias("session_end"),
            F.count("*").alias("fetches"),
            F.count_if(F.col("rate_date") < F.col("loaded_at").cast("date")).alias(
                "corrections"
            ),
        )
        partition_dates = sessions_table.dates_from((min_loaded_at - max_gap).date())
        partial_sessions_df = sessions_table.read(partition_dates).unionByName(
            windowed_df.drop("window")
        )
        sessions_table.replace(
            _merge_sessions(partial_sessions_df, max_gap), partition_dates, log_offset
        )

    return StreamJob(
        warehouse,
        "fetch_sessions",
        get_accepted_fetches(incoming_df),
        process_batch,
        sessions_table.read,
    )


def _merge_sessions(partial_sessions_df: DataFrame, max_gap: timedelta) -> DataFrame:
    pair_window = Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "after_pause", F.col("session_start") > prev_max_end + F.lit(max_gap)
        )
        .withColumn("session_no", F.count_if("after_pause").over(pair_window))
        .groupBy(*PAIR_COLUMNS, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("fetches").alias("fetches"),
            F.sum("corrections").alias("corrections"),
        )
    )


def _filter_same_day_fetches(incoming_df: DataFrame) -> DataFrame:
    """Keep accepted fetches loaded on their rate date. Corrections to earlier dates do not reflect the fetch hour."""
    return get_accepted_fetches(incoming_df).filter(
        F.col("rate_date") == F.col("loaded_at").cast("date")
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in `data_dir` and return all hourly bars."""
    incoming_df = stream_source(spark, data_dir, "incoming_rates")
    return hourly_bars(create_scratch_warehouse(spark), incoming_df).catch_up()


def stream_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in `data_dir` and return all hourly EUR/INR cross rates."""
    incoming_df = stream_source(spark, data_dir, "incoming_rates")
    return stream_hourly_cross_rates(
        create_scratch_warehouse(spark), incoming_df
    ).catch_up()


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in `data_dir` and return all sessions."""
    incoming_df = stream_source(spark, data_dir, "incoming_rates")
    return fetch_sessions(create_scratch_warehouse(spark), incoming_df).catch_up()
