"""Streaming jobs over each pair's daily close, defined as the latest fetch for that date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import (
    PAIR_SHUFFLE_KEY,
    RATE_SHUFFLE_KEY,
    LONG_WINDOW_ROWS,
    PAIR_COLUMNS,
)
from ratemill.functions.numeric import percent_change
from ratemill.ingest.feed import FETCH_ORDER, get_accepted_fetches, get_daily_closes
from ratemill.models.enriched import ROLLING_MEASURES, with_rolling_measures
from ratemill.models.series import pair_days
from ratemill.operators.extremes import last_per_key
from ratemill.operators.lookback import (
    get_start_dates,
    read_with_lookback,
    recompute_affected_rows,
)
from ratemill.sources import schemas
from ratemill.sources.inputs import stream_source
from ratemill.sources.scratch import materialize
from ratemill.sources.tables import collect_distinct_dates
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse
from ratemill.streaming.job import LIVE_NAMESPACE, StreamJob

_CLOSE_COLUMNS = ("rate_date", "exchange_rate", "loaded_at")
_CLOSES_FIELD = "closes array<struct<rate_date date, exchange_rate double, loaded_at timestamp_ntz>>"

LATEST_CLOSES_SCHEMA = f"""
    base_currency string, target_currency string, rate_date date, exchange_rate double, loaded_at timestamp_ntz,
    prev_day_rate double, change_pct double, {_CLOSES_FIELD}
"""

MONTH_TO_DATE_SCHEMA = f"""
    rate_month date, base_currency string, target_currency string,
    trading_days bigint, avg_rate double, min_rate double, max_rate double, {_CLOSES_FIELD}
"""

DAILY_MEASURES_SCHEMA = f"""
    {schemas.RATES_SCHEMA}, prev_day_rate double,
    rolling_7d_avg double, rolling_30d_avg double, rolling_30d_max double, rolling_30d_min double
"""


def stream_latest_closes(warehouse: Warehouse, incoming_df: DataFrame) -> StreamJob:
    """Maintain each pair's latest close and its change from the previous one. State holds only those two closes."""
    latest_rates_table = warehouse.table(
        LIVE_NAMESPACE, "latest_rates", LATEST_CLOSES_SCHEMA
    )

    def merge_latest_closes(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy(F.desc("rate_date"))
        )
        return (
            _merge_closes(existing_df, batch_df)
            .withColumn("recency", recency_rank)
            .filter("recency <= 2")
            .groupBy(*PAIR_SHUFFLE_KEY)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*_CLOSE_COLUMNS)), asc=False
                ).alias("closes")
            )
            .withColumns({name: F.col("closes")[0][name] for name in _CLOSE_COLUMNS})
            .withColumn("prev_day_rate", F.get("closes", 1).exchange_rate)
            .withColumn(
                "change_pct",
                percent_change(F.col("exchange_rate"), F.col("prev_day_rate")),
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        latest_rates_table.merge(batch_df, merge_latest_closes)

    def read_result() -> DataFrame:
        return latest_rates_table.read().drop("closes")

    return StreamJob(
        warehouse,
        "latest_rates",
        get_accepted_fetches(incoming_df),
        process_batch,
        read_result,
    )


def stream_month_to_date(warehouse: Warehouse, incoming_df: DataFrame) -> StreamJob:
    """Maintain each pair's monthly aggregates. A row stores its closes (31 at most) to recompute after corrections."""
    summary_table = warehouse.table(
        LIVE_NAMESPACE, "monthly_summary", MONTH_TO_DATE_SCHEMA, dated_by="rate_month"
    )

    def merge_monthly_summary(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        grouped = _merge_closes(existing_df, batch_df).groupBy(
            *PAIR_SHUFFLE_KEY, F.trunc("rate_date", "month").alias("rate_month")
        )
        rates = F.col("closes.exchange_rate")
        aggregates = {
            "trading_days": F.size(rates).cast("bigint"),
            "avg_rate": F.aggregate(rates, F.lit(0.0), lambda acc, rate: acc + rate)
            / F.size(rates),
            "min_rate": F.array_min(rates),
            "max_rate": F.array_max(rates),
        }
        return grouped.agg(
            F.sort_array(F.collect_list(F.struct(*_CLOSE_COLUMNS))).alias("closes")
        ).withColumns(aggregates)

    def process_batch(batch_df: DataFrame) -> None:
        summary_table.merge(
            batch_df.withColumn("rate_month", F.trunc("rate_date", "month")),
            merge_monthly_summary,
        )

    def read_result() -> DataFrame:
        return summary_table.read().drop("closes")

    return StreamJob(
        warehouse,
        "monthly_summary",
        get_accepted_fetches(incoming_df),
        process_batch,
        read_result,
    )


def stream_daily_measures(warehouse: Warehouse, incoming_df: DataFrame) -> StreamJob:
    """Maintain rolling measures over daily closes. A new or corrected close recomputes its row and the next 29."""
    table = warehouse.table(
        LIVE_NAMESPACE, "rolling_measures", DAILY_MEASURES_SCHEMA, dated_by="rate_date"
    )

    def compute_measures(closes_df: DataFrame) -> DataFrame:
        return with_rolling_measures(closes_df, pair_days())

    def process_batch(batch_df: DataFrame) -> None:
        if not table.exists():
            table.replace(compute_measures(get_daily_closes(batch_df)))
            return
        existing_df = table.read(collect_distinct_dates(batch_df, "rate_date")).select(
            *batch_df.columns, F.lit(True).alias("is_stored")
        )
        candidates_df = existing_df.unionByName(
            batch_df.withColumn("is_stored", F.lit(False))
        )
        latest_df = last_per_key(
            candidates_df, RATE_SHUFFLE_KEY, [*FETCH_ORDER, "is_stored"]
        )
        changes_df = materialize(latest_df.filter("NOT is_stored").drop("is_stored"))
        history_df = read_with_lookback(
            table.read_from, get_start_dates(changes_df), LONG_WINDOW_ROWS - 1
        ).select(*batch_df.columns)
        closes_df = history_df.join(
            changes_df, list(RATE_SHUFFLE_KEY), "left_anti"
        ).unionByName(changes_df)
        recompute_affected_rows(
            table, closes_df, changes_df, LONG_WINDOW_ROWS - 1, compute_measures
        )

    def read_result() -> DataFrame:
        return table.read().select(
            *PAIR_COLUMNS, "rate_date", "exchange_rate", *ROLLING_MEASURES
        )

    return StreamJob(
        warehouse,
        "rolling_measures",
        get_accepted_fetches(incoming_df),
        process_batch,
        read_result,
    )


def _merge_closes(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return get_daily_closes(
        existing_df.select(*PAIR_COLUMNS, F.inline("closes")).unionByName(
            batch_df.select(*PAIR_COLUMNS, *_CLOSE_COLUMNS)
        )
    )


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in `data_dir` and return the latest rate for each pair."""
    incoming_df = stream_source(spark, data_dir, "incoming_rates")
    return stream_latest_closes(create_scratch_warehouse(spark), incoming_df).catch_up()


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in `data_dir` and return the final monthly aggregates."""
    incoming_df = stream_source(spark, data_dir, "incoming_rates")
    return stream_month_to_date(create_scratch_warehouse(spark), incoming_df).catch_up()


def stream_rolling_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in `data_dir` and return the final rolling measures."""
    incoming_df = stream_source(spark, data_dir, "incoming_rates")
    return stream_daily_measures(
        create_scratch_warehouse(spark), incoming_df
    ).catch_up()
