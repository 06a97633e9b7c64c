"""Alerts for fetched rates that fall far outside their pair's recent range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY, RATE_SHUFFLE_KEY
from ratemill.ingest.feed import FETCH_KEY, FETCH_ORDER, get_accepted_fetches
from ratemill.models.enriched import with_rolling_measures
from ratemill.models.series import pair_days, read_series
from ratemill.operators.skew import salted_join
from ratemill.sources import schemas
from ratemill.sources.inputs import stream_source
from ratemill.sources.scratch import materialize, materialize_with_metric
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse
from ratemill.streaming.job import StreamJob, get_time_partitioned_table

ALERTS_SCHEMA = (
    f"{schemas.RATES_SCHEMA}, side string, range_low double, range_high double"
)


def range_breakouts(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    series_df: DataFrame,
    margin: float = 0.05,
) -> StreamJob:
    """Build a job that appends one alert per distinct fetch more than `margin` outside its trailing range.

    The range covers the 30 stored rates before the fetch's rate date. It is looked up once per pair and date and
    compared with that day's min and max, so only the few days with a breakout are joined back to their fetches.
    """
    alerts_table = get_time_partitioned_table(
        warehouse, "range_breakouts", ALERTS_SCHEMA, "loaded_at"
    )
    ranges_df = materialize(_trailing_ranges(series_df))
    lower_bound = F.col("range_low") * (1 - margin)
    upper_bound = F.col("range_high") * (1 + margin)
    rate = F.col("exchange_rate")

    def process_batch(batch_df: DataFrame) -> None:
        min_max_df = batch_df.groupBy(*RATE_SHUFFLE_KEY).agg(
            F.min(rate).alias("lowest"), F.max(rate).alias("highest")
        )
        daily_df, min_date = materialize_with_metric(min_max_df, F.min("rate_date"))
        active_ranges_df = ranges_df.filter(
            F.col("applies_through") >= F.lit(min_date)
        ).drop("applies_through")
        breakout_days_df = _asof_join_ranges(daily_df, active_ranges_df).filter(
            (F.col("lowest") < lower_bound) | (F.col("highest") > upper_bound)
        )
        alerts_df = (
            salted_join(
                batch_df, materialize(breakout_days_df), RATE_SHUFFLE_KEY, FETCH_ORDER
            )
            .withColumn(
                "side",
                F.when(rate > upper_bound, "above").when(rate < lower_bound, "below"),
            )
            .filter(F.col("side").isNotNull())
        )
        alerts_table.append(alerts_table.unknown(alerts_df, FETCH_KEY).distinct())

    return StreamJob(
        warehouse,
        "range_breakouts",
        get_accepted_fetches(incoming_df),
        process_batch,
        alerts_table.read,
    )


def _trailing_ranges(series_df: DataFrame) -> DataFrame:
    """Return each observation's 30-row range, valid from the following day through the pair's next observation."""
    bounds = F.struct(
        F.col("rolling_30d_min").alias("range_low"),
        F.col("rolling_30d_max").alias("range_high"),
    )
    applies_through = F.coalesce(F.lead("rate_date").over(pair_days()), F.lit(date.max))
    measures_df = with_rolling_measures(series_df, pair_days())
    return measures_df.select(
        *RATE_SHUFFLE_KEY,
        bounds.alias("bounds"),
        applies_through.alias("applies_through"),
    )


def _asof_join_ranges(daily_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """As-of join each day to the latest range dated strictly before it, using a union and a window."""
    is_range = F.col("bounds").isNotNull()
    asof_window = (
        Window.partitionBy(*PAIR_SHUFFLE_KEY)
        .orderBy("rate_date", is_range)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_df.unionByName(ranges_df, allowMissingColumns=True)
        .withColumn("latest", F.last("bounds", ignorenulls=True).over(asof_window))
        .filter(~is_range)
        .select(*daily_df.columns, "latest.*")
    )


def stream_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetches in `data_dir`, check them against its stored rates, and return all alerts."""
    incoming_df = stream_source(spark, data_dir, "incoming_rates")
    return range_breakouts(
        create_scratch_warehouse(spark), incoming_df, read_series(spark, data_dir)
    ).catch_up()
