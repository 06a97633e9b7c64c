"""Fill gaps in the stored history from refetched responses. Unlike a regular backfill, this also replaces invalid rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RATE_SHUFFLE_KEY, PAIR_COLUMNS, RATE_KEY
from ratemill.functions.rates import clean_pair_columns
from ratemill.ingest.responses import extract_range_rates, read_range_responses
from ratemill.operators.constraints import enforce_primary_key
from ratemill.operators.extremes import last_per_key
from ratemill.quality.plausibility import find_gap_days
from ratemill.session import run_concurrently
from ratemill.sources.scratch import materialize, materialize_with_metric
from ratemill.sources.warehouse import Warehouse, create_working_copy


def backfill_gaps(warehouse: Warehouse, landing: str) -> DataFrame:
    """Write the latest refetched rate for each pair's missing weekdays, and return every gap day with its `outcome`.

    A backfilled day is `corrected` if rows with invalid rates existed for its normalized key, and `filled` otherwise.
    A day with no refetched rate stays `missing`, unless it was requested and no pair has a row for it, in which case it
    is `market_closed`. Only partitions that gain a rate are rewritten, so a rerun writes nothing.
    """
    raw = warehouse.raw_rates().required()
    missing_keys = find_gap_days(raw.read()).selectExpr(
        *PAIR_COLUMNS, "day AS rate_date"
    )
    parsed, (gaps, dates) = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            read_range_responses(warehouse.spark, landing).drop("payload")
        ),
        lambda: materialize_with_metric(missing_keys, F.collect_set("rate_date")),
    )
    fetched = extract_range_rates(parsed).withColumns(clean_pair_columns())
    stored = raw.read(dates).withColumns(clean_pair_columns())
    candidate_rates = fetched.filter("exchange_rate > 0").join(
        gaps, list(RATE_SHUFFLE_KEY), "left_semi"
    )
    existing_keys = (
        stored.join(gaps, list(RATE_SHUFFLE_KEY), "left_semi")
        .selectExpr(*RATE_KEY, "true AS is_occupied")
        .distinct()
    )
    is_backfilled = F.col("exchange_rate").isNotNull()
    outcome = (
        F.when(is_backfilled & F.col("is_occupied"), "corrected")
        .when(is_backfilled, "filled")
        .when(F.col("is_closed"), "market_closed")
        .otherwise("missing")
    )
    # The market-closed lookup has at most one row per calendar day, so it is safe to broadcast.
    classified_gaps = (
        gaps.join(
            last_per_key(
                candidate_rates,
                RATE_SHUFFLE_KEY,
                ["loaded_at", "response_id", "exchange_rate"],
            ),
            list(RATE_SHUFFLE_KEY),
            "left",
        )
        .join(existing_keys, list(RATE_SHUFFLE_KEY), "left")
        .join(
            F.broadcast(_find_market_closed_days(parsed, stored)), "rate_date", "left"
        )
        .withColumn("outcome", outcome)
    )
    classified_gaps, backfilled_dates = materialize_with_metric(
        classified_gaps, F.collect_set(F.when(is_backfilled, F.col("rate_date")))
    )
    if backfilled_dates:
        backfilled_rates = classified_gaps.filter(is_backfilled).select(
            *raw.schema.names
        )
        normalized_rates = (
            raw.read(backfilled_dates)
            .withColumn("row", F.struct("*"))
            .withColumns(clean_pair_columns())
        )
        unchanged_rates = normalized_rates.join(
            backfilled_rates, list(RATE_SHUFFLE_KEY), "left_anti"
        ).select("row.*")
        warehouse.announce(backfilled_rates)
        raw.replace(
            unchanged_rates.union(
                enforce_primary_key(backfilled_rates, RATE_SHUFFLE_KEY)
            ),
            backfilled_dates,
        )
    return classified_gaps.select(*RATE_KEY, "outcome", "exchange_rate", "response_id")


def _find_market_closed_days(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the days in the requested range of a non-empty response that have no stored or fetched rows."""
    non_empty_responses = parsed.filter(
        "reason IS NULL AND exists(days, day -> size(day.quotes) > 0) AND start_date <= end_date"
    )
    requested_dates = (
        non_empty_responses.select("start_date", "end_date")
        .distinct()
        .selectExpr("explode(sequence(start_date, end_date))")
    )
    quoted_dates = (
        stored.select("rate_date")
        .union(extract_range_rates(parsed).select("rate_date"))
        .distinct()
    )
    return (
        requested_dates.toDF("rate_date")
        .subtract(quoted_dates)
        .withColumn("is_closed", F.lit(True))
    )


def close_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the raw table in `data_dir` from its history responses, and return each gap day's outcome."""
    return backfill_gaps(create_working_copy(spark, data_dir), data_dir)
