"""Validate landed responses from the rate API and flatten them into rate rows.

Validation is all-or-nothing: one invalid date or rate rejects the whole response. Parsing is row-wise, requires no
shuffle, and never fails on a malformed body.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RATE_KEY
from ratemill.functions.caching import built_once
from ratemill.functions.json_text import (
    deduplicate_map_entries,
    parse_json_object,
    to_iso_date,
)
from ratemill.functions.numeric import is_finite
from ratemill.sources.inputs import read_source, read_repartitioned

# Range responses key rates by date and currency code. Daily responses hold one date, with rates keyed by code.
RANGE_BODY_SCHEMA = "rates map<string, map<string, double>>"
DAILY_BODY_SCHEMA = "date string, rates map<string, double>"

HTTP_OK = 200
HTTP_NOT_FOUND = 404


def parse_range_responses(responses_df: DataFrame) -> DataFrame:
    """Parse history responses, adding a `days` array of rates and a `reason` that is null for valid responses."""
    return _parse_responses(responses_df, RANGE_BODY_SCHEMA, _extract_range_days)


def parse_daily_responses(responses_df: DataFrame) -> DataFrame:
    """Parse single-day responses, adding the same columns as `parse_range_responses`."""
    return _parse_responses(responses_df, DAILY_BODY_SCHEMA, _extract_single_day)


def extract_range_rates(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid history response, date and currency code, with the fetch time as `loaded_at`."""
    return _explode_quotes(parsed_df).select(
        "response_id",
        *RATE_KEY,
        "exchange_rate",
        F.col("fetched_at").alias("loaded_at"),
    )


def extract_daily_rates(parsed_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return one row per valid response of a known run and currency code, with the body's date and run start time."""
    joined_df = parsed_df.join(
        runs_df.select("run_id", F.col("started_at").alias("loaded_at")), "run_id"
    )
    return _explode_quotes(joined_df).select(
        "response_id", "run_id", *RATE_KEY, "exchange_rate", "loaded_at"
    )


def get_invalid_responses(parsed_df: DataFrame, payload_kind: str) -> DataFrame:
    """Return the invalid responses with their rejection reason and original payload."""
    columns = (
        "response_id",
        "base_currency",
        "http_status",
        "reason",
        "fetched_at",
        "payload",
    )
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        F.lit(payload_kind).alias("payload_kind"), *columns
    )


def _extract_range_days(body: Column) -> Column:
    return F.transform(
        deduplicate_map_entries(body.rates),
        lambda entry: _build_day_struct(entry.key, entry.value),
    )


def _extract_single_day(body: Column) -> Column:
    return F.array(_build_day_struct(body.date, body.rates))


def _build_day_struct(date_text: Column, rates: Column) -> Column:
    quotes = deduplicate_map_entries(rates).cast(
        "array<struct<target_currency string, exchange_rate double>>"
    )
    return F.struct(to_iso_date(date_text).alias("rate_date"), quotes.alias("quotes"))


def _parse_responses(
    responses_df: DataFrame, body_schema: str, extract_days: Callable[[Column], Column]
) -> DataFrame:
    body, days, parse_result = _build_parse_expressions(body_schema, extract_days)
    parsed_df = responses_df.withColumn("body", body).withColumn("days", days)
    # The generator blocks predicate pushdown. A filter pushed through a plain projection would reparse every body.
    return parsed_df.select(*responses_df.columns, F.inline(F.array(parse_result)))


@built_once
def _build_parse_expressions(
    body_schema: str, extract_days: Callable[[Column], Column]
) -> tuple[Column, Column, Column]:
    def is_valid_day(day: Column) -> Column:
        return day.rate_date.isNotNull() & F.forall(
            day.quotes, lambda quote: is_finite(quote.exchange_rate)
        )

    def drop_self_pairs(day: Column) -> Column:
        quotes = F.filter(
            day.quotes, lambda quote: quote.target_currency != F.col("base_currency")
        )
        return day.withField("quotes", quotes)

    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status == HTTP_NOT_FOUND, "no_data")
        .when(status != HTTP_OK, "http_error")
        .when(F.col("body").isNull(), "not_json")
        .when(~F.forall("days", is_valid_day).eqNullSafe(True), "bad_content")
    )
    parse_result = F.struct(
        reason.alias("reason"), F.transform("days", drop_self_pairs).alias("days")
    )
    return (
        F.when(status == HTTP_OK, parse_json_object(F.col("payload"), body_schema)),
        extract_days(F.col("body")),
        parse_result,
    )


def _explode_quotes(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.filter(F.col("reason").isNull())
        .select("*", F.inline("days"))
        .select("*", F.inline("quotes"))
    )


def read_range_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read and parse the history responses in `landing_dir`."""
    return parse_range_responses(
        read_repartitioned(spark, landing_dir, "range_payloads", "response_id")
    )


def read_daily_responses(
    spark: SparkSession, landing_dir: str, runs_df: DataFrame | None = None
) -> DataFrame:
    """Read and parse the daily responses in `landing_dir`, filtered to the runs in `runs_df` if given."""
    responses_df = read_repartitioned(
        spark, landing_dir, "daily_payloads", "response_id"
    )
    return parse_daily_responses(
        responses_df
        if runs_df is None
        else responses_df.join(runs_df, "run_id", "left_semi")
    )


def ingest_range_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rate rows from the history responses in `data_dir`."""
    return extract_range_rates(read_range_responses(spark, data_dir))


def ingest_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rate rows from the daily responses in `data_dir`."""
    return extract_daily_rates(
        read_daily_responses(spark, data_dir), read_source(spark, data_dir, "load_runs")
    )
