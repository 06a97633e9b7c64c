"""Load audits: run outcomes, raw-to-staging row counts and reconciliation of refetched rates with stored rates."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import ACCEPTED_BASES, PAIR_SHUFFLE_KEY, RATE_SHUFFLE_KEY, RATE_KEY
from ratemill.functions.rates import clean_pair_columns, is_misspelled
from ratemill.ingest.responses import (
    extract_range_rates,
    read_daily_responses,
    read_range_responses,
)
from ratemill.models.staging import is_staged
from ratemill.operators.extremes import last_per_key
from ratemill.operators.spread import spread
from ratemill.sources.inputs import read_source


def summarize_run_days(parsed: DataFrame) -> DataFrame:
    """Aggregate parsed daily responses to one row per run and response date.

    Responses without rows have a null `rate_date`. `has_all_bases` is true if every accepted base returned rows.
    """
    day = F.get("days", 0)
    rate_rows = F.when(F.col("reason").isNull(), F.size(day.quotes)).otherwise(0)
    has_all_bases = reduce(
        operator.and_,
        [F.bool_or(F.col("base_currency") == base) for base in ACCEPTED_BASES],
    )
    return parsed.groupBy(
        "run_id", F.when(rate_rows > 0, day.rate_date).alias("rate_date")
    ).agg(
        F.count("*").alias("responses"),
        F.count("reason").alias("unusable"),
        F.count_if(F.col("reason") == "no_data").alias("no_data"),
        F.sum(rate_rows).alias("rate_rows"),
        has_all_bases.alias("has_all_bases"),
    )


def audit_runs(runs: DataFrame, run_days: DataFrame) -> DataFrame:
    """Return one row per run with its counts and `outcome`: failed, no_data, incomplete, other_date or complete."""
    count_columns = ["responses", "unusable", "no_data", "rate_rows"]
    totals = run_days.groupBy("run_id").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        F.max("rate_date").alias("answered_date"),
        F.max_by("has_all_bases", "rate_date").alias("has_all_bases"),
    )
    outcome = (
        F.when(F.col("unusable") > F.col("no_data"), "failed")
        .when(F.col("no_data") > 0, "no_data")
        .when(~F.col("has_all_bases").eqNullSafe(True), "incomplete")
        .when(F.col("answered_date") != F.col("requested_date"), "other_date")
        .otherwise("complete")
    )
    output_columns = (
        "run_id",
        "requested_date",
        "attempt",
        "responses",
        "unusable",
        "rate_rows",
        "answered_date",
    )
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, count_columns)
        .select(*output_columns, outcome.alias("outcome"))
    )


def count_loaded_rows(raw: DataFrame) -> DataFrame:
    """Count the raw rows per date, and how many of them staging drops, keeps and normalizes.

    Rows are grouped by pair only after repartitioning. Partial aggregation before the shuffle would make each task
    hold state for every row in the files it scans.
    """
    passes_staging = is_staged()
    total_rows = raw.count()
    flagged_rows = raw.withColumns(
        {"is_staged": passes_staging, "is_respelled": passes_staging & is_misspelled()}
    )
    per_key = spread(
        flagged_rows.withColumns(clean_pair_columns()), PAIR_SHUFFLE_KEY, total_rows
    ).groupBy(*RATE_SHUFFLE_KEY)
    per_key = per_key.agg(
        F.count("*").alias("raw_rows"),
        F.count_if("is_staged").alias("staged_rows"),
        F.count_if("is_respelled").alias("respelled_rows"),
        F.max("loaded_at").alias("loaded_at"),
    )
    is_staged_pair = F.expr(
        "staged_rows > 0 AND base_currency IS NOT NULL AND target_currency IS NOT NULL"
    )
    per_date = per_key.groupBy("rate_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        (F.sum("raw_rows") - F.sum("staged_rows")).alias("dropped_rows"),
        F.sum("staged_rows").alias("staged_rows"),
        F.sum("respelled_rows").alias("respelled_rows"),
        F.count_if(is_staged_pair).alias("distinct_pairs"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_date.withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def reconcile_rates(fetched: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the refetched rates that are `missing` from the raw table or whose stored rate `differs`.

    A backfill never updates a stored rate, so upstream revisions would otherwise go unnoticed.
    """
    latest_rates = last_per_key(fetched, RATE_SHUFFLE_KEY, ["loaded_at", "response_id"])
    stored_rates = raw.select(*RATE_KEY, F.col("exchange_rate").alias("stored_rate"))
    finding = F.when(F.col("stored_rate").isNull(), "missing").otherwise("differs")
    return (
        latest_rates.withColumnRenamed("exchange_rate", "fetched_rate")
        .join(stored_rates, list(RATE_SHUFFLE_KEY), "left")
        .filter(~F.col("fetched_rate").eqNullSafe(F.col("stored_rate")))
        .select(
            *RATE_KEY,
            finding.alias("finding"),
            "fetched_rate",
            "stored_rate",
            "response_id",
        )
    )


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and outcome of every daily run in `data_dir`."""
    return audit_runs(
        read_source(spark, data_dir, "load_runs"),
        summarize_run_days(read_daily_responses(spark, data_dir)),
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts per date for the raw table in `data_dir`."""
    return count_loaded_rows(read_source(spark, data_dir, "raw_fx_rates"))


def payload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the history responses and the raw table in `data_dir`."""
    return reconcile_rates(
        extract_range_rates(read_range_responses(spark, data_dir)),
        read_source(spark, data_dir, "raw_fx_rates"),
    )
