"""Insert-only historical backfill: add missing rates without updating existing ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RATE_SHUFFLE_KEY
from ratemill.functions.rates import clean_pair_columns
from ratemill.ingest.quarantine import quarantine_responses
from ratemill.ingest.responses import (
    extract_range_rates,
    read_range_responses,
    get_invalid_responses,
)
from ratemill.operators.constraints import enforce_primary_key
from ratemill.operators.extremes import first_per_key
from ratemill.session import run_concurrently
from ratemill.sources.scratch import materialize
from ratemill.sources.warehouse import Warehouse, create_working_copy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Counts of the rows actually inserted, as opposed to fetched, and the table's row count after the backfill."""

    inserted_per_base: DataFrame
    inserted_rows: int
    total_rows: int


def import_rates(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Import rates from an external raw table and return the newly inserted rows.

    A duplicate key or a null in the new rows fails the job and leaves the stored table unchanged.
    """
    return _insert_rates(
        warehouse, warehouse.raw_rates().unknown(rates, RATE_SHUFFLE_KEY)
    )


def run_backfill(
    warehouse: Warehouse, landing: str, clean_codes: bool = False
) -> BackfillReport:
    """Load historical responses from the landing directory into the raw table, creating it if it does not exist.

    New rows are deduplicated by key, keeping the earliest fetch and breaking ties by highest rate. Currency codes are
    stored as received unless `clean_codes` is set. The load is idempotent and does not rewrite existing files.
    """
    spark = warehouse.spark
    responses_df = materialize(read_range_responses(spark, landing))
    fetched_df = extract_range_rates(responses_df).withColumns(
        clean_pair_columns() if clean_codes else {}
    )
    new_df = (
        warehouse.raw_rates()
        .unknown(fetched_df, RATE_SHUFFLE_KEY)
        .withColumn("lowness", -F.col("exchange_rate"))
    )
    deduped_df = first_per_key(
        new_df, RATE_SHUFFLE_KEY, ["loaded_at", "response_id", "lowness"]
    )
    inserted_df, _ = run_concurrently(
        spark,
        lambda: _insert_rates(warehouse, deduped_df),
        lambda: quarantine_responses(
            warehouse, get_invalid_responses(responses_df, "range")
        ),
    )
    counts_per_base = inserted_df.groupBy("base_currency").agg(
        F.count("*").alias("inserted_rows")
    )
    count_actions = (inserted_df.count, warehouse.raw_rates().read().count)
    report = BackfillReport(
        *run_concurrently(spark, lambda: materialize(counts_per_base), *count_actions)
    )
    warehouse.store("audit", "backfill", report.inserted_per_base)
    log.info(
        "Backfill inserted %d rows; the raw table holds %d",
        report.inserted_rows,
        report.total_rows,
    )
    return report


def _insert_rates(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    warehouse.announce(rates)
    return warehouse.raw_rates().append(enforce_primary_key(rates, RATE_SHUFFLE_KEY))


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a working copy of the raw table in `data_dir` and return the resulting table."""
    warehouse = create_working_copy(spark, data_dir)
    run_backfill(warehouse, data_dir)
    return warehouse.raw_rates().read()
