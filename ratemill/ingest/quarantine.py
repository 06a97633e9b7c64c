"""Quarantine invalid records with their rejection reason, so they can be repaired or refetched."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratemill.ingest.feed import get_accepted_fetches, get_rejected_fetches
from ratemill.ingest.responses import (
    read_daily_responses,
    read_range_responses,
    get_invalid_responses,
)
from ratemill.session import run_concurrently
from ratemill.sources import schemas
from ratemill.sources.inputs import read_source
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The rows written to the accepted and quarantine tables for one batch of fetched rates."""

    accepted: DataFrame
    rejected: DataFrame
    rejected_per_reason: dict[str, int]


def quarantine_responses(warehouse: Warehouse, invalid_df: DataFrame) -> DataFrame:
    """Append invalid responses that are not already quarantined, and return the appended rows."""
    table = warehouse.table("quarantine", "responses", invalid_df.schema)
    return table.append(table.unknown(invalid_df, ["payload_kind", "response_id"]))


def quarantine_fetches(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Append a batch's rejected rows to the quarantine table, and return the appended rows.

    Each row is stored as many times as its highest count in any single batch. Earlier batches and duplicates within a
    batch are therefore preserved, and replaying a batch is idempotent.
    """
    table = warehouse.table(
        "quarantine", "incoming_rates", f"{schemas.RATES_SCHEMA}, reason string"
    )
    return table.append(table.surplus(get_rejected_fetches(incoming_df)))


def validate_and_store_fetches(
    warehouse: Warehouse, incoming_df: DataFrame
) -> ValidationResult:
    """Append a batch's accepted and rejected rows to separate tables, and count the new rejections by reason."""
    table = warehouse.table(
        "raw", "accepted_rates", schemas.RATES_SCHEMA, dated_by="loaded_at"
    )
    accepted_df, rejected_df = run_concurrently(
        warehouse.spark,
        lambda: table.append(table.surplus(get_accepted_fetches(incoming_df))),
        lambda: quarantine_fetches(warehouse, incoming_df),
    )
    counts_by_reason = dict(sorted(rejected_df.groupBy("reason").count().collect()))
    log.info("Fetched rows quarantined, by reason: %s", counts_by_reason)
    return ValidationResult(accepted_df, rejected_df, counts_by_reason)


def incoming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the fetched rows in `data_dir`, and return the rejected rows with their reasons."""
    return validate_and_store_fetches(
        create_scratch_warehouse(spark), read_source(spark, data_dir, "incoming_rates")
    ).rejected


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid history and daily responses in `data_dir` with their payloads, and return a summary."""
    invalid_range_df = get_invalid_responses(
        read_range_responses(spark, data_dir), "range"
    )
    invalid_daily_df = get_invalid_responses(
        read_daily_responses(spark, data_dir), "daily"
    )
    quarantined_df = quarantine_responses(
        create_scratch_warehouse(spark), invalid_range_df.unionByName(invalid_daily_df)
    )
    return quarantined_df.drop("fetched_at", "payload")
