"""Streaming jobs that load FX rates and monitor API fetch health."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RATE_SHUFFLE_KEY
from ratemill.functions.dates import is_in_dates
from ratemill.ingest.feed import FETCH_ORDER, get_accepted_fetches
from ratemill.ingest.quarantine import quarantine_responses
from ratemill.ingest.responses import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    extract_daily_rates,
    parse_daily_responses,
    get_invalid_responses,
)
from ratemill.operators.extremes import first_per_key, last_per_key
from ratemill.sources import schemas
from ratemill.sources.inputs import read_source, stream_source
from ratemill.sources.scratch import materialize
from ratemill.sources.tables import collect_distinct_dates
from ratemill.sources.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    create_working_copy,
)
from ratemill.streaming.job import LIVE_NAMESPACE, StreamJob, get_time_partitioned_table


def upsert_responses(
    warehouse: Warehouse, responses: DataFrame, read_runs: Callable[[], DataFrame]
) -> StreamJob:
    """Upsert each valid daily response into the raw table, even if other responses in its run failed.

    The row with the latest `loaded_at` is kept. Ties prefer streamed rows over existing ones, then the highest response
    id, which is why the id is stored with the rate. Runs are reloaded for each micro-batch to pick up new ones. A
    response with no matching run yet cannot be assigned a load timestamp and is quarantined as `unknown_run`.
    """
    raw_table = warehouse.raw_rates(note="response_id bigint")
    num_partitions = warehouse.spark.sparkContext.defaultParallelism

    def keep_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return last_per_key(
            existing.unionByName(updates),
            RATE_SHUFFLE_KEY,
            ["loaded_at", "response_id"],
        )

    def process_batch(batch: DataFrame) -> None:
        # Repartition first: a micro-batch is often a single file, and parsing costs far more than the shuffle.
        parsed = materialize(
            parse_daily_responses(batch.repartition(num_partitions, "response_id"))
        )
        runs = materialize(read_runs())
        reason = F.coalesce(
            "reason", F.when(F.col("started_at").isNull(), "unknown_run")
        )
        validated = parsed.join(runs, "run_id", "left").withColumn("reason", reason)
        quarantine_responses(warehouse, get_invalid_responses(validated, "daily"))
        rates = extract_daily_rates(parsed, runs).drop("run_id")
        warehouse.announce(rates)
        raw_table.merge(rates, keep_latest)

    return StreamJob(
        warehouse,
        "payload_upsert",
        responses,
        process_batch,
        warehouse.raw_rates().read,
    )


def insert_new_rates(
    warehouse: Warehouse, incoming: DataFrame, read_raw: Callable[[], DataFrame]
) -> StreamJob:
    """Keep the earliest fetch for each key missing from the raw table. A late-arriving earlier fetch replaces it."""
    table = warehouse.table(
        LIVE_NAMESPACE, "new_rates", schemas.RATES_SCHEMA, dated_by="rate_date"
    )

    def keep_earliest(existing: DataFrame, batch: DataFrame) -> DataFrame:
        raw_rates = read_raw().filter(
            is_in_dates("rate_date", collect_distinct_dates(batch, "rate_date"))
        )
        return first_per_key(
            existing.unionByName(batch), RATE_SHUFFLE_KEY, FETCH_ORDER
        ).join(raw_rates, list(RATE_SHUFFLE_KEY), "left_anti")

    def process_batch(batch: DataFrame) -> None:
        table.merge(batch, keep_earliest)

    return StreamJob(
        warehouse,
        "new_rates",
        get_accepted_fetches(incoming),
        process_batch,
        table.read,
    )


def fetch_health(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Count responses and errors per base currency in 15-minute windows that slide every 5 minutes.

    Windows with an error rate above 10% are flagged as alerts. Counts are kept in Spark's state store, which grows by
    only 288 small rows per base currency per day, so no watermark is needed.
    """
    status = F.col("http_status")
    window_counts = responses.groupBy(
        F.window("fetched_at", "15 minutes", "5 minutes"), "base_currency"
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(status == HTTP_NOT_FOUND).alias("no_data"),
        F.count_if(status.isNull() | ~status.isin(HTTP_OK, HTTP_NOT_FOUND)).alias(
            "errors"
        ),
    )
    health = window_counts.selectExpr(
        "window.start AS window_start",
        "base_currency",
        "responses",
        "no_data",
        "errors",
        "errors * 10 > responses AS is_alert",
    )
    table = get_time_partitioned_table(
        warehouse, "fetch_health", health.schema, "window_start"
    )

    def process_batch(updates: DataFrame) -> None:
        table.upsert(materialize(updates), ["window_start", "base_currency"])

    return StreamJob(
        warehouse,
        "fetch_health",
        health,
        process_batch,
        table.read,
        output_mode="update",
    )


def stream_payload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily responses in `data_dir` into a copy of its raw table and return the final table."""
    responses = stream_source(spark, data_dir, "daily_payloads")
    job = upsert_responses(
        create_working_copy(spark, data_dir),
        responses,
        lambda: read_source(spark, data_dir, "load_runs"),
    )
    return job.catch_up()


def stream_insert_new_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming rates in `data_dir` and return the earliest rate for each key missing from its raw table."""
    incoming = stream_source(spark, data_dir, "incoming_rates")
    raw_rates = read_source(spark, data_dir, "raw_fx_rates")
    return insert_new_rates(
        create_scratch_warehouse(spark), incoming, lambda: raw_rates
    ).catch_up()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily responses in `data_dir` and return the error counts for all windows."""
    return fetch_health(
        create_scratch_warehouse(spark),
        stream_source(spark, data_dir, "daily_payloads"),
    ).catch_up()
