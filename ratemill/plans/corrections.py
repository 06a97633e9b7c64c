"""Upsert fetched rates into the raw table, inserting new keys and applying later corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RATE_SHUFFLE_KEY, RATE_KEY
from ratemill.ingest.feed import get_accepted_fetches, get_daily_closes
from ratemill.ingest.quarantine import quarantine_fetches
from ratemill.operators.sieve import split_by_key_bitmap, exclude_keys
from ratemill.session import run_concurrently
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize_with_metric
from ratemill.sources.tables import collect_distinct_dates
from ratemill.sources.warehouse import Warehouse, create_working_copy


def merge_rates(stored_df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Upsert the latest fetch per key into the stored rates, setting `merge_action` to inserted, updated or kept.

    A stored rate is updated only if the fetch has a later `loaded_at` and a different rate.
    """
    source_df = get_daily_closes(fetches).selectExpr(
        *RATE_KEY, "struct(exchange_rate, loaded_at) AS fetched"
    )
    target_df = stored_df.selectExpr(
        *RATE_KEY, "struct(exchange_rate, loaded_at) AS held"
    )
    is_correction = F.expr(
        "fetched.loaded_at > held.loaded_at AND fetched.exchange_rate <> held.exchange_rate"
    )
    merge_action = (
        F.when(F.col("held").isNull(), "inserted")
        .when(is_correction, "updated")
        .otherwise("kept")
    )
    return (
        target_df.join(source_df, list(RATE_SHUFFLE_KEY), "full")
        .withColumn("merge_action", merge_action)
        .withColumn("winner", F.expr("if(merge_action = 'kept', held, fetched)"))
        .select(*RATE_KEY, "winner.*", "merge_action")
    )


def merge_corrections(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Upsert fetched rows into the raw table and return the full table with each row's `merge_action`.

    Invalid rows are quarantined. Inserted and updated keys are recorded in the change log for the marts, and only their
    partitions are rewritten. A bitmap pre-filter keeps most stored rates out of each join.
    """
    raw_table = warehouse.raw_rates()
    fetches = get_accepted_fetches(incoming_df)

    def upsert() -> DataFrame:
        candidate_df, _ = split_by_key_bitmap(
            raw_table.read(collect_distinct_dates(fetches, "rate_date")), fetches
        )
        merged_df = merge_rates(candidate_df, fetches)
        changes, changed_dates = materialize_with_metric(
            merged_df.filter("merge_action <> 'kept'"), F.collect_set("rate_date")
        )
        if changed_dates:
            warehouse.announce(changes)
            raw_table.merge(
                changes.drop("merge_action"),
                lambda stored, updates: exclude_keys(stored, updates).unionByName(
                    updates
                ),
            )
        unchanged_df = exclude_keys(raw_table.read(), changes)
        return changes.unionByName(
            unchanged_df.withColumn("merge_action", F.lit("kept"))
        )

    merged_df, _ = run_concurrently(
        warehouse.spark, upsert, lambda: quarantine_fetches(warehouse, incoming_df)
    )
    return merged_df


def merge_rate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming rates in `data_dir` into a working copy of its raw table and return the merged table."""
    return merge_corrections(
        create_working_copy(spark, data_dir),
        read_source(spark, data_dir, "incoming_rates"),
    )
