"""Shared streaming utilities: the job runner and deduplication for exactly-once aggregation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratemill.functions.dates import period_start
from ratemill.ingest.feed import FETCH_KEY
from ratemill.sources import schemas
from ratemill.sources.scratch import materialize, materialize_with_metric, scratch_scope
from ratemill.sources.tables import Table
from ratemill.sources.warehouse import Warehouse

LIVE_NAMESPACE = "live"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a function that reads the current result.

    Spark replays the last micro-batch after a restart, so `on_batch` must be idempotent.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    on_batch: Callable[[DataFrame], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every `interval` (e.g. "1 minute"), or use `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(self._run_batch)
            .outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(self.warehouse.spark):
            self.on_batch(batch_df)


def get_time_partitioned_table(
    warehouse: Warehouse, name: str, schema: str | StructType, time_column: str
) -> Table:
    """Return a live table partitioned by fetch time. Rebalancing is skipped because a micro-batch spans few days."""
    return Table(
        warehouse.spark,
        f"{warehouse.root}/{LIVE_NAMESPACE}/{name}",
        schema,
        time_column,
        warehouse.grain,
        regroup=False,
    )


def log_and_get_pending_fetches(
    warehouse: Warehouse, name: str, target_table: Table, batch_df: DataFrame
) -> tuple[DataFrame, int]:
    """Append a batch's new distinct rows to a log, and return the logged rows not yet applied to `target_table`.

    Also returns the latest log offset, which must be published as the bookmark of the updated `target_table`. Each row
    is then counted exactly once, even if it is duplicated in the feed, replayed, or logged just before an interruption.
    """
    log_table = get_time_partitioned_table(
        warehouse, f"{name}_log", f"{schemas.RATES_SCHEMA}, entry_no int", "loaded_at"
    )
    log_offset = log_table.bookmark()
    committed_offset = target_table.bookmark()
    appended_df = log_table.append(
        _exclude_logged_rows(log_table, batch_df)
        .distinct()
        .withColumn("entry_no", F.lit(log_offset + 1)),
        log_offset + 1,
    )
    pending_df = (
        appended_df
        if committed_offset == log_offset
        else log_table.read().filter(F.col("entry_no") > committed_offset)
    )
    return pending_df.drop("entry_no"), log_table.bookmark()


def _exclude_logged_rows(log_table: Table, batch_df: DataFrame) -> DataFrame:
    """Drop rows already in the log. Only late rows can match, and while they are few neither side is shuffled."""
    partition_dates = log_table.dates_from(date.min)
    if not partition_dates:
        return batch_df
    is_late = (
        F.col("loaded_at")
        <= log_table.read([max(partition_dates)]).select(F.max("loaded_at")).scalar()
    )
    late_df, late_dates = materialize_with_metric(
        batch_df.filter(is_late), F.collect_set(period_start("loaded_at", "day"))
    )
    duplicates_df = materialize(
        log_table.read(late_dates).join(late_df, list(FETCH_KEY), "left_semi")
    )
    return batch_df.join(duplicates_df, list(FETCH_KEY), "left_anti")
