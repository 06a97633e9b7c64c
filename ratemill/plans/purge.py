"""Delete a retired base currency from the raw table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RETIRED_BASE
from ratemill.sources.tables import (
    create_concurrent_writer_session,
    collect_distinct_dates,
)
from ratemill.sources.warehouse import Warehouse, create_working_copy

log = logging.getLogger(__name__)


def purge_base(warehouse: Warehouse, base: str) -> DataFrame:
    """Delete the rows whose base currency exactly matches `base`, and return the remaining row counts per base.

    Only partitions that contain matching rows are rewritten, so a rerun writes nothing.
    """
    raw = warehouse.raw_rates().required()
    is_retired = F.col("base_currency").eqNullSafe(base)
    dates = collect_distinct_dates(raw.read().filter(is_retired), "rate_date")
    if dates:
        warehouse.announce(raw.read(dates).filter(is_retired))
        source = Warehouse(
            create_concurrent_writer_session(warehouse.spark),
            warehouse.root,
            warehouse.grain,
        ).raw_rates()
        raw.replace(source.read(dates).filter(~is_retired), dates, scanned=True)
    log.info("Deleted base %r from %d dates", base, len(dates))
    return count_rows_by_base(warehouse.raw_rates().read())


def count_rows_by_base(raw: DataFrame) -> DataFrame:
    """Count the rows per base currency, without normalizing the codes, and add the table's total row count."""
    counts_per_base = raw.groupBy("base_currency").agg(F.count("*").alias("row_count"))
    return counts_per_base.withColumn("total_rows", raw.select(F.count("*")).scalar())


def purge_retired_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete base GBP from a copy of the raw table in `data_dir`, and return the remaining row counts."""
    return purge_base(create_working_copy(spark, data_dir), RETIRED_BASE)
