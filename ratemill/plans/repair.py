"""Repair the raw table so that its keys stay unique after staging and the build passes its data tests."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY, PAIR_COLUMNS
from ratemill.functions.rates import clean_code, clean_pair_columns, is_misspelled
from ratemill.ingest.feed import rejection_reason
from ratemill.sources import schemas
from ratemill.sources.scratch import materialize, materialize_with_metric
from ratemill.sources.warehouse import Warehouse, create_working_copy

log = logging.getLogger(__name__)

_CLEAN_KEY = ["clean_target", "clean_base", "rate_date"]


def with_removal_reason(raw: DataFrame, validation_error: Column) -> DataFrame:
    """Add a removal `reason` column: the row's `validation_error` if not null, or `superseded` for a duplicate.

    Among valid rows with the same normalized key, the most recently loaded is kept, with ties going to the highest rate.
    """
    sort_order = (
        "reason",
        F.desc("loaded_at"),
        F.desc("exchange_rate"),
        is_misspelled(),
        *PAIR_COLUMNS,
    )
    dedup_window = Window.partitionBy(
        *map(clean_code, PAIR_SHUFFLE_KEY), "rate_date"
    ).orderBy(*sort_order)
    superseded = F.when(F.row_number().over(dedup_window) > 1, "superseded")
    return raw.withColumn("reason", validation_error).withColumn(
        "reason", F.coalesce("reason", superseded)
    )


def repair_raw_table(warehouse: Warehouse, only_bases: Sequence[str] = ()) -> DataFrame:
    """Normalize currency codes, deduplicate to one valid rate per key, and return the removed rows with their reason.

    Rows are quarantined before they are deleted, so an interruption loses no data. Only keys with an invalid or
    unnormalized row are evaluated, and only their partitions are rewritten. With `only_bases`, rates for all other
    bases are also removed, with reason `other_base`.
    """
    raw = warehouse.raw_rates().required()
    quarantine = warehouse.table(
        "quarantine", "raw_fx_rates", f"{schemas.RATES_SCHEMA}, reason string"
    )
    validation_error = rejection_reason()
    if only_bases:
        validation_error = F.coalesce(
            validation_error,
            F.when(~clean_code("base_currency").isin(*only_bases), "other_base"),
        )
    invalid_rows = raw.read().filter(is_misspelled() | validation_error.isNotNull())
    affected_keys, dates = materialize_with_metric(
        _with_clean_key(invalid_rows).select(*_CLEAN_KEY), F.collect_set("rate_date")
    )
    stored_rows = _with_clean_key(raw.read(dates))
    affected_rows = stored_rows.join(affected_keys, _CLEAN_KEY, "left_semi").select(
        *raw.schema.names
    )
    classified_rows = materialize(with_removal_reason(affected_rows, validation_error))
    removed_rows = classified_rows.filter(F.col("reason").isNotNull())
    if dates:
        quarantine.append(quarantine.unknown(removed_rows, raw.schema.names))
        unchanged_rows = stored_rows.join(
            affected_keys, _CLEAN_KEY, "left_anti"
        ).select(*raw.schema.names)
        repaired_rows = (
            classified_rows.filter(F.col("reason").isNull())
            .withColumns(clean_pair_columns())
            .drop("reason")
        )
        warehouse.announce(classified_rows)
        raw.replace(unchanged_rows.unionByName(repaired_rows), dates)
    log.info("Repaired the rates of %d dates", len(dates))
    return removed_rows


def _with_clean_key(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "clean_target": clean_code("target_currency"),
            "clean_base": clean_code("base_currency"),
        }
    )


def repair_raw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the raw table in `data_dir`, and return the resulting table."""
    warehouse = create_working_copy(spark, data_dir)
    repair_raw_table(warehouse)
    return warehouse.raw_rates().read()
