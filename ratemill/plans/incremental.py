"""Incrementally refresh the stored marts from the raw table.

Every job records the keys it changes in the change log, and each mart commits a bookmark of the last applied change
atomically with its rows. A refresh starts from the keys logged after that bookmark. It therefore handles any number of
loads, merges and deletes without diffing tables, is safe to interrupt at any point, and is a no-op when rerun.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import (
    PAIR_SHUFFLE_KEY,
    RATE_SHUFFLE_KEY,
    LONG_WINDOW_ROWS,
    RETIRED_BASE,
)
from ratemill.functions.dates import list_days_in_months, is_in_dates, period_start
from ratemill.models.currencies import build_currencies
from ratemill.models.facts import read_facts, with_fact_columns
from ratemill.models.monthly import (
    SUMMARY_KEY,
    SUMMARY_MEASURES,
    build_monthly_summary,
    read_summary_to_store,
)
from ratemill.models.series import pair_days
from ratemill.models.staging import stage_rates
from ratemill.operators.lookback import (
    get_start_dates,
    mark_affected,
    read_with_lookback,
    recompute_affected_rows,
)
from ratemill.operators.sieve import split_by_key_bitmap, exclude_keys
from ratemill.plans.build import rebuild_marts
from ratemill.plans.corrections import merge_corrections
from ratemill.plans.daily_load import run_daily_load
from ratemill.plans.purge import purge_base
from ratemill.session import run_concurrently
from ratemill.sources.inputs import read_source
from ratemill.sources.schemas import MART_SCHEMAS
from ratemill.sources.scratch import materialize, materialize_with_metric
from ratemill.sources.tables import Table, collect_distinct_dates
from ratemill.sources.warehouse import (
    Warehouse,
    copy_currency_list,
    copy_raw_rates,
    namespace,
    create_scratch_warehouse,
    create_working_copy,
)

_BY_PAIR_MONTH = [*PAIR_SHUFFLE_KEY, "rate_month"]


def refresh_facts(warehouse: Warehouse, target: str) -> DataFrame:
    """Recompute the fact row for each changed pair and date, plus the next 29 rows, and return the changed keys."""
    raw, facts = _get_raw_and_mart_tables(warehouse, target, "fct_exchange_rates")
    changed_keys, last_change = _read_changes_since_bookmark(warehouse, facts)
    if last_change > facts.bookmark():
        rates = read_with_lookback(
            lambda day: stage_rates(raw.read_from(day)),
            get_start_dates(changed_keys),
            LONG_WINDOW_ROWS - 1,
        )
        recompute_affected_rows(
            facts,
            rates.drop("rate_key"),
            changed_keys,
            LONG_WINDOW_ROWS - 1,
            with_fact_columns,
            last_change,
        )
    return changed_keys


def months_to_summarise(
    stored_summary: DataFrame,
    changed_rates: DataFrame,
    changed_months: Collection[date],
) -> DataFrame:
    """Return the pair-months a refresh must read, with `is_affected` flagging the summary rows to recompute.

    `changed_rates` holds all current rates of the changed months. A changed month also affects the first daily change
    of the pair's next month with data, however much later that is, and an affected month needs the last rate of the
    preceding one. Those months are looked up in `stored_summary` to avoid scanning the raw table.
    """
    stored_months = stored_summary.select(
        *PAIR_SHUFFLE_KEY, F.col("rate_month").alias("rate_date")
    )
    current_months = changed_rates.select(
        *PAIR_SHUFFLE_KEY, period_start("rate_date", "month").alias("rate_date")
    ).distinct()
    has_changed = is_in_dates("rate_date", changed_months)
    flagged_months = mark_affected(
        stored_months.filter(~has_changed).union(current_months),
        stored_months.filter(has_changed).union(current_months),
        depth=1,
    )
    return (
        flagged_months.withColumn("leads_in", F.lead("is_affected").over(pair_days()))
        .filter("is_affected OR leads_in")
        .selectExpr(*PAIR_SHUFFLE_KEY, "rate_date AS rate_month", "is_affected")
    )


def diff_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserted and updated rows of `new` and the deleted keys of `old`, labeled with `change_type`."""
    measures = F.struct(*SUMMARY_MEASURES)
    old_measures = old.select(*SUMMARY_KEY, measures.alias("before"))
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("trading_days").isNull(), "deleted")
        .when(F.col("before") != measures, "updated")
    )
    compared = new.join(old_measures, _BY_PAIR_MONTH, "full").withColumn(
        "change_type", change_type
    )
    return compared.filter(F.col("change_type").isNotNull()).drop("before")


def refresh_monthly_summary(warehouse: Warehouse, target: str) -> DataFrame:
    """Apply raw table changes to the stored monthly summary, and return the summary changes.

    Only the affected months of each pair are computed, and only months with a changed row are rewritten.
    """
    raw, summary = _get_raw_and_mart_tables(warehouse, target, "kpi_monthly_summary")
    changed_keys, last_change = _read_changes_since_bookmark(warehouse, summary)
    old_rows, new_rows = _affected_summary_rows(
        raw,
        summary,
        {
            day.replace(day=1)
            for day in collect_distinct_dates(changed_keys, "rate_date")
        },
    )
    changes = warehouse.store(
        "audit", "summary_changes", diff_summaries(old_rows, new_rows)
    )
    months = collect_distinct_dates(changes, "rate_month")
    unchanged_rows = exclude_keys(summary.read(months), changes, "rate_month")
    upserts = changes.filter("change_type <> 'deleted'").drop("change_type")
    summary.replace(unchanged_rows.unionByName(upserts), months, last_change)
    return changes.select(*SUMMARY_KEY, "change_type", *SUMMARY_MEASURES)


def refresh_marts(warehouse: Warehouse, target: str) -> None:
    """Refresh all three marts of a target. The dimension is fully rebuilt, since it reads only two columns."""
    raw, currencies = _get_raw_and_mart_tables(warehouse, target, "dim_currencies")
    dimension_rows = build_currencies(
        stage_rates(raw.read()), warehouse.currency_list().read()
    )
    run_concurrently(
        warehouse.spark,
        lambda: refresh_facts(warehouse, target),
        lambda: refresh_monthly_summary(warehouse, target),
        lambda: currencies.replace(dimension_rows),
    )


def purge_and_refresh(warehouse: Warehouse, base: str, target: str) -> DataFrame:
    """Delete a base currency from the raw table and a target's marts, and return the remaining raw row counts."""
    audit = purge_base(warehouse, base)
    refresh_marts(warehouse, target)
    return audit


def _get_raw_and_mart_tables(
    warehouse: Warehouse, target: str, mart_name: str
) -> tuple[Table, Table]:
    return (
        warehouse.raw_rates().required(),
        warehouse.mart(namespace(target, "marts"), mart_name, by_month=True).required(),
    )


def _read_changes_since_bookmark(
    warehouse: Warehouse, mart: Table
) -> tuple[DataFrame, int]:
    """Return the keys logged after a mart's bookmark, and the latest change number."""
    change_log = warehouse.change_log()
    last_change = change_log.bookmark()
    return (
        change_log.read()
        .filter(F.col("change_no").between(mart.bookmark() + 1, last_change))
        .select(*RATE_SHUFFLE_KEY),
        last_change,
    )


def _affected_summary_rows(
    raw: Table, summary: Table, changed_months: set[date]
) -> tuple[DataFrame, DataFrame]:
    """Return the stored and recomputed versions of the summary rows that the changed months can affect."""

    def read_staged_rates(months: Collection[date]) -> DataFrame:
        return stage_rates(raw.read(list_days_in_months(months)))

    required_pair_months, months = materialize_with_metric(
        months_to_summarise(
            summary.read(), read_staged_rates(changed_months), changed_months
        ),
        F.collect_set("rate_month"),
    )
    rates = (
        read_staged_rates(months)
        .withColumn("rate_month", period_start("rate_date", "month"))
        .join(required_pair_months, _BY_PAIR_MONTH)
    )
    recomputed_rows = build_monthly_summary(
        with_fact_columns(rates.drop("rate_month")).filter("is_affected")
    )
    stored_rows = summary.read({*months, *changed_months}).join(
        required_pair_months, _BY_PAIR_MONTH, "left"
    )
    return (
        stored_rows.filter(
            F.col("is_affected") | is_in_dates("rate_month", changed_months)
        ),
        recomputed_rows,
    )


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table for `data_dir`, merge the incoming rates and refresh the facts incrementally.

    Returns the refreshed rows of each changed pair, starting at its earliest changed date.
    """
    warehouse, facts = _create_scratch_warehouse_with_mart(
        spark, data_dir, "fct_exchange_rates", read_facts(spark, data_dir)
    )
    merge_corrections(warehouse, read_source(spark, data_dir, "incoming_rates"))
    start_dates = materialize(get_start_dates(refresh_facts(warehouse, "prod")))
    months = F.lit(facts.dates_from(date.min)).cast("array<date>")
    affected_pair_months = start_dates.withColumn(
        "rate_date", F.explode(months)
    ).filter("last_day(rate_date) >= start")
    candidates, _ = split_by_key_bitmap(facts.read(), affected_pair_months)
    return (
        candidates.join(start_dates, list(PAIR_SHUFFLE_KEY))
        .filter("rate_date >= start")
        .select(*facts.schema.names)
    )


def incremental_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly summary for `data_dir`, load the daily runs, refresh the summary and return the changes."""
    warehouse, _ = _create_scratch_warehouse_with_mart(
        spark, data_dir, "kpi_monthly_summary", read_summary_to_store(spark, data_dir)
    )
    run_daily_load(warehouse, data_dir)
    return refresh_monthly_summary(warehouse, "prod")


def refresh_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts for `data_dir`, purge base GBP, and return the refreshed facts with the other marts' row counts."""
    warehouse = create_working_copy(spark, data_dir)
    copy_currency_list(warehouse, data_dir)
    rebuild_marts(warehouse, "prod")
    purge_and_refresh(warehouse, RETIRED_BASE, "prod")
    facts, currencies, summary = (
        warehouse.mart("prod_marts", name).read() for name in MART_SCHEMAS
    )
    row_counts = {"summary_rows": summary.count(), "dimension_rows": currencies.count()}
    return facts.withColumns(
        {
            name: F.lit(row_count).cast("bigint")
            for name, row_count in row_counts.items()
        }
    )


def _create_scratch_warehouse_with_mart(
    spark: SparkSession, data_dir: str, mart_name: str, mart_df: DataFrame
) -> tuple[Warehouse, Table]:
    """Create a scratch warehouse with a copy of the raw table in `data_dir` and one prod mart."""
    warehouse = create_scratch_warehouse(spark)
    mart = warehouse.mart("prod_marts", mart_name, by_month=True)
    run_concurrently(
        spark,
        lambda: copy_raw_rates(warehouse, data_dir),
        lambda: mart.replace(mart_df),
    )
    return warehouse, mart
