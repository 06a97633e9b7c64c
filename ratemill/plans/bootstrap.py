"""Bootstrap a new warehouse and publish its tables for external tools."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.domain import RETIRED_BASE
from ratemill.functions.numeric import is_finite
from ratemill.ingest.currency_list import load_currencies
from ratemill.plans.backfill import BackfillReport, run_backfill
from ratemill.plans.build import NodeResult, build_from_warehouse, rebuild_marts
from ratemill.plans.daily_load import run_daily_load
from ratemill.plans.export import Export, export_marts
from ratemill.plans.purge import purge_base
from ratemill.session import run_concurrently
from ratemill.sources.csv_files import read_csv
from ratemill.sources.inputs import read_source
from ratemill.sources.schemas import MART_SCHEMAS
from ratemill.sources.scratch import materialize, create_scratch_dir
from ratemill.sources.warehouse import (
    Warehouse,
    copy_currency_list,
    namespace,
    create_scratch_warehouse,
    create_working_copy,
)

# SQL expressions for each published table: the month to group by, and the rate to sum as a control total.
_READ_BACK_COLUMNS = {
    "raw_fx_rates": ("trunc(rate_date, 'month')", "exchange_rate"),
    "fct_exchange_rates": ("rate_month", "exchange_rate"),
    "dim_currencies": ("date(NULL)", "double(NULL)"),
    "kpi_monthly_summary": ("rate_month", "avg_rate"),
}


@dataclass(frozen=True)
class BootstrapReport:
    """The backfill report, per-model build results and exports of a bootstrap run."""

    backfill: BackfillReport
    nodes: list[NodeResult]
    exports: list[Export]

    @property
    def passed(self) -> bool:
        return all(node.status == "passed" for node in self.nodes)


def run_bootstrap(
    warehouse: Warehouse, landing_dir: str, currency_lines: DataFrame, export_dir: str
) -> BootstrapReport:
    """Load historical rates and the currency list, build and test the dev marts, and export those that pass.

    Currency codes are normalized on ingest and the list is deduplicated to the last line per code, so keys are unique
    from the start. Every step is idempotent, so the job can safely be rerun.
    """
    backfill_report, _ = run_concurrently(
        warehouse.spark,
        lambda: run_backfill(warehouse, landing_dir, clean_codes=True),
        lambda: load_currencies(warehouse, currency_lines, one_per_code=True),
    )
    node_results = build_from_warehouse(warehouse, "dev")
    return BootstrapReport(
        backfill_report,
        node_results,
        export_marts(warehouse, export_dir, [namespace("dev", "marts")]),
    )


def summarize_written_tables(warehouse: Warehouse, target: str) -> DataFrame:
    """Return monthly row counts and finite-rate sums for the raw table and marts, read directly from Parquet."""
    tables = {
        name: warehouse.mart(namespace(target, "marts"), name) for name in MART_SCHEMAS
    }
    tables["raw_fx_rates"] = warehouse.raw_rates()

    def read_table_files(name: str) -> DataFrame:
        month_expr, rate_expr = _READ_BACK_COLUMNS[name]
        df = warehouse.spark.read.schema(tables[name].schema).parquet(tables[name].path)
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"{month_expr} AS rate_month",
            f"{rate_expr} AS rate",
        )

    by_month = reduce(DataFrame.union, map(read_table_files, tables)).groupBy(
        "table_name", "rate_month"
    )
    finite_rate = F.when(is_finite(F.col("rate")), F.col("rate"))
    return by_month.agg(
        F.count("*").alias("row_count"), F.sum(finite_rate).alias("rate_sum")
    )


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from `data_dir` and return the exported summary with target currency names and regions."""
    warehouse = create_scratch_warehouse(spark)
    export_dir = create_scratch_dir(spark, "export")
    report = run_bootstrap(
        warehouse,
        data_dir,
        read_source(spark, data_dir, "currency_csv_lines"),
        export_dir,
    )

    def read_export(name: str) -> DataFrame:
        schema = MART_SCHEMAS[name]
        return (
            read_csv(spark, f"{export_dir}/{name}", schema)
            if report.passed
            else spark.createDataFrame([], schema)
        )

    summary_df = read_export("kpi_monthly_summary")
    dim_exprs = (
        "currency_code AS target_currency",
        "currency_name AS target_name",
        "region AS target_region",
    )
    enriched_df = summary_df.join(
        read_export("dim_currencies").selectExpr(*dim_exprs), "target_currency"
    )
    return enriched_df.select(*summary_df.columns, "target_name", "target_region")


def publish_open_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarize the tables in `data_dir` three times: as given, after the daily load, and after purging GBP."""
    warehouse = create_working_copy(spark, data_dir)
    steps = (
        lambda: copy_currency_list(warehouse, data_dir),
        lambda: run_daily_load(warehouse, data_dir),
        lambda: purge_base(warehouse, RETIRED_BASE),
    )
    summaries = []
    for publish_no, step in enumerate(steps, start=1):
        step()
        rebuild_marts(warehouse, "prod")
        summaries.append(
            materialize(
                summarize_written_tables(warehouse, "prod").select(
                    F.lit(publish_no).alias("publish_no"), "*"
                )
            )
        )
    return reduce(DataFrame.union, summaries)
