"""CLI command handlers. Each returns None on success, or `EXIT_BAD_DATA` if it ran but the data failed validation."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratemill.cli.catalog import REPORTS, STREAMS, InputTables
from ratemill.domain import ACCEPTED_BASES
from ratemill.ingest.currency_list import load_currencies, merge_edition, read_csv_lines
from ratemill.plans.backfill import import_rates, run_backfill
from ratemill.plans.bootstrap import run_bootstrap
from ratemill.plans.build import (
    build_from_warehouse,
    read_published_tables,
    rebuild_marts,
    register_views,
)
from ratemill.plans.compare import compare_marts
from ratemill.plans.corrections import merge_corrections
from ratemill.plans.daily_load import run_daily_load, run_new_loads
from ratemill.plans.daily_refresh import run_daily_refresh
from ratemill.plans.export import export_marts
from ratemill.plans.gaps import backfill_gaps
from ratemill.plans.incremental import purge_and_refresh, refresh_marts
from ratemill.plans.purge import purge_base
from ratemill.plans.repair import repair_raw_table
from ratemill.quality.profile import document_tables
from ratemill.quality.suite import run_suite, store_failing_rows, store_failing_values
from ratemill.reports.charts import ChartRequest, build_trend_chart
from ratemill.sources.csv_files import write_csv
from ratemill.sources.inputs import read_source
from ratemill.sources.warehouse import Warehouse, namespace

Command = Callable[[Warehouse, Namespace], int | None]

# Distinct from exit codes 1 (crash) and 2 (usage error), so a scheduler can tell that a retry will not help.
EXIT_BAD_DATA = 3

_PREVIEW_ROWS = 25


def bootstrap(warehouse: Warehouse, args: Namespace) -> int | None:
    """Set up a warehouse: load the history and the currency list, build and test the dev marts, and export them."""
    lines_df = read_csv_lines(warehouse.spark, args.csv)
    report = run_bootstrap(warehouse, args.landing, lines_df, args.folder)
    for node in report.nodes:
        print(f"{node.node}: {node.status}")
    for mart in report.exports:
        print(f"{mart.source_namespace}.{mart.table_name}: {mart.row_count} rows")
    return None if report.passed else EXIT_BAD_DATA


def take_over(warehouse: Warehouse, args: Namespace) -> None:
    """Import the raw_fx_rates table from another system."""
    imported_df = import_rates(
        warehouse, read_source(warehouse.spark, args.landing, "raw_fx_rates")
    )
    print(f"{imported_df.count()} rows imported")


def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load history responses without overwriting existing rates."""
    report = run_backfill(warehouse, args.landing)
    _preview(report.inserted_per_base.orderBy("base_currency"))
    print(f"{report.inserted_rows} rows inserted, {report.total_rows} stored")


def load(warehouse: Warehouse, args: Namespace) -> int | None:
    """Load new daily runs, overwriting each affected date in full."""
    if args.date or args.all:
        report = run_daily_load(warehouse, args.landing, args.date)
    else:
        report = run_new_loads(warehouse, args.landing)
    for day, row_count in report.rows_per_date.items():
        print(f"{day}: {row_count} rows")
    return EXIT_BAD_DATA if report.is_refused else None


def daily(warehouse: Warehouse, args: Namespace) -> int | None:
    """Run the weekday job: load, rebuild the marts, test them and signal success."""
    report = run_daily_refresh(
        warehouse,
        args.landing,
        requested_date=args.date,
        target=args.target,
        currency_file=args.currencies,
        retry_delay=args.retry_delay,
        incremental=args.incremental,
        reload_all=args.all,
    )
    print(f"Runs by outcome: {report.load.runs_per_outcome}")
    print(
        f"Success notice: {report.notice}"
        if report.notice
        else f"Failed tests: {', '.join(report.tests.failed)}"
    )
    return None if report.notice else EXIT_BAD_DATA


def merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert fetched rows and their later corrections into the raw table."""
    merged_df = merge_corrections(
        warehouse, read_source(warehouse.spark, args.landing, "incoming_rates")
    )
    _preview_counts(merged_df, "merge_action")


def purge(warehouse: Warehouse, args: Namespace) -> None:
    """Delete a base currency from the raw table, and audit the remaining rows."""
    base, target = args.base, args.refresh
    audit_df = (
        purge_and_refresh(warehouse, base, target)
        if target
        else purge_base(warehouse, base)
    )
    _preview(
        warehouse.store("audit", "bases", audit_df).orderBy(
            "row_count", ascending=False
        )
    )


def mend(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill missing weekdays and replace invalid rates from refetched history responses."""
    _preview_counts(
        warehouse.store(
            "audit", "gap_outcomes", backfill_gaps(warehouse, args.landing)
        ),
        "outcome",
    )


def repair(warehouse: Warehouse, args: Namespace) -> None:
    """Normalize currency codes in the raw table, and quarantine duplicate and invalid rates."""
    _preview_counts(
        repair_raw_table(warehouse, ACCEPTED_BASES if args.accepted_only else ()),
        "reason",
    )


def currencies(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the currency list from a CSV file."""
    lines_df = read_csv_lines(warehouse.spark, args.csv)
    if args.merge:
        _preview_counts(
            merge_edition(warehouse, warehouse.currency_list().read(), lines_df),
            "change_type",
        )
    else:
        print(f"{load_currencies(warehouse, lines_df).count()} currencies loaded")


def build(warehouse: Warehouse, args: Namespace) -> int | None:
    """Build the marts, and publish those that pass their tests."""
    if args.untested:
        rebuild_marts(warehouse, args.target)
        return None
    nodes = build_from_warehouse(warehouse, args.target)
    for node in nodes:
        print(f"{node.node}: {node.status}")
    return None if all(node.status == "passed" for node in nodes) else EXIT_BAD_DATA


def refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally refresh existing marts from the raw table."""
    refresh_marts(warehouse, args.target)


def test(warehouse: Warehouse, args: Namespace) -> int | None:
    """Run the 22 data tests on the published tables."""
    tables = read_published_tables(warehouse, args.target)
    suite_result = run_suite(warehouse, tables)
    _preview(
        suite_result.results.orderBy("passed", "table_name", "column_name", "test_name")
    )
    if args.store_failures:
        store_failing_values(warehouse, tables)
        store_failing_rows(warehouse, tables)
    return None if suite_result.passed else EXIT_BAD_DATA


def compare(warehouse: Warehouse, args: Namespace) -> int | None:
    """List the mart rows that differ between two namespaces."""
    comparison = compare_marts(warehouse, args.dev, args.prod)
    _preview(comparison.differences)
    print(f"Keys that differ: {comparison.keys_per_mart or 'none'}")
    return EXIT_BAD_DATA if comparison.differs else None


def document(warehouse: Warehouse, args: Namespace) -> None:
    """Store column profiles for the published tables, and the lineage of each model."""
    tables = read_published_tables(warehouse, args.target)
    tables["currency_meta"] = warehouse.currency_list().read().drop("line_id")
    _preview(document_tables(warehouse, tables).orderBy("table_name", "column_name"))


def trend(warehouse: Warehouse, args: Namespace) -> None:
    """Chart the rate and 30-day average of the given pairs over a date range."""
    requests = [ChartRequest(*pair, args.start, args.end) for pair in args.pairs]
    chart_df = build_trend_chart(
        warehouse.raw_rates().required().read(), requests
    ).orderBy("currency_pair", "rate_date")
    _show_or_export(chart_df, args.csv, "trend")


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the three marts as CSV."""
    for mart in export_marts(warehouse, args.folder, args.namespaces):
        print(f"{mart.source_namespace}.{mart.table_name}: {mart.row_count} rows")


def report(warehouse: Warehouse, args: Namespace) -> None:
    """Compute a report from the stored tables, and write it to the target's reports namespace."""
    report_df = REPORTS[args.name](InputTables(warehouse, args.landing, args.target))
    stored_df = warehouse.store(namespace(args.target, "reports"), args.name, report_df)
    _preview(stored_df)
    if args.csv:
        print(f"Exported to {write_csv(stored_df, args.csv, args.name)}")


def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Query the stored tables in Spark SQL. Each is named <namespace>_<table>, and SHOW VIEWS lists them."""
    register_views(warehouse)
    _show_or_export(warehouse.spark.sql(args.query), args.csv, "query")


def stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that updates a live table from the landing folder."""
    job = STREAMS[args.name](InputTables(warehouse, args.landing))
    job.start(args.every).awaitTermination()
    _preview(job.result())


def superseded(warehouse: Warehouse, _args: Namespace) -> None:
    """List paths written by earlier runs that no table references any more. Nothing is deleted."""
    for path in warehouse.superseded():
        print(path)


def _show_or_export(df: DataFrame, output_dir: str | None, name: str) -> None:
    if output_dir:
        print(f"Exported to {write_csv(df, output_dir, name)}")
    else:
        _preview(df)


def _preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=40)


def _preview_counts(df: DataFrame, col_name: str) -> None:
    _preview(df.groupBy(col_name).count().orderBy(col_name))
