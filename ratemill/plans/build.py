"""Build the marts, optionally gating publication on data quality tests."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from ratemill.models.currencies import build_currencies
from ratemill.models.facts import build_facts
from ratemill.models.monthly import build_monthly_summary
from ratemill.models.staging import create_staging_view
from ratemill.operators.checks import run_checks
from ratemill.quality.suite import checks_of
from ratemill.session import run_concurrently
from ratemill.sources.schemas import MART_SCHEMAS
from ratemill.sources.warehouse import TARGETS, Warehouse, namespace

log = logging.getLogger(__name__)

NODES = ("raw_fx_rates", "stg_fx_rates", *MART_SCHEMAS)


class NodeResult(NamedTuple):
    """Build result for one node: passed or failed by its own tests, or skipped if an upstream node did not pass."""

    node: str
    status: str
    row_count: int | None = None
    failed_tests: int | None = None


def rebuild_marts(warehouse: Warehouse, target: str) -> None:
    """Fully rebuild the target's three marts from the stored raw table and currency list, without running tests."""
    marts_namespace = namespace(target, "marts")
    bookmark = warehouse.change_log().bookmark()
    staged_df = create_staging_view(
        warehouse.raw_rates().required().read(), namespace(target, "staging")
    )

    def publish(name: str, df: DataFrame) -> DataFrame:
        return warehouse.mart(marts_namespace, name).replace(df, bookmark=bookmark)

    def publish_facts_and_summary() -> None:
        facts_df = publish("fct_exchange_rates", build_facts(staged_df))
        publish("kpi_monthly_summary", build_monthly_summary(facts_df))

    def publish_currencies() -> None:
        publish(
            "dim_currencies",
            build_currencies(staged_df, warehouse.currency_list().read()),
        )

    run_concurrently(warehouse.spark, publish_facts_and_summary, publish_currencies)


def read_published_tables(warehouse: Warehouse, target: str) -> dict[str, DataFrame]:
    """Return the raw table, its staging view and the target's published marts, keyed by name."""
    tables = {"raw_fx_rates": warehouse.raw_rates()}
    tables.update(
        {
            name: warehouse.mart(namespace(target, "marts"), name)
            for name in MART_SCHEMAS
        }
    )
    dfs = {name: table.required().read() for name, table in tables.items()}
    return {
        **dfs,
        "stg_fx_rates": create_staging_view(
            dfs["raw_fx_rates"], namespace(target, "staging")
        ),
    }


def register_views(warehouse: Warehouse) -> None:
    """Register temp views for all stored tables and staging models, e.g. prod_marts_fct_exchange_rates."""
    for name, df in warehouse.read_all().items():
        df.createOrReplaceTempView(name)
    for target in TARGETS:
        create_staging_view(warehouse.raw_rates().read(), namespace(target, "staging"))


def build_and_test_models(
    warehouse: Warehouse,
    target: str,
    raw_df: DataFrame,
    currency_list: DataFrame,
    bookmark: int = 0,
) -> list[NodeResult]:
    """Build the models in dependency order and publish only the marts that pass their tests.

    Follows write-audit-publish: each mart is written as a draft, tested and only then published. If it fails or is
    skipped, readers keep the last good version. The dimension and fact tables are independent and can fail separately.
    If `raw_df` is the warehouse's own raw table, passing its latest change number as `bookmark` lets a later refresh
    skip unchanged data.
    """
    results = {node: NodeResult(node, "skipped") for node in NODES}
    staging_namespace = namespace(target, "staging")
    marts_namespace = namespace(target, "marts")

    def validate(node: str, df: DataFrame) -> bool:
        results[node] = _test_node(node, df)
        return results[node].status == "passed"

    def publish_if_valid(node: str, df: DataFrame) -> DataFrame | None:
        draft = warehouse.mart(marts_namespace, node).draft(df, bookmark=bookmark)
        return draft.publish() if validate(node, draft.rows) else draft.swap.discard()

    def publish_facts_and_summary() -> None:
        facts_df = publish_if_valid("fct_exchange_rates", build_facts(staged_df))
        if facts_df is not None:
            publish_if_valid("kpi_monthly_summary", build_monthly_summary(facts_df))

    def publish_currencies() -> None:
        publish_if_valid("dim_currencies", build_currencies(staged_df, currency_list))

    if validate("raw_fx_rates", raw_df):
        staged_df = create_staging_view(raw_df, staging_namespace)
        if validate("stg_fx_rates", staged_df):
            run_concurrently(
                warehouse.spark, publish_facts_and_summary, publish_currencies
            )
    return list(results.values())


def build_from_warehouse(warehouse: Warehouse, target: str) -> list[NodeResult]:
    """Run `build_and_test_models` on the warehouse's own raw table and currency list."""
    bookmark = warehouse.change_log().bookmark()
    raw_df = warehouse.raw_rates().required().read()
    return build_and_test_models(
        warehouse, target, raw_df, warehouse.currency_list().read(), bookmark
    )


def _test_node(node: str, df: DataFrame) -> NodeResult:
    test_results = run_checks({node: (df, checks_of(node))}).collect()
    failed_tests = [
        f"{result.column_name}.{result.test_name}"
        for result in test_results
        if not result.passed
    ]
    if failed_tests:
        log.warning("%s failed %s", node, ", ".join(failed_tests))
    return NodeResult(
        node,
        "failed" if failed_tests else "passed",
        test_results[0].checked_rows,
        len(failed_tests),
    )
