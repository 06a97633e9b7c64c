"""Tests that every data quality check can fail and that the quality reports identify the affected data."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from ratemill.plans.gaps import backfill_gaps
from ratemill.quality.profile import profile_columns, build_warehouse_catalog
from ratemill.quality.suite import build_model_tables, run_suite, store_failing_rows
from ratemill.quality.upkeep import check_freshness, build_gap_requests
from ratemill.sources import schemas
from ratemill.specs import build_spec_sql
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_daily_rates,
    create_df,
    rates,
    rows_of,
    run_sql,
    write_sources,
)

TESTED_SCHEMAS = {
    "raw_fx_rates": schemas.RATES_SCHEMA,
    "stg_fx_rates": f"{schemas.RATES_SCHEMA}, rate_key string",
    **schemas.MART_SCHEMAS,
}


def create_invalid_df(spark, schema):
    """Create a DataFrame with an all-null row and two identical rows of invalid strings and doubles."""
    columns = [column.split() for column in schema.split(",")]
    invalid_values = {"string": "?", "double": -1.0, "rolling_30d_avg": 5.0}
    invalid_row = tuple(
        invalid_values.get(name, invalid_values.get(data_type))
        for name, data_type in columns
    )
    return create_df(spark, schema, [(None,) * len(columns), invalid_row, invalid_row])


def test_all_22_checks_fail_on_invalid_data(spark, warehouse):
    tables = {
        name: create_invalid_df(spark, schema)
        for name, schema in TESTED_SCHEMAS.items()
    }
    outcome = run_suite(warehouse, tables)
    assert not outcome.passed
    assert len(outcome.failed) == outcome.results.count() == 22
    stored_failures = store_failing_rows(warehouse, tables)
    assert {
        ".".join((name, *row[:2]))
        for name, df in stored_failures.items()
        for row in rows_of(df)
    } == set(outcome.failed)


def test_suite_passes_for_constant_rates_at_rounding_midpoints(spark, warehouse):
    constant_rates = [
        row
        for step in range(40)
        for row in make_daily_rates("EUR", f"P{step}", [(2 * step + 1) * 0.00005] * 35)
    ]
    assert run_suite(
        warehouse,
        build_model_tables(
            rates(spark, constant_rates),
            create_df(spark, schemas.CURRENCY_LIST_SCHEMA, []),
        ),
    ).passed


def test_freshness_counts_weekdays_up_to_due_date(spark):
    latest_day_by_pair = {
        "EUR/A": 13,
        "USD/A": 13,
        "USD/B": 10,
        "INR/A": 10,
        "GBP/A": 7,
        "CHF/A": 14,
    }
    raw_rows = [
        row
        for pair, day in latest_day_by_pair.items()
        for row in make_daily_rates(*pair.split("/"), [1], date(2025, 1, day))
    ]
    monday = date(2025, 1, 13)
    assert_same_rows(
        check_freshness(rates(spark, raw_rows), monday).select(
            "base_currency", "weekdays_behind", "status"
        ),
        [
            ("EUR", 0, "fresh"),
            ("USD", 0, "partial"),
            ("INR", 1, "late"),
            ("GBP", 4, "stale"),
            ("CHF", 0, "fresh"),
        ],
    )


def test_gap_requests_are_batched_for_partially_and_fully_missing_days(spark):
    week_rows = [
        row
        for target in "ABCD"
        for row in make_daily_rates("EUR", target, [1] * 5, date(2025, 1, 6))
    ]
    outage_date = date(2025, 1, 7)
    missing_date = date(2025, 1, 9)
    raw_rows = [
        row
        for row in week_rows
        if row[0] != missing_date and (row[0] != outage_date or row[2] == "C")
    ]
    raw_rows += make_daily_rates("eur", "D", [0], outage_date) + make_daily_rates(
        "GBP", "A", [1, 0, 1], date(2025, 1, 6)
    )
    assert_same_rows(
        build_gap_requests(rates(spark, raw_rows), basket_size=2),
        [
            ("EUR", outage_date, outage_date, 1, "A,B", 2, 0),
            ("EUR", outage_date, outage_date, 2, "D", 1, 1),
            ("EUR", missing_date, missing_date, 1, "A,B", 2, 0),
            ("EUR", missing_date, missing_date, 2, "C,D", 2, 0),
        ],
    )


def test_backfill_resolves_all_gap_requests(spark, warehouse, tmp_path):
    monday = date(2025, 1, 6)
    week_rows = make_daily_rates(
        "EUR", "A", [1, 1, 1, 0, 1], monday
    ) + make_daily_rates("USD", "B", [1] * 5, monday)
    raw_table = warehouse.raw_rates()
    raw_table.replace(
        rates(spark, [row for row in week_rows if row[0] != date(2025, 1, 7)])
    )
    # Synthetic API responses, one per gap request.
    responses = [
        (
            response_id,
            base,
            start,
            end,
            200,
            LOADED_AT,
            json.dumps({"rates": {str(start): dict.fromkeys(targets.split(","), 2)}}),
        )
        for response_id, (base, start, end, _, targets, *_) in enumerate(
            rows_of(build_gap_requests(raw_table.read()))
        )
    ]
    responses_dir = write_sources(tmp_path / "answers", range_payloads=responses)
    assert sorted(
        row[3] for row in rows_of(backfill_gaps(warehouse, responses_dir))
    ) == ["corrected", "filled", "filled"]
    assert build_gap_requests(raw_table.read()).isEmpty()
    files_before = raw_table.read().inputFiles()
    assert backfill_gaps(warehouse, responses_dir).isEmpty() and sorted(
        raw_table.read().inputFiles()
    ) == sorted(files_before)
    assert_same_rows(
        raw_table.read(),
        make_daily_rates("EUR", "A", [1, 2, 1, 2, 1], monday)
        + make_daily_rates("USD", "B", [1, 2, 1, 1, 1], monday),
    )


def test_profile_counts_nulls_and_distinct_values_and_ignores_non_finite_values(spark):
    schema = "code string, rate double, days bigint, at timestamp_ntz, flag boolean"
    late_timestamp = datetime(2025, 3, 2, 23, 59)
    rows = [
        ("a", math.nan, 3, LOADED_AT, True),
        ("A", -math.inf, 3, late_timestamp, None),
        ("", 2.5, None, late_timestamp, True),
    ]
    tables = {
        "full": create_df(spark, schema, [*rows, ("a ", None, -1, None, False)]),
        "empty": create_df(spark, "day date", []),
    }
    assert_same_rows(
        profile_columns(tables),
        [
            ("full", "code", "string", 4, 0, 4, None, None, None, None),
            ("full", "rate", "double", 4, 1, None, 2.5, 2.5, None, None),
            ("full", "days", "bigint", 4, 1, 2, -1.0, 3.0, None, None),
            (
                "full",
                "at",
                "timestamp_ntz",
                4,
                1,
                2,
                None,
                None,
                LOADED_AT.date(),
                late_timestamp.date(),
            ),
            ("full", "flag", "boolean", 4, 1, 2, None, None, None, None),
            ("empty", "day", "date", 0, 0, 0, None, None, None, None),
        ],
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_catalog_stats_match_sql_for_all_54_columns(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    stats_by_column = {
        row[:2]: row[3:6] for row in rows_of(build_warehouse_catalog(spark, source_dir))
    }
    assert len(stats_by_column) == 54
    for name in {table for table, _ in stats_by_column}:
        sql_result = run_sql(
            f"FROM {name}" if name in schemas.SOURCE_SCHEMAS else build_spec_sql(name),
            source_dir,
        )
        for column, values in zip(sql_result.column_names, sql_result.columns):
            distinct_count = (
                None if values.type == "double" else len(values.drop_null().unique())
            )
            assert stats_by_column[name, column] == (
                len(values),
                values.null_count,
                distinct_count,
            )
