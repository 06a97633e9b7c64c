"""Tests for job reports, idempotency, crash recovery and leaving unaffected files untouched."""

from __future__ import annotations

import json
import math
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratemill.models.facts import build_facts
from ratemill.models.staging import stage_rates
from ratemill.plans import build, daily_refresh, incremental
from ratemill.plans.backfill import import_rates, run_backfill
from ratemill.plans.compare import compare_targets, find_differing_keys
from ratemill.plans.corrections import merge_corrections
from ratemill.plans.daily_load import (
    load_pending_runs,
    run_daily_load,
    get_ledger_table,
    run_new_loads,
)
from ratemill.plans.incremental import refresh_facts
from ratemill.plans.purge import purge_base
from ratemill.plans.repair import repair_raw_table
from ratemill.sources import schemas
from ratemill.sources.inputs import read_source
from ratemill.specs import build_spec_sql
from tests import landing
from tests.landing import FRIDAY, MONDAY, SATURDAY, STORED_RATES, TUESDAY, WEDNESDAY
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_daily_rates,
    create_df,
    rates,
    rows_of,
    run_sql,
    write_sources,
)

DIRTY_ROWS = (
    make_daily_rates("GBP", "AAA", [3], MONDAY)
    + make_daily_rates("eur", "AAA", [0.9], MONDAY)
    + make_daily_rates("EUR", "ZER", [0], MONDAY)
)

LOAD_JOBS = {
    "backfill_history": run_backfill,
    "daily_load": run_daily_load,
    "merge_rate_corrections": lambda warehouse, source_dir: merge_corrections(
        warehouse, read_source(warehouse.spark, source_dir, "incoming_rates")
    ),
    "repair_raw_rates": lambda warehouse, _: repair_raw_table(warehouse),
}


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.raw_rates().replace(rates(spark, STORED_RATES))
    return warehouse


def retry_until_complete(job, on_crash=lambda: None):
    crash_count = 0
    while True:
        try:
            return job(), crash_count
        except SimulatedCrash:
            crash_count += 1
            on_crash()


def read_table_rows(warehouse, namespace, name, schema):
    return sorted(rows_of(warehouse.table(namespace, name, schema).read()))


def list_partition_files(table, partition=""):
    return sorted(Path(table.path, partition).rglob("*.parquet"))


@pytest.mark.parametrize("statement", LOAD_JOBS)
def test_load_is_crash_safe_and_idempotent(
    spark, warehouse, tmp_path, stop_at_each_table, statement
):
    source_dir = write_sources(
        tmp_path / "landing",
        **{**landing.sources(), "raw_fx_rates": STORED_RATES + DIRTY_ROWS},
    )
    expected = sorted(
        row[:5] for row in rows_of(run_sql(build_spec_sql(statement), source_dir))
    )
    raw_table = warehouse.raw_rates()
    raw_table.replace(rates(spark, STORED_RATES + DIRTY_ROWS))

    def assert_no_partial_write():
        assert sorted(rows_of(raw_table.read())) in (
            sorted(STORED_RATES + DIRTY_ROWS),
            expected,
        )

    stop_at_each_table()
    _, crash_count = retry_until_complete(
        lambda: LOAD_JOBS[statement](warehouse, source_dir), assert_no_partial_write
    )
    assert crash_count and sorted(rows_of(raw_table.read())) == expected
    LOAD_JOBS[statement](warehouse, source_dir)
    assert sorted(rows_of(raw_table.read())) == expected
    for name, schema in {
        "responses": "response_id bigint",
        "raw_fx_rates": schemas.RATES_SCHEMA,
    }.items():
        quarantined_rows = read_table_rows(warehouse, "quarantine", name, schema)
        assert len(quarantined_rows) == len(set(quarantined_rows))


def test_backfill_creates_table_and_counts_only_inserted_rows(warehouse, landing_dir):
    first = run_backfill(warehouse, landing_dir)
    second = run_backfill(warehouse, landing_dir)
    assert (
        rows_of(first.inserted_per_base),
        first.inserted_rows,
        first.total_rows,
    ) == ([("EUR", 2)], 2, 2)
    assert (
        rows_of(second.inserted_per_base),
        second.inserted_rows,
        second.total_rows,
    ) == ([], 0, 2)
    assert read_table_rows(
        warehouse, "quarantine", "responses", "response_id bigint, reason string"
    ) == [(2, "no_data")]


@pytest.mark.parametrize(
    "flaw", [DIRTY_ROWS[0], (MONDAY, "EUR", "BBB", None, landing.run_start_time(1))]
)
def test_import_rejects_duplicate_keys_and_nulls(spark, loaded, flaw):
    with pytest.raises(Exception, match="repeated key or null value"):
        import_rates(loaded, rates(spark, [*DIRTY_ROWS, flaw]))
    assert_same_rows(loaded.raw_rates().read(), STORED_RATES)


def test_daily_load_uses_latest_run_with_data_for_date(loaded, landing_dir):
    original_files = loaded.raw_rates().read().inputFiles()
    report = run_daily_load(loaded, landing_dir, WEDNESDAY)
    assert (report.rows_per_date, report.runs_per_outcome) == (
        {WEDNESDAY: 3},
        {"complete": 1},
    )
    new_rows = [
        (WEDNESDAY, base, "AAA", 30.0, landing.run_start_time(3))
        for base in landing.BASES
    ]
    assert_same_rows(loaded.raw_rates().read(), STORED_RATES + new_rows)
    assert set(original_files) < set(loaded.raw_rates().read().inputFiles())


def test_daily_load_rejects_failed_run_but_accepts_non_trading_day(loaded, landing_dir):
    files_before = list_partition_files(loaded.raw_rates())
    failed_report, no_data_report = (
        run_daily_load(loaded, landing_dir, day) for day in (FRIDAY, SATURDAY)
    )
    assert (failed_report.is_refused, no_data_report.is_refused) == (True, False)
    assert list_partition_files(loaded.raw_rates()) == files_before
    assert read_table_rows(
        loaded, "audit", "load_runs", "run_id bigint, outcome string"
    ) == [(4, "failed"), (5, "no_data")]


def test_loads_only_new_runs_and_late_run_does_not_overwrite_newer_data(
    spark, loaded, landing_dir, stop_at_each_table
):
    runs_df, responses_df = (
        read_source(spark, landing_dir, name)
        for name in ("load_runs", "daily_payloads")
    )
    assert load_pending_runs(
        loaded, runs_df.filter("run_id >= 3"), responses_df
    ).rows_per_date == {WEDNESDAY: 3}
    stop_at_each_table()
    report, crash_count = retry_until_complete(
        lambda: run_new_loads(loaded, landing_dir)
    )
    assert crash_count and report.rows_per_date == {TUESDAY: 3}
    assert sorted(row[:7] for row in rows_of(get_ledger_table(loaded).read())) == [
        (1, 2, 3, "loaded", 3, 3, 9),
        (2, 2, 3, "superseded", 0, 0, 9),
        (3, 1, 3, "loaded", 0, 3, 9),
        (4, 1, 3, "refused", 0, 0, 9),
        (5, 1, 3, "refused", 0, 0, 9),
    ]
    assert_same_rows(
        loaded.raw_rates().read(), run_sql(build_spec_sql("daily_load"), landing_dir)
    )
    paths_before = sorted(Path(loaded.root).rglob("*"))
    assert (
        not run_new_loads(loaded, landing_dir).is_refused
        and sorted(Path(loaded.root).rglob("*")) == paths_before
    )


def test_quarantine_accumulates_across_batches_and_is_idempotent(spark, loaded):
    first_batch = make_daily_rates("EUR", "AAA", [-1]) * 2
    second_batch = make_daily_rates("EUR", None, [math.nan])
    for batch in (first_batch, second_batch, first_batch + second_batch):
        merge_corrections(loaded, rates(spark, batch))
    assert_same_rows(
        loaded.table("quarantine", "incoming_rates", schemas.RATES_SCHEMA).read(),
        first_batch + second_batch,
    )


def test_refresh_picks_up_changed_keys_from_interrupted_merge(
    spark, loaded, landing_dir, stop_at_each_table
):
    build.rebuild_marts(loaded, "dev")
    stop_at_each_table()
    retry_until_complete(
        lambda: merge_corrections(
            loaded, read_source(spark, landing_dir, "incoming_rates")
        )
    )
    changes_df, _ = retry_until_complete(lambda: refresh_facts(loaded, "dev"))
    assert set(rows_of(changes_df)) == {("AAA", "EUR", TUESDAY), ("BBB", "EUR", FRIDAY)}
    rebuilt_df = build_facts(stage_rates(loaded.raw_rates().read()))
    assert_same_rows(loaded.mart("dev_marts", "fct_exchange_rates").read(), rebuilt_df)


def test_diff_matches_rows_by_key_with_tolerance_only_for_rolling_means(spark):
    schema = "key string, rolling_7d_avg double, rate double, label string"
    shared_rows = [
        ("nan", math.nan, 0.0, None),
        ("twice", 1.0, 1.0, "a"),
        ("twice", 1.0, 2.0, "b"),
        (None, 1.0, 1.0, "a"),
    ]
    dev_rows = [
        ("noise", 1.0, 1.0, "a"),
        ("both", 1.0, 1.0, None),
        ("new", 1.0, 1.0, "a"),
        ("count", 1.0, 1.0, "a"),
    ]
    prod_rows = [
        ("noise", 1 + 1e-10, 1.0, "a"),
        ("both", 1.0, 1 + 1e-15, "a"),
        ("old", 1.0, 1.0, "a"),
        *dev_rows[3:] * 2,
    ]
    assert_same_rows(
        find_differing_keys(
            create_df(spark, schema, shared_rows + dev_rows),
            create_df(spark, schema, prod_rows + shared_rows[::-1]),
            F.col("key"),
        ),
        [
            ("both", "changed", 1, 1, "label,rate"),
            ("new", "only_dev", 1, 0, None),
            ("old", "only_prod", 0, 1, None),
            ("count", "changed", 1, 2, None),
        ],
    )


def test_purge_deletes_only_exact_base_match_and_is_idempotent(
    spark, loaded, stop_at_each_table
):
    retained_rows = (
        make_daily_rates("gbp", "AAA", [1], MONDAY)
        + make_daily_rates("EUR", "GBP", [1], MONDAY)
        + make_daily_rates(None, "AAA", [1], MONDAY)
    )
    raw_table = loaded.raw_rates()
    raw_table.append(rates(spark, DIRTY_ROWS[:1] + retained_rows))
    rows_before = rows_of(raw_table.read())
    unaffected_files = list_partition_files(raw_table, f"rate_date={TUESDAY}")
    stop_at_each_table()
    retry_until_complete(
        lambda: purge_base(loaded, "GBP"),
        lambda: assert_same_rows(raw_table.read(), rows_before),
    )
    files_after_purge = list_partition_files(raw_table)
    purge_base(loaded, "GBP")
    assert (
        list_partition_files(raw_table) == files_after_purge
        and list_partition_files(raw_table, f"rate_date={TUESDAY}") == unaffected_files
    )
    assert_same_rows(raw_table.read(), STORED_RATES + retained_rows)


def test_repair_quarantines_removed_rows(spark, loaded):
    loaded.raw_rates().append(rates(spark, DIRTY_ROWS))
    repair_raw_table(loaded, only_bases=landing.BASES)
    quarantined_rows = read_table_rows(
        loaded, "quarantine", "raw_fx_rates", f"{schemas.RATES_SCHEMA}, reason string"
    )
    assert quarantined_rows == [
        (*DIRTY_ROWS[2], "not_positive"),
        (*DIRTY_ROWS[0], "other_base"),
        (*DIRTY_ROWS[1], "superseded"),
    ]
    assert_same_rows(loaded.raw_rates().read(), STORED_RATES)


def test_daily_refresh_retries_stage_and_skips_notification_when_data_tests_fail(
    spark, loaded, landing_dir, monkeypatch
):
    pending_errors = [OSError("first"), OSError("second")]

    def flaky_rebuild_marts(*args):
        if pending_errors:
            raise pending_errors.pop()
        build.rebuild_marts(*args)

    monkeypatch.setattr(daily_refresh, "rebuild_marts", flaky_rebuild_marts)
    loaded.raw_rates().append(rates(spark, DIRTY_ROWS))
    report = daily_refresh.run_daily_refresh(
        loaded, landing_dir, SATURDAY, retry_delay=0
    )
    assert (
        report.notice is None and "stg_fx_rates.rate_key.unique" in report.tests.failed
    )
    assert loaded.mart("prod_marts", "fct_exchange_rates").read().count() == 8


def test_daily_refresh_skips_notification_when_all_new_runs_are_rejected(
    loaded, tmp_path
):
    sources = landing.sources()
    failed_run_dir = write_sources(
        tmp_path / "landing", **{**sources, "load_runs": sources["load_runs"][3:4]}
    )
    report = daily_refresh.run_daily_refresh(loaded, failed_run_dir, retry_delay=0)
    assert (
        report.tests.passed
        and report.load.runs_per_outcome == {"failed": 1}
        and report.notice is None
    )


def test_daily_refresh_fails_after_three_attempts(loaded, landing_dir, monkeypatch):
    attempts = []

    def fake_failed_load(*args):
        attempts.append(args)
        return daily_refresh.LoadReport({}, {"failed": 1})

    monkeypatch.setattr(daily_refresh, "run_daily_load", fake_failed_load)
    with pytest.raises(RuntimeError, match="no run for 2025-03-07"):
        daily_refresh.run_daily_refresh(loaded, landing_dir, FRIDAY, retry_delay=0)
    assert len(attempts) == 3 and not loaded.currency_list().exists()
