"""Tests for warehouse tables, scratch directories and CSV files."""

from __future__ import annotations

import math
import random
import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest

from ratemill.session import run_concurrently
from ratemill.sources import publish
from ratemill.sources.files import StoragePath
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize, create_scratch_dir, scratch_scope
from ratemill.sources.tables import create_concurrent_writer_session
from ratemill.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_daily_rates,
    rates,
    settings,
)

JANUARY_30 = date(2025, 1, 30)
JANUARY_31 = date(2025, 1, 31)
FEBRUARY_1 = date(2025, 2, 1)
STORED_ROWS = make_daily_rates("EUR", "USD", [1, 2, 3], JANUARY_30)


def test_missing_table_reads_as_empty_unless_required(warehouse):
    assert warehouse.raw_rates().read().isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.raw_rates().required()


def test_missing_source_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="load_runs.parquet"):
        read_source(spark, str(tmp_path), "load_runs")


def list_data_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def list_partitions(table):
    return sorted(path.name for path in Path(table.path).iterdir() if path.is_dir())


def simulate_process_restart(monkeypatch):
    monkeypatch.setattr(publish, "_own_writes", set())
    monkeypatch.setattr(publish, "_own_paths", set())


def test_staged_write_is_not_visible_until_published(spark, warehouse):
    table = warehouse.raw_rates()
    table.replace(rates(spark, STORED_ROWS))
    staged_write = table.draft(rates(spark, STORED_ROWS[:1]))
    assert_same_rows(staged_write.rows, STORED_ROWS[:1])
    assert_same_rows(table.read(), STORED_ROWS)
    assert_same_rows(staged_write.publish(), STORED_ROWS[:1])
    assert_same_rows(table.read(), STORED_ROWS[:1])


def test_replacing_dates_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.raw_rates()
    corrected_rows = make_daily_rates("EUR", "USD", [9], JANUARY_31)
    table.replace(rates(spark, STORED_ROWS))
    untouched_files = list_data_files(f"{table.path}/rate_date={JANUARY_30}")
    assert_same_rows(
        table.replace(rates(spark, corrected_rows), [JANUARY_31, FEBRUARY_1]),
        corrected_rows,
    )
    assert_same_rows(table.read(), STORED_ROWS[:1] + corrected_rows)
    assert untouched_files and untouched_files < list_data_files(table.path)


@pytest.mark.parametrize("grain", ["day", "month"])
def test_external_readers_see_only_current_rows_and_no_stale_files_remain(
    spark, tmp_path, capsys, grain
):
    table = Warehouse(spark, str(tmp_path), grain).raw_rates()
    corrected_rows = make_daily_rates("EUR", "USD", [9], FEBRUARY_1)
    new_rows = make_daily_rates("EUR", "GBP", [1], JANUARY_30)
    for _ in range(2):
        table.replace(rates(spark, STORED_ROWS))
        table.replace(rates(spark, corrected_rows), [FEBRUARY_1])
        table.append(rates(spark, new_rows))
    expected = STORED_ROWS[:2] + corrected_rows + new_rows
    columns = table.schema.names
    assert_same_rows(spark.read.parquet(table.path).select(columns), expected)
    assert_same_rows(
        duckdb.sql(
            f"SELECT {', '.join(columns)} FROM '{table.path}/**/*.parquet'"
        ).fetchall(),
        expected,
    )
    assert list_data_files(tmp_path) == list_data_files(table.path)
    table.read().filter(f"rate_date = DATE '{FEBRUARY_1}'").explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*=>? 2025-02-01", capsys.readouterr().out
    )


@pytest.mark.parametrize("renames", range(1, 6))
def test_interrupted_partition_swap_is_completed_after_restart(
    spark, warehouse, monkeypatch, renames
):
    table = warehouse.raw_rates()
    corrected_rows = make_daily_rates("EUR", "USD", [8, 9], JANUARY_31)
    table.replace(rates(spark, STORED_ROWS), bookmark=1)
    original_rename = StoragePath.rename_to
    remaining_renames = list(range(renames))

    def rename_or_crash(source, target):
        if not remaining_renames:
            raise SimulatedCrash
        remaining_renames.pop()
        original_rename(source, target)

    with monkeypatch.context() as crash_patch, pytest.raises(SimulatedCrash):
        crash_patch.setattr(StoragePath, "rename_to", rename_or_crash)
        table.replace(
            rates(spark, corrected_rows), [JANUARY_31, FEBRUARY_1], bookmark=2
        )
    simulate_process_restart(monkeypatch)
    assert_same_rows(warehouse.raw_rates().read(), STORED_ROWS[:1] + corrected_rows)
    assert table.bookmark() == 2


def test_partition_grain_is_preserved_until_full_overwrite(spark, warehouse):
    Warehouse(spark, warehouse.root, "month").raw_rates().replace(
        rates(spark, STORED_ROWS)
    )
    table = warehouse.raw_rates()
    table.append(rates(spark, make_daily_rates("EUR", "GBP", [1], FEBRUARY_1)))
    assert list_partitions(table) == ["rate_month=2025-01-01", "rate_month=2025-02-01"]
    table.replace(table.read())
    assert list_partitions(table) == [
        f"rate_date={day}" for day in (JANUARY_30, JANUARY_31, FEBRUARY_1)
    ]


def test_superseded_files_from_previous_run_are_listed_but_not_deleted(
    spark, warehouse, monkeypatch
):
    table = warehouse.raw_rates()
    table.replace(rates(spark, STORED_ROWS))
    warehouse.store("audit", "report", spark.range(1))
    previous_names = {file.name for file in list_data_files(warehouse.root)}
    simulate_process_restart(monkeypatch)
    for num_rows in (2, 3):
        table.replace(rates(spark, STORED_ROWS[:1]), [JANUARY_30])
        report_df = warehouse.store("audit", "report", spark.range(num_rows))
    active_files = {
        Path(urlparse(uri).path)
        for df in (table.read(), report_df)
        for uri in df.inputFiles()
    }
    superseded_files = {
        file
        for directory in warehouse.superseded()
        for file in list_data_files(directory)
    }
    assert (
        superseded_files
        and superseded_files == list_data_files(warehouse.root) - active_files
    )
    assert (
        {file.name for file in superseded_files}
        <= previous_names
        <= {file.name for file in list_data_files(warehouse.root)}
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_dirs(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            unscoped_df = materialize(spark.range(3))
            with scratch_scope(spark):
                (scoped_dir,) = run_concurrently(
                    spark, lambda: Path(create_scratch_dir(spark, "step"))
                )
                assert scoped_dir.is_relative_to(tmp_path) and scoped_dir.exists()
    assert not scoped_dir.exists()
    assert all(str(tmp_path) in uri for uri in unscoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_concurrent_writer_session_inherits_conf_without_modifying_parent(spark):
    parent_conf = {
        "spark.sql.files.maxRecordsPerFile": "7",
        "fs.example.region": "north",
    }
    with settings(spark, parent_conf):
        writer_session = create_concurrent_writer_session(spark)
    assert {name: writer_session.conf.get(name) for name in parent_conf} == parent_conf
    assert [
        session.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        for session in (spark, writer_session)
    ] == ["0", "48"]
