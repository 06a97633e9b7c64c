"""Tests for shuffle volume, write volume and per-task partition sizes."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ratemill.analytics import network
from ratemill.analytics.periods import period_bars, resample_ohlc
from ratemill.analytics.trends import find_streaks
from ratemill.models.series import build_daily_series
from ratemill.models.staging import stage_rates
from ratemill.operators.checks import run_checks, find_failing_values, unique
from ratemill.operators.sieve import split_by_key_bitmap
from ratemill.operators.skew import salted_join
from ratemill.operators.spread import ROWS_PER_TASK, spread
from ratemill.plans import compare, corrections
from ratemill.plans.build import rebuild_marts
from ratemill.plans.daily_refresh import run_daily_refresh
from ratemill.plans.incremental import purge_and_refresh, refresh_facts
from ratemill.plans.purge import purge_base
from ratemill.quality.audits import count_loaded_rows
from ratemill.quality.suite import checks_of
from ratemill.sources.warehouse import Warehouse, create_working_copy
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_daily_rates,
    create_df,
    rates,
    rows_of,
    settings,
    write_sources,
)

HISTORY_ROWS = [
    row
    for i in range(200)
    for row in make_daily_rates("EUR", f"C{i}", range(1, 9), date(2025, 1, 28))
]
SMALL_TASKS_CONF = {ROWS_PER_TASK[0]: "50"}


@pytest.fixture
def stored(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.raw_rates().replace(rates(spark, HISTORY_ROWS))
    return warehouse


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, keyed by table name."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[Path(path).name.partition("-")[0]].append(
            writer._df._jdf.queryExecution().simpleString()
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_facts_are_written_without_extra_shuffle(stored, written_plans):
    rebuild_marts(stored, "prod")
    assert [get_shuffle_keys(plan) for plan in written_plans["fct_exchange_rates"]] == [
        ["target_currency"]
    ]


def test_comparison_shuffles_only_differing_slices(spark, monkeypatch):
    shuffled_counts = []
    schema = "key string, high double, low double"

    def spy_spread(df, *args):
        shuffled_counts.append(df.count())
        return spread(df, *args)

    monkeypatch.setattr(compare, "spread", spy_spread)
    common_rows = [(f"2025-01-{day:02}_EUR_USD", 1.0, None) for day in range(1, 31)]
    dev_df, prod_df = (
        create_df(spark, schema, [*common_rows, ("2025-01-31_EUR_USD", *row)])
        for row in [(1.0, None), (None, 1.0)]
    )
    diff_rows = rows_of(
        compare.find_differing_keys(dev_df, prod_df, F.col("key"), dated=True)
    )
    assert (diff_rows, shuffled_counts) == (
        [("2025-01-31_EUR_USD", "changed", 1, 1, "high,low")],
        [2],
    )
    assert compare.find_differing_keys(
        dev_df, dev_df, F.col("key"), dated=True
    ).isEmpty()


def test_stored_tables_use_zstd_compression(stored):
    files = Path(stored.raw_rates().path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_bitmap_split_selects_matching_pair_months_and_preserves_all_rows(spark):
    rows = HISTORY_ROWS + make_daily_rates("EUR", None, [1])
    candidate_rows, unmatched_rows = map(
        rows_of,
        split_by_key_bitmap(
            rates(spark, rows), rates(spark, make_daily_rates("EUR", "C7", [1, 1]))
        ),
    )
    assert_same_rows(
        candidate_rows, make_daily_rates("EUR", "C7", range(1, 5), date(2025, 1, 28))
    )
    assert_same_rows(candidate_rows + unmatched_rows, rows)


def test_fact_refresh_sizes_partitions_by_row_count_and_avoids_reshuffle(
    spark, stored, written_plans
):
    rebuild_marts(stored, "prod")
    stored.announce(stored.raw_rates().read())
    with settings(spark, SMALL_TASKS_CONF):
        refresh_facts(stored, "prod")
    _, plan = written_plans["fct_exchange_rates"]
    assert "rate_month" not in get_shuffle_keys(plan)
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", plan)[1])
        >= len(HISTORY_ROWS) / 50
    )


def test_pair_counts_are_aggregated_only_after_repartition(spark, capsys):
    quotes = [("EUR", "USD", 1), ("eur", "USD", 2), ("EUR", None, 1), ("EUR", "INR", 0)]
    dirty_rows = [
        row
        for base, target, rate in quotes
        for row in make_daily_rates(base, target, [rate])
    ]
    with settings(spark, SMALL_TASKS_CONF):
        counts_df = count_loaded_rows(rates(spark, HISTORY_ROWS + dirty_rows))
    counts_df.explain()
    _, repartition_marker, upstream_plan = capsys.readouterr().out.partition(
        "REPARTITION_BY_NUM"
    )
    assert repartition_marker and "Aggregate" not in upstream_plan
    assert min(rows_of(counts_df)) == (
        date(2025, 1, 1),
        4,
        1,
        3,
        1,
        1,
        LOADED_AT,
        len(HISTORY_ROWS) + 4,
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_streak_partition_count_scales_with_input_size(spark):
    with settings(spark, SMALL_TASKS_CONF):
        assert (
            largest_partition_fraction(
                find_streaks(build_daily_series(rates(spark, HISTORY_ROWS)))
            )
            < 0.1
        )


def test_purge_does_not_shuffle_remaining_facts_by_month(spark, stored, written_plans):
    stored.raw_rates().append(
        rates(spark, make_daily_rates("GBP", "C1", [1, 2], date(2025, 1, 31)))
    )
    rebuild_marts(stored, "prod")
    purge_and_refresh(stored, "GBP", "prod")
    _, plan = written_plans["fct_exchange_rates"]
    assert "rate_month" not in get_shuffle_keys(plan)
    assert stored.mart("prod_marts", "fct_exchange_rates").read().count() == len(
        HISTORY_ROWS
    )


def test_merge_joins_only_stored_rows_for_fetched_pair_months(
    spark, stored, monkeypatch
):
    original_merge = corrections.merge_rates
    joined_counts = []
    new_rows = make_daily_rates("EUR", "NEW", [1], date(2025, 2, 20))
    corrected_row = (*HISTORY_ROWS[0][:3], 9.0, LOADED_AT.replace(hour=9))

    def spy_merge_rates(existing_df, fetches_df):
        joined_counts.append(existing_df.count())
        return original_merge(existing_df, fetches_df)

    monkeypatch.setattr(corrections, "merge_rates", spy_merge_rates)
    merged_df = corrections.merge_corrections(
        stored, rates(spark, [corrected_row, *new_rows])
    )
    assert joined_counts == [4]
    assert_same_rows(
        merged_df,
        [
            (*corrected_row, "updated"),
            (*new_rows[0], "inserted"),
            *((*row, "kept") for row in HISTORY_ROWS[1:]),
        ],
    )
    assert_same_rows(
        stored.raw_rates().read(), [corrected_row, *new_rows, *HISTORY_ROWS[1:]]
    )


def test_round_trips_join_each_quote_once_for_third_leg(spark, monkeypatch):
    quotes = dict(
        zip(
            combinations(["EUR", "A", "B", "C", "D"], 2),
            [2, 3, 0.5, 7, 0.1, 5, 1.5, 0.3, 4, 9],
        )
    )
    factors = {
        **quotes,
        **{(target, base): 1 / rate for (base, target), rate in quotes.items()},
    }
    joined_counts = []

    def compute_best_factor(num_legs):
        round_trips = (
            pairwise(["EUR", *intermediates, "EUR"])
            for intermediates in product(["EUR", *"ABCD"], repeat=num_legs - 1)
        )
        return float(
            max(
                math.prod(factors.get(leg, 0) for leg in round_trip)
                for round_trip in round_trips
            )
        )

    def spy_salted_join(df, *args):
        joined_counts.append(df.count())
        return salted_join(df, *args)

    monkeypatch.setattr(network, "salted_join", spy_salted_join)
    series_df = rates(
        spark,
        [
            row
            for pair, rate in quotes.items()
            for row in make_daily_rates(*pair, [rate])
        ],
    )
    expected = [
        (date(2025, 1, 1), num_legs, compute_best_factor(num_legs))
        for num_legs in (3, 4, 5)
    ]
    assert_same_rows(network.find_best_round_trips(series_df, "EUR"), expected)
    assert joined_counts == [2 * len(quotes), len(quotes)]


def test_ohlc_partition_count_scales_with_input_size(spark):
    with settings(spark, SMALL_TASKS_CONF):
        assert (
            largest_partition_fraction(
                resample_ohlc(build_daily_series(rates(spark, HISTORY_ROWS)))
            )
            < 0.1
        )


def test_daily_refresh_shuffles_facts_only_by_pair(stored, written_plans, landing_dir):
    run_daily_refresh(stored, landing_dir, retry_delay=0, reload_all=True)
    assert [get_shuffle_keys(plan) for plan in written_plans["fct_exchange_rates"]] == [
        ["target_currency"]
    ]


def test_raw_rates_are_copied_and_purged_without_shuffle(
    spark, tmp_path, written_plans
):
    rows_to_purge = make_daily_rates("GBP", "C1", [1, 2], date(2025, 1, 31))
    multi_month_rows = [
        row
        for year in range(1950, 2025)
        for row in make_daily_rates("gbp", "C1", [1], date(year, 6, 1))
    ]
    warehouse = create_working_copy(
        spark,
        write_sources(
            tmp_path, raw_fx_rates=rows_to_purge + multi_month_rows + HISTORY_ROWS
        ),
    )
    purge_base(warehouse, "GBP")
    assert [get_shuffle_keys(plan) for plan in written_plans["raw_fx_rates"]] == [
        [],
        [],
    ]
    assert_same_rows(warehouse.raw_rates().read(), multi_month_rows + HISTORY_ROWS)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_period_bar_partitions_are_sized_for_sparse_pairs(spark, tmp_path):
    sparse_rows = [
        row for i in range(4000) for row in make_daily_rates("EUR", f"C{i}", [2])
    ]
    with settings(spark, {ROWS_PER_TASK[0]: "250"}):
        bars_df = period_bars(spark, write_sources(tmp_path, raw_fx_rates=sparse_rows))
    sizes = [
        size for _, size in bars_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 4 * len(sparse_rows) and max(sizes) < 2 * 250


def count_shuffled_rows(plan):
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


@pytest.mark.parametrize("table", ["stg_fx_rates", "fct_exchange_rates"])
def test_unique_check_shuffles_one_row_per_pair_and_month(spark, table):
    january_rows = [
        row for i in range(20) for row in make_daily_rates("EUR", f"C{i}", range(1, 32))
    ]
    staged_df = stage_rates(
        rates(spark, january_rows + make_daily_rates("eur", "C3", [1]))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        results_df = run_checks(
            {
                table: (
                    staged_df,
                    [check for check in checks_of(table) if check.name == "unique"],
                )
            }
        )
        assert results_df.collect() == [
            (table, "rate_key", "unique", len(january_rows) + 1, 1, False)
        ]
    assert (
        20
        <= count_shuffled_rows(results_df._jdf.queryExecution().executedPlan())
        < len(january_rows) / 10
    )


def test_dated_unique_check_finds_duplicates_in_arbitrary_strings(spark):
    # The malformed keys are synthetic test data.
    days = ["00", "01", "02", "31", "32", " 1", "1 ", "+1", "1", "", "é1"]
    key_values = [
        None,
        "",
        "EUR",
        "+10000-01-02_EUR_USD",
        "ééééé-1-05",
        *(f"2025-01-{day}" for day in days),
    ]
    key_values += [f"2025-01-{day}_EUR_USD" for day in days]
    keys = [
        value
        for num_copies, value in enumerate(key_values, 2)
        for _ in range(num_copies)
    ] + ["2025-01-03_EUR_USD"]
    tables = {
        "keys": (
            create_df(spark, "key string", [(key,) for key in keys]),
            [unique("key", dated=True)],
        )
    }
    duplicates = [
        (key, count)
        for key, count in Counter(keys).items()
        if count > 1 and key is not None
    ]
    assert_same_rows(
        find_failing_values(tables).select("failing_value", "row_count"), duplicates
    )
    assert rows_of(run_checks(tables)) == [
        ("keys", "key", "unique", len(keys), len(duplicates), False)
    ]
