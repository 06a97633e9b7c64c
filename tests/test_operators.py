"""Tests for the generic operators against brute-force references, sized to exercise their hot-key code paths."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ratemill.analytics.fetch_history import measures_per_fetch, revision_history
from ratemill.ingest.feed import read_fetches
from ratemill.operators.checks import (
    accepted_values,
    run_checks,
    find_failing_rows,
    find_failing_values,
    not_null,
    unique,
)
from ratemill.operators.graphs import connected_components
from ratemill.operators.long_groups import exact_median, split_into_blocks
from ratemill.operators.lookback import mark_affected, read_with_lookback
from ratemill.operators.smoothing import decayed_sums
from ratemill.specs import build_spec_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_daily_rates,
    create_df,
    rates,
    rows_of,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_hot_key_is_split_into_bounded_blocks(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, -1, id % 100) AS key", "id")
    with settings(spark, NO_COALESCE_CONF):
        blocks_df, window = split_into_blocks(
            df, ["key"], ["id"], lookback=5, block_rows=50
        )
        hot_key_pdf = (
            blocks_df.withColumn("earlier", F.lag("id", 5).over(window))
            .where("key = -1")
            .toArrow()
            .to_pandas()
        )
    assert hot_key_pdf.groupby("block").size().max() == 55
    non_lookback_pdf = hot_key_pdf[~hot_key_pdf.is_lookback].sort_values("seq_no")
    assert list(non_lookback_pdf.seq_no) == list(range(1, 1001))
    assert list(non_lookback_pdf.id) == list(range(0, 3000, 3))
    assert list(non_lookback_pdf.earlier[5:]) == list(non_lookback_pdf.id[:-5])


@pytest.mark.parametrize(
    ("analysis", "block_rows", "statement"),
    [
        (measures_per_fetch, 29, "intraday_rolling_measures"),
        (revision_history, 2, "rate_revision_history"),
    ],
)
def test_splitting_groups_into_blocks_preserves_results(
    spark, awkward_dir, analysis, block_rows, statement
):
    with settings(spark, NO_COALESCE_CONF):
        assert_matches_sql(
            analysis(read_fetches(spark, awkward_dir), block_rows),
            build_spec_sql(statement),
            awkward_dir,
        )


def test_exact_median(spark):
    rng = random.Random(4)
    groups = {
        str(size): [rng.random() for _ in range(size)] for size in (1, 2, 3, 1000, 1001)
    }
    groups |= {
        "copies": [5.0] * 900 + [1.0, 9.0],
        "two halves": [1.0] * 400 + [2.0] * 400,
    }
    groups |= {
        "signs": [-3.0, -1e-320, 0.0, 5e-324, 2.0],
        "negative": [-9.0, -4.0, -2.0, 1e300],
    }
    groups |= {
        "one level": [7 + rng.random() / 1e6 for _ in range(500)],
        "far": [-1e308, 1.0, 3e200, float("inf")],
    }
    df = create_df(
        spark,
        "key string, x double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    with settings(spark, NO_COALESCE_CONF):
        medians = dict(rows_of(exact_median(df, ["key"], "x")))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_connected_components(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(250, spoke) for spoke in range(200, 300) if spoke != 250],
    ]
    edges += [tuple(rng.sample(range(60), 2)) for _ in range(35)]
    labels = {node: node for edge in edges for node in edge}
    for _ in range(len(labels)):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    edges_with_duplicates_and_self_loop = create_df(
        spark, "src int, dst int", [*edges, *edges[:5], (999, 999)]
    )
    assert_same_rows(
        connected_components(edges_with_duplicates_and_self_loop), list(labels.items())
    )


def test_decayed_sums_across_many_blocks(spark):
    rng = random.Random(8)
    expected = []
    rows = []
    total = 0.0
    for position in range(1, 1500):
        value = 1e40 if position == 90 else rng.random()
        total = total * 0.5 + value
        rows.append(("a", position, value))
        expected.append(("a", position, total))
    df = create_df(spark, "key string, position int, x double", rows)
    assert_same_rows(decayed_sums(df, ["key"], "position", {"x": 0.5}), expected)


def test_lookback_scans_older_history_only_for_sparse_pairs(spark):
    start, requested_dates = date(2025, 7, 1), []
    rates_df = rates(
        spark,
        make_daily_rates("EUR", "BUSY", range(1, 201))
        + make_daily_rates("EUR", "RARE", [1, 2, 3]),
    )

    def read_dates(target):
        def read_history(since):
            requested_dates.append(since)
            return rates_df.where(f"rate_date >= DATE '{since}'")

        starts_df = create_df(
            spark,
            "base_currency string, target_currency string, start date",
            [("EUR", target, start)],
        )
        return sorted(
            day
            for (day,) in rows_of(
                read_with_lookback(read_history, starts_df, 5).select("rate_date")
            )
        )

    dense_pair_dates = read_dates("BUSY")
    assert (
        start - timedelta(days=60)
        < min(requested_dates)
        <= dense_pair_dates[0]
        <= start - timedelta(days=5)
    )
    assert dense_pair_dates[-1] == date(2025, 7, 19)
    assert len(read_dates("RARE")) == 3


def test_mark_affected_flags_changed_dates_and_overlapping_window_frames(spark):
    days = [1, 2, 3, 4, 5, 5, 6, 7, 8, 10, 11, 12, 13]
    rows = [
        row
        for day in days
        for row in make_daily_rates("EUR", "USD", [1], date(2025, 1, day))
    ]
    corrected_and_deleted = [
        row
        for day in (3, 9)
        for row in make_daily_rates("EUR", "USD", [1], date(2025, 1, day))
    ]
    days_by_flag = defaultdict(list)
    for day, *_, is_affected in rows_of(
        mark_affected(rates(spark, rows), rates(spark, corrected_and_deleted), 2)
    ):
        days_by_flag[is_affected].append(day.day)
    assert (sorted(days_by_flag[True]), sorted(days_by_flag[False])) == (
        [3, 4, 5, 5, 10, 11],
        [1, 2, 6, 7, 8, 12, 13],
    )


def test_checks_count_failing_rows_or_distinct_values(spark):
    df = create_df(
        spark,
        "id int, code string",
        list(enumerate(["A", "A", "A", "X", "Y", None, None])),
    )
    checks = [
        not_null("code"),
        unique("code"),
        accepted_values("code", ["A"]),
        unique("id"),
    ]
    assert_same_rows(
        run_checks({"codes": (df, checks)}).drop("table_name"),
        [
            ("code", "not_null", 7, 2, False),
            ("code", "unique", 7, 1, False),
            ("code", "accepted_values", 7, 2, False),
            ("id", "unique", 7, 0, True),
        ],
    )
    failing_values_df = find_failing_values({"codes": (df, checks)}).select(
        "test_name", "failing_value", "row_count"
    )
    assert_same_rows(
        failing_values_df,
        [("unique", "A", 3), ("accepted_values", "X", 1), ("accepted_values", "Y", 1)],
    )
    expected_failures = ["unique"] * 3 + ["accepted_values"] * 2 + ["not_null"] * 2
    assert_same_rows(
        find_failing_rows(df, checks).select("id", "test_name"),
        list(enumerate(expected_failures)),
    )
