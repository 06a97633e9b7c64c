"""Tests that compare sketch-based approximate aggregations with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from ratemill.analytics import sketches
from tests import by_hand
from tests.support import rows_of, read_source_rows


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    regions = defaultdict(list)
    rates_by_group = defaultdict(list)
    for code, _, region, *_ in read_source_rows(data_dir, "currency_meta"):
        regions[code] += [] if region is None else [region]
    for day, _, target, rate, _ in read_source_rows(data_dir, "raw_fx_rates"):
        if by_hand.is_valid_rate(rate):
            rates_by_group[
                min(regions[by_hand.clean_currency_code(target)], default="Unknown"),
                day.year,
            ].append(rate)

    actual = rows_of(sketches.approx_region_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(rates)) for key, rates in rates_by_group.items()
    )
    for region, year, size, *estimates in actual:
        rates = sorted(rates_by_group[region, year])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), estimates, strict=True
        ):
            min_rank = max(1, math.floor((quantile - 0.005) * size))
            max_rank = min(size, math.ceil((quantile + 0.005) * size))
            assert rates[min_rank - 1] <= estimate <= rates[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_period = defaultdict(list)
    for row in by_hand.clean_incoming_rates(
        read_source_rows(data_dir, "incoming_rates")
    ):
        day = row[4].date()
        for period in {
            "day": day,
            "week": day - timedelta(days=day.weekday()),
            "month": day.replace(day=1),
        }.items():
            rows_by_period[period].append(row)

    actual = rows_of(sketches.approx_distinct_coverage(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(rows_by_period)
    for grain, start, last_loaded_at, pair_count, key_count in actual:
        rows = rows_by_period[grain, start]
        assert last_loaded_at == max(row[4] for row in rows)
        assert pair_count == pytest.approx(
            len({row[1:3] for row in rows}), rel=0.05, abs=2
        )
        assert key_count == pytest.approx(
            len({row[:3] for row in rows}), rel=0.05, abs=2
        )


def test_high_cardinality_estimates_are_independent_of_duplicates_and_row_order(spark):
    fetches_df = spark.range(200_000).selectExpr(
        "date_add(DATE '2025-01-06', int(id % 2)) AS rate_date",
        "'EUR' AS base_currency",
        "string(id div 2) AS target_currency",
        "CAST(rate_date AS TIMESTAMP_NTZ) AS loaded_at",
    )
    duplicated_df = fetches_df.union(fetches_df.sample(0.5, seed=1)).repartition(5)
    first, second = (
        sorted(rows_of(sketches.estimate_distinct_counts(df)))
        for df in (fetches_df.coalesce(1), duplicated_df)
    )
    assert first == second
    assert first[-1][3:] == pytest.approx((100_000, 200_000), rel=0.05)


def assert_top_pair_estimates(actual, pairs):
    counts = Counter(
        (by_hand.clean_currency_code(base), by_hand.clean_currency_code(target))
        for base, target in pairs
        if target is not None
    )
    actual, total = sorted(actual), counts.total()
    estimates = {(base, target): estimate for _, base, target, estimate, _ in actual}
    assert [row[0] for row in actual] == list(
        range(1, min(20, len(counts)) + 1)
    ) and len(estimates) == len(actual)
    assert {row[4] for row in actual} == {total}
    assert list(estimates.values()) == sorted(estimates.values(), reverse=True)
    assert all(
        abs(estimate - counts[pair]) <= total / 1000
        for pair, estimate in estimates.items()
    )
    max_omitted_count = max(
        (count for pair, count in counts.items() if pair not in estimates), default=0
    )
    assert max_omitted_count <= min(counts[pair] for pair in estimates) + total / 500


def test_top_pairs_are_within_error_bounds(spark, data_dir):
    pairs = [row[1:3] for row in read_source_rows(data_dir, "incoming_rates")]
    assert_top_pair_estimates(
        rows_of(sketches.approx_busiest_pairs(spark, data_dir)), pairs
    )


@pytest.mark.parametrize(
    "target",
    ["id", "if(id % 3 = 0, 0, if(id % 3 = 1, id % 30, id))"],
    ids=["flat", "skewed"],
)
def test_top_pairs_are_within_error_bounds_at_high_cardinality(spark, target):
    incoming_df = spark.range(120_000).selectExpr(
        "'1:E' AS base_currency", f"string({target}) AS target_currency"
    )
    assert_top_pair_estimates(
        rows_of(sketches.get_top_pairs_by_fetch_count(incoming_df)),
        rows_of(incoming_df),
    )


@pytest.mark.parametrize(
    "query",
    [
        sketches.approx_region_quantiles,
        sketches.approx_distinct_coverage,
        sketches.approx_busiest_pairs,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
