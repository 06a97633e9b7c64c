"""Tests for the data models against hand-computed values and required invariants."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from ratemill.functions.dates import count_weekdays_between
from ratemill.functions.numeric import exact_rounded_mean, round_half_away
from ratemill.models.facts import build_facts
from ratemill.models.staging import stage_rates, create_staging_view
from ratemill.sources.inputs import read_source
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_daily_rates,
    create_df,
    rates,
    rows_of,
)

NEW_YEARS_DAY = date(2025, 1, 1)

# The last two rates are separated by a weekend.
FOUR_DAY_RATES = [
    *make_daily_rates("EUR", "USD", [1.0, 1.25, 1.25]),
    *make_daily_rates("EUR", "USD", [1.0], date(2025, 1, 6)),
]


def build_facts_from_rows(spark, rows):
    return build_facts(stage_rates(rates(spark, rows)))


def test_fact_rows(spark):
    facts_df = build_facts_from_rows(spark, FOUR_DAY_RATES).orderBy("rate_date")
    assert [row[10:20] for row in rows_of(facts_df)] == [
        (None, 1.0, 1.0, 1.0, 1.0, None, None, 0.0, "at_average", "no_data"),
        (
            1.0,
            1.125,
            1.125,
            1.25,
            1.0,
            0.25,
            25.0,
            0.25,
            "above_average",
            "strengthening",
        ),
        (
            1.25,
            3.5 / 3,
            3.5 / 3,
            1.25,
            1.0,
            0.0,
            0.0,
            0.25,
            "above_average",
            "unchanged",
        ),
        (
            1.25,
            1.125,
            1.125,
            1.25,
            1.0,
            -0.25,
            -20.0,
            0.25,
            "below_average",
            "weakening",
        ),
    ]


def test_rolling_windows_span_7_and_30_rows(spark):
    facts_df = build_facts_from_rows(
        spark, make_daily_rates("EUR", "USD", [211] + [1] * 30)
    ).orderBy("rate_date")
    rows = rows_of(
        facts_df.select("rolling_7d_avg", "rolling_30d_avg", "rolling_30d_max")
    )
    assert [rows[6][0], rows[7][0]] == [31.0, 1.0]
    assert [rows[29][1:], rows[30][1:]] == [(8.0, 211.0), (1.0, 1.0)]


def test_constant_rate_is_always_labelled_at_average(spark):
    constant_rates = [
        row
        for rate in (0.1, 0.01053, 7.7777)
        for row in make_daily_rates("USD", str(rate), [rate] * 45)
    ]
    assert rows_of(
        build_facts_from_rows(spark, constant_rates)
        .select("vs_30d_avg_label")
        .distinct()
    ) == [("at_average",)]


def test_staging_drops_invalid_rates_and_normalizes_codes(spark):
    invalid_rows = [
        (NEW_YEARS_DAY, "EUR", "USD", rate, LOADED_AT) for rate in (0.0, -1.0, None)
    ]
    valid_rows = [
        (NEW_YEARS_DAY, " eur ", target, 2.0, LOADED_AT)
        for target in ("usd", "\tré", None)
    ]
    create_staging_view(
        rates(
            spark, [*invalid_rows, (None, "EUR", "USD", 1.0, LOADED_AT), *valid_rows]
        ),
        "dev_staging",
    )
    keys_df = spark.sql("SELECT rate_key FROM dev_staging_stg_fx_rates")
    assert_same_rows(
        keys_df, [("2025-01-01_EUR_USD",), ("2025-01-01_EUR_\tRÉ",), (None,)]
    )


def test_percentages_and_labels_are_scale_invariant(spark, small_dir):
    raw_df = read_source(spark, small_dir, "raw_fx_rates")
    compared_columns = (
        "rate_key",
        "daily_change_pct",
        "daily_trend",
        "vs_30d_avg_label",
    )
    doubled_df = raw_df.withColumn("exchange_rate", F.col("exchange_rate") * 2)
    assert_same_rows(
        *(
            build_facts(stage_rates(df)).select(*compared_columns)
            for df in (raw_df, doubled_df)
        )
    )


@pytest.mark.parametrize("digits", [4, 6])
def test_rounds_half_away_from_zero(spark, digits):
    def reference_round(value):
        if value is None or not math.isfinite(value * 10**digits):
            return value
        return (
            float(Decimal(value * 10**digits).to_integral_value(ROUND_HALF_UP))
            / 10**digits
            + 0.0
        )

    rng = random.Random(digits)
    values = [(rng.randint(-(10**7), 10**7) + 0.5) / 10**digits for _ in range(3000)]
    values += [math.nextafter(value, 0.0) for value in values]
    values += [None, math.nan, math.inf, -math.inf, 1e305, -1e-9, 0.0, 2.0**60]
    rounded_df = create_df(spark, "x double", [(value,) for value in values]).select(
        round_half_away(F.col("x"), digits)
    )
    assert [repr(value) for (value,) in rows_of(rounded_df)] == [
        repr(reference_round(value)) for value in values
    ]


def test_exact_mean_matches_decimal_arithmetic(spark):
    def reference_mean(values):
        with localcontext(prec=60):
            mean = sum(Decimal(repr(value)) for value in values) / len(values)
            return float(mean.quantize(Decimal("1e-6"), ROUND_HALF_UP))

    rng = random.Random(3)
    groups = [
        [
            round(rng.uniform(-1, 1) * 10**exponent, decimals)
            for _ in range(rng.choice([1, 2, 2, 4, 20]))
        ]
        for exponent in range(-4, 8)
        for decimals in (5, 6, 7, 12, 20)
        for _ in range(20)
    ]
    groups += [
        [round(magnitude * rng.uniform(1, 2), decimals) for _ in range(row_count)]
        for magnitude in (5e8, 2e9, 1e12, -1e12, 1e15)
        for decimals in (2, 6, 9)
        for row_count in (2, 2, 2, 4, 30, 31)
    ]
    groups += [
        [5e8 + 1e-6, 5e8 + 2e-6],
        [2e9 + 15.5] + [2e9 + 0.5] * 30,
        [3e20, 1e20, -4e20, 1e-5],
        [1e-6, -1e-21],
    ]
    groups += [
        [1.0000004999999, 1.0000005000001],
        [1.0000004999998, 1.0000005000001],
        [-0.000001, -0.000002],
    ]
    df = create_df(
        spark,
        "id int, x double",
        [(key, value) for key, values in enumerate(groups) for value in values],
    )
    means_df = df.groupBy("id").agg(exact_rounded_mean(F.col("x"), 6))
    assert sorted(rows_of(means_df)) == list(enumerate(map(reference_mean, groups)))


def test_exact_mean_falls_back_to_double_outside_decimal_range(spark):
    groups = [[1.0, math.inf], [1.0, math.nan], [1e300, 3e300], [9e26] * 16, [None]]
    df = create_df(
        spark,
        "id int, x double",
        [(key, value) for key, values in enumerate(groups) for value in values],
    )
    means_df = df.groupBy("id").agg(exact_rounded_mean(F.col("x"), 6))
    assert_same_rows(means_df, list(enumerate([math.inf, math.nan, 2e300, 9e26, None])))


def test_count_weekdays_between(spark):
    days = [NEW_YEARS_DAY + timedelta(days=offset) for offset in range(-9, 12)]
    date_ranges = [(start, end) for start in days for end in days if start <= end]
    counts_df = create_df(spark, "start date, end date", date_ranges).select(
        count_weekdays_between(F.col("start"), F.col("end"))
    )
    weekdays = [day for day in days if day.weekday() < 5]
    assert rows_of(counts_df) == [
        (sum(start < day <= end for day in weekdays),) for start, end in date_ranges
    ]
