"""Tests for data skew handling.

With broadcast joins disabled and a hot key holding at least a third of the rows, each task must
still receive only a small share of the data.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ratemill.analytics import network
from ratemill.models.series import build_daily_series
from ratemill.operators.skew import ROWS_PER_SALT, salted_join
from ratemill.sources.warehouse import create_scratch_warehouse
from ratemill.streaming import alerts
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    make_daily_rates,
    create_df,
    rates,
    settings,
)

LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
    ROWS_PER_SALT[0]: "10",
}
CURRENCY_CODES = [f"C{index}" for index in range(900)]


def create_skewed_rates(spark):
    """Create rates where EUR is quoted only against USD, while USD and INR are quoted against every generated code."""
    quotes = [
        row
        for base in ("USD", "INR")
        for code in CURRENCY_CODES
        for row in make_daily_rates(base, code, [2])
    ]
    return rates(
        spark,
        quotes
        + make_daily_rates("EUR", "USD", [1])
        + make_daily_rates("INR", "USD", [1]),
    )


def create_hot_key_fetches(spark):
    day = date(2025, 1, 2)
    return rates(
        spark,
        [
            (day, "EUR", "USD", 9.0, LOADED_AT + timedelta(seconds=second))
            for second in range(900)
        ],
    )


def run_skewed_breakouts(spark):
    fetches_df = create_hot_key_fetches(spark)
    alerts.range_breakouts(
        create_scratch_warehouse(spark),
        fetches_df,
        build_daily_series(create_skewed_rates(spark)),
    ).on_batch(fetches_df)


def run_skewed_find_blocs(spark):
    network.find_pegged_blocs(
        rates(
            spark,
            [
                row
                for code in ("A", *CURRENCY_CODES)
                for row in make_daily_rates("B", code, [1] * 21)
            ],
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 20 END AS key"
    )
    lookup_df = create_df(
        spark,
        "key bigint, name string",
        [(0, "hub"), (0, "again"), (1, "one"), (99, "unused"), (None, "?")],
    )
    with settings(spark, LARGE_CLUSTER_CONF):
        assert_same_rows(
            salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
            skewed_df.join(lookup_df, "key", how),
        )
