"""Small test cases with hand-computed results. Each covers a tie, a gap or a boundary value."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from math import inf, log, nan, sqrt

import pytest

from ratemill.analytics import fetch_history, network, periods, risk, trends
from ratemill.quality import plausibility
from ratemill.reports import charts, conversion, dashboard
from ratemill.streaming import alerts, closes, intraday, loads
from tests.support import LOADED_AT, assert_same_rows, make_daily_rates, write_sources

LATER_LOADED_AT = LOADED_AT + timedelta(hours=1)
LN2 = log(2)


def day(day_number: int) -> date:
    """Return the date for `day_number`, where day 1 is Wednesday, 1 January 2025."""
    return date(2024, 12, 31) + timedelta(days=day_number)


def timestamp_at(day_number: int, hour: int, minute: int = 0) -> datetime:
    return datetime.combine(day(day_number), time(hour, minute))


def quotes(pair: str, rates_by_day: dict, loaded_at: datetime = LOADED_AT):
    return [
        (day(day_number), *pair.split("/"), float(rate), loaded_at)
        for day_number, rate in rates_by_day.items()
    ]


def fetches(pair: str, day_number: int, *timestamped_rates):
    return [
        (day(day_number), *pair.split("/"), float(rate), fetched_at)
        for fetched_at, rate in timestamped_rates
    ]


def raw(*row_lists):
    return {"raw_fx_rates": [row for rows in row_lists for row in rows]}


def incoming_source(*row_lists):
    return {"incoming_rates": [row for rows in row_lists for row in rows]}


# Deduplication keeps the later load on day 2 despite its lower rate, and the higher rate within one load on day 6.
# Day 7 is invalid, so the resulting series is 4, 2, 8 on days 1, 2 and 6.
TIED_QUOTES = (
    quotes("EUR/A", {1: 4, 2: 3, 6: 8, 7: 0})
    + quotes("eur/A", {2: 2}, LATER_LOADED_AT)
    + quotes("EUR/ a", {6: 7})
)
REGIONS = [
    ("A", None, "West", None, None),
    ("A", None, "East", None, None),
    ("b", None, "West", None, None),
]

EXAMPLES = {
    dashboard.latest_rates: (
        raw(TIED_QUOTES, quotes("EUR/B", {3: 5})),
        [
            ("EUR", "A", "EUR/A", day(6), 8.0, LOADED_AT, 2.0, 0),
            ("EUR", "B", "EUR/B", day(3), 5.0, LOADED_AT, None, 3),
        ],
    ),
    dashboard.headline_rates: (
        raw(
            quotes("EUR/USD", {1: 2, 2: 3}),
            quotes("INR/USD", {1: 0.125, 3: 1}),
            quotes("inr/USD", {1: 0.25}),
        ),
        [
            (day(1), "EUR/USD", 2.0, "quoted", True),
            (day(1), "USD/INR", 4.0, "inverse", True),
            (day(1), "EUR/INR", 8.0, "cross", True),
        ],
    ),
    dashboard.daily_movers: (
        raw(
            *(quotes(f"EUR/{code}", {1: 1, 5: 2}) for code in "KJIHGFEDCBA"),
            quotes("USD/A", {1: 4, 5: 3, 6: 3}),
        ),
        [
            (day(5), "gainer", rank, f"EUR/{code}", 2.0, 100.0, False)
            for rank, code in enumerate("ABCDEFGHIJ", 1)
        ]
        + [(day(5), "loser", 1, "USD/A", 3.0, -25.0, False)],
    ),
    dashboard.rate_trend: (
        raw(
            quotes("EUR/A", {-400: 1, 10: 2, 11: 6, 100: 3}), quotes("EUR/OLD", {10: 1})
        ),
        [
            (day(11), "EUR/A", 6.0, 3.0, "above_average"),
            (day(100), "EUR/A", 3.0, 3.0, "at_average"),
        ],
    ),
    dashboard.monthly_volatility_by_base: (
        raw(
            quotes("EUR/B", {1: 1, 31: 3, 32: 9}),
            quotes("EUR/A", {1: 3, 9: 5}),
            quotes("EUR/C", {1: 1, 2: inf}),
        ),
        [
            (day(1), "EUR", 2, 2.0, 2.0, 75.0, "A"),
            (day(32), "EUR", 1, 0.0, 0.0, 0.0, "B"),
        ],
    ),
    dashboard.region_distribution: (
        raw(
            quotes("EUR/A", {1: 1, 2: 2, 3: nan}),
            quotes("USD/A", {1: 4, 2: 9}),
            quotes("EUR/B", {1: 5, 2: 5, 3: 8}),
        )
        | {"currency_meta": REGIONS},
        [("East", 4, 2, 1.0, 9.0, 4.0, 3.0), ("Unknown", 3, 1, 5.0, 8.0, 6.0, 5.0)],
    ),
    dashboard.trend_cube: (
        raw(quotes("EUR/A", {1: 2, 30: 2, 31: 5, 32: 1})) | {"currency_meta": REGIONS},
        [
            (month, base, region, *counts)
            for month, counts in {
                day(1): (3, 1, 1, 0, 1, 1, 1, 0),
                day(32): (1, 1, 0, 1, 0, 0, 0, 1),
                None: (4, 1, 1, 1, 1, 1, 1, 1),
            }.items()
            for base in ("EUR", None)
            for region in ("East", None)
        ],
    ),
    charts.pair_trend_chart: (
        raw(
            quotes("EUR/USD", {0: 1, 1: 3, 182: 2}),
            quotes("USD/EUR", {1: 9, 181: 0.125}),
            quotes("INR/USD", {0: 0.5, 182: 0.25}),
        ),
        [
            ("EUR/USD", day(1), 3.0, "quoted", 2.0),
            ("EUR/USD", day(181), 8.0, "inverse", 4.0),
            ("USD/INR", day(0), 2.0, "inverse", 2.0),
            ("EUR/INR", day(182), 8.0, "cross", 5.0),
        ],
    ),
    conversion.rates_by_base_wide: (
        raw(TIED_QUOTES, quotes("INR/A", {2: 5}), quotes("GBP/A", {3: 1})),
        [
            (day(1), "A", 4.0, None, None),
            (day(2), "A", 2.0, None, 5.0),
            (day(6), "A", 8.0, None, None),
        ],
    ),
    conversion.rebased_rates: (
        raw(
            quotes("EUR/GBP", {1: 2}),
            quotes("EUR/A", {1: 6, 2: 6}),
            quotes("USD/GBP", {1: 4}),
            quotes("USD/A", {1: 4}),
        ),
        [
            (day(1), "A", "EUR", 3.0),
            (day(1), "EUR", "EUR", 0.5),
            (day(1), "USD", "USD", 0.25),
        ],
    ),
    conversion.calendar_filled_rates: (
        raw(TIED_QUOTES),
        [("EUR", "A", day(1), 4.0, day(1), 0), ("EUR", "A", day(6), 8.0, day(6), 0)]
        + [("EUR", "A", day(2 + age), 2.0, day(2), age) for age in range(4)],
    ),
    conversion.convert_amounts_asof: (
        raw(
            quotes("USD/EUR", {1: 3}),
            quotes("EUR/USD", {1: 2}),
            quotes("INR/USD", {5: 0.25}),
            quotes("USD/GBP", {6: 1}),
        )
        | {"events": [(1, timestamp_at(5, 0), 10.0)]},
        [
            (1, timestamp_at(5, 0), 10.0, "EUR", day(1), 3.0, 30.0),
            (1, timestamp_at(5, 0), 10.0, "INR", day(5), 4.0, 40.0),
            (1, timestamp_at(5, 0), 10.0, "GBP", None, None, None),
        ],
    ),
    periods.period_bars: (
        raw(TIED_QUOTES),
        [
            ("EUR", "A", "week", day(-1), 4.0, 4.0, 2.0, 2.0, 3.0, 2),
            ("EUR", "A", "week", day(6), *[8.0] * 5, 1),
        ]
        + [
            ("EUR", "A", grain, day(1), 4.0, 8.0, 2.0, 8.0, 14 / 3, 3)
            for grain in ("month", "quarter", "year")
        ],
    ),
    periods.month_end_performance: (
        raw(TIED_QUOTES, quotes("EUR/A", {-365: 1, 0: 4, 60: 6})),
        [
            ("EUR", "A", date(2024, 1, 1), 1.0, None, None, None),
            ("EUR", "A", date(2024, 12, 1), 4.0, None, None, None),
            ("EUR", "A", day(1), 8.0, 100.0, 100.0, 700.0),
            ("EUR", "A", day(60), 6.0, None, 50.0, None),
        ],
    ),
    trends.trend_streaks: (
        raw(
            quotes(
                "EUR/A",
                dict(
                    zip(range(1, 99, 3), [1, 2, 3, 4, 5, 6, 5, 4, 3, 2, 2, 2, 2, 2, 2])
                ),
            )
        ),
        [
            ("EUR", "A", day(4), day(16), "strengthening", 5, 1.0, 6.0, False),
            ("EUR", "A", day(31), day(43), "unchanged", 5, 2.0, 2.0, True),
        ],
    ),
    trends.moving_average_crossovers: (
        raw(
            make_daily_rates("EUR", "A", [5] * 30 + [6, 4, 3]),
            make_daily_rates("EUR", "PEG", [0.1] * 40),
        ),
        [("EUR", "A", day(33), "below", 33 / 7, 148 / 30)],
    ),
    trends.currency_strength_index: (
        raw(TIED_QUOTES, quotes("EUR/B", {1: 3, 6: 3})),
        [("EUR", day(2), 1, 0, 1, 50.0), ("EUR", day(6), 2, 1, 0, 100.0)],
    ),
    risk.rolling_return_volatility: (
        raw(make_daily_rates("EUR", "A", [1] * 31), quotes("EUR/A", {50: 2})),
        [
            ("EUR", "A", day(1), None, None),
            ("EUR", "A", day(31), 0.0, 0.0),
            ("EUR", "A", day(50), LN2, LN2 * sqrt(8.4)),
        ]
        + [("EUR", "A", day(day_number), 0.0, None) for day_number in range(2, 31)],
    ),
    risk.ewma_rate_volatility: (
        raw(TIED_QUOTES),
        [
            ("EUR", "A", day(1), 4.0, None),
            ("EUR", "A", day(2), 120 / 31, LN2),
            ("EUR", "A", day(6), 16 / 31 + 29 * 120 / 961, LN2 * sqrt(0.24 + 0.94)),
        ],
    ),
    risk.max_drawdown: (
        raw(
            quotes("EUR/A", {1: 4, 2: 4, 3: 2, 4: 2, 9: 4, 10: 8, 11: 4}),
            quotes("EUR/UP", {1: 1, 2: 1, 3: 2}),
        ),
        [
            ("EUR", "A", 0.5, day(1), day(3), day(9)),
            ("EUR", "UP", 0.0, None, None, None),
        ],
    ),
    risk.value_at_risk: (
        raw(
            make_daily_rates("EUR", "A", [64, 16, 8, 4, 2] + [1] * 96),
            make_daily_rates("EUR", "SHORT", [1] * 100),
        ),
        [("EUR", "A", day(101), 100, LN2, LN2 * 6 / 5)],
    ),
    risk.benchmark_beta: (
        raw(
            make_daily_rates("EUR", "USD", [1, 2] * 10 + [1]),
            make_daily_rates("EUR", "A", [4, 1] * 11),
            make_daily_rates("EUR", "GAP", [1, 0] + [1] * 19),
        ),
        [("EUR", "USD", 2025, 20, 1.0, 1.0), ("EUR", "A", 2025, 20, -2.0, -1.0)],
    ),
    network.conversion_routes: (
        raw(
            *(
                quotes(pair, {1: rate})
                for pair, rate in {
                    "EUR/A": 2,
                    "A/EUR": 9,
                    "B/EUR": 4,
                    "C/A": 8,
                    "B/C": 1,
                    "X/Y": 1,
                }.items()
            )
        ),
        [
            (day(1), "EUR", 0, None, 1.0),
            (day(1), "A", 1, "EUR", 2.0),
            (day(1), "B", 1, "EUR", 0.25),
            (day(1), "C", 2, "A", 0.25),
            (day(1), "X", None, None, None),
            (day(1), "Y", None, None, None),
        ],
    ),
    network.peg_blocs: (
        raw(
            make_daily_rates("C", "B", [1] * 19 + [2, 3]),
            make_daily_rates("B", "C", [1] * 21),
            make_daily_rates("D", "C", [1] * 21),
            make_daily_rates("A", "B", [1] * 20),
            make_daily_rates("E", "B", [1] * 18 + [2, 3, 4]),
        ),
        [("B", "B", 3, 1), ("C", "B", 3, 2), ("D", "B", 3, 1)],
    ),
    network.arbitrage_round_trips: (
        raw(
            quotes("EUR/A", {1: 2, 2: 2}),
            quotes("A/B", {1: 3}),
            quotes("EUR/B", {1: 4}),
        ),
        [(day(1), 3, 1.5), (day(1), 4, 1.0), (day(1), 5, 1.5), (day(2), 4, 1.0)],
    ),
    plausibility.rate_spikes: (
        raw(quotes("EUR/A", {1: 9, 2: 1, 3: 1.05, 9: 2, 10: 1, 11: 1, 12: 1})),
        [(day(9), "EUR", "A", 2.0, 1.0, 2.0)],
    ),
    plausibility.triangular_consistency: (
        raw(
            quotes("EUR/USD", {1: 2, 2: 2}),
            quotes("USD/A", {1: 500, 2: 500, 3: 1}),
            quotes("EUR/A", {1: 1001, 2: 998, 3: 7}),
        ),
        [(day(2), "EUR", "A", 998.0, 1000.0, 0.998)],
    ),
    fetch_history.intraday_rolling_measures: (
        incoming_source(
            fetches(
                "EUR/A",
                5,
                (timestamp_at(5, 9), 6),
                (timestamp_at(5, 9), 3),
                (timestamp_at(5, 9), 3),
            ),
            fetches("eur/A", 1, (timestamp_at(9, 9), 9)),
        ),
        [
            ("EUR", "A", 1, day(1), timestamp_at(9, 9), 9.0, None, 9.0, 9.0, 9.0, 9.0),
            ("EUR", "A", 2, day(5), timestamp_at(5, 9), 3.0, 9.0, 6.0, 6.0, 9.0, 3.0),
            ("EUR", "A", 3, day(5), timestamp_at(5, 9), 6.0, 3.0, 6.0, 6.0, 9.0, 3.0),
        ],
    ),
    fetch_history.rate_revision_history: (
        incoming_source(
            fetches(
                "EUR/A",
                1,
                (timestamp_at(1, 8), 2),
                (timestamp_at(1, 9), 1),
                (timestamp_at(1, 9), 2),
                (timestamp_at(1, 10), 3),
                (timestamp_at(7, 0), 2),
            )
        ),
        [
            (day(1), "EUR", "A", 1, 2.0, timestamp_at(1, 8), timestamp_at(1, 10), 2),
            (day(1), "EUR", "A", 2, 3.0, timestamp_at(1, 10), timestamp_at(7, 0), 1),
            (day(1), "EUR", "A", 3, 2.0, timestamp_at(7, 0), None, 1),
        ],
    ),
    fetch_history.rates_as_known: (
        incoming_source(
            fetches(
                "EUR/A",
                30,
                (timestamp_at(31, 23), 1),
                (timestamp_at(31, 23), 2),
                (timestamp_at(32, 0), 3),
            )
        )
        | raw(quotes("EUR/A", {1: 9})),
        [
            (day(32), "EUR", "A", day(30), 2.0, timestamp_at(31, 23)),
            (day(60), "EUR", "A", day(30), 3.0, timestamp_at(32, 0)),
            (day(91), "EUR", "A", day(30), 3.0, timestamp_at(32, 0)),
        ],
    ),
    intraday.stream_hourly_bars: (
        incoming_source(
            fetches(
                "EUR/A",
                1,
                (timestamp_at(1, 9), 3),
                (timestamp_at(1, 9), 2),
                (timestamp_at(1, 9), 2),
                (timestamp_at(1, 9, 59), 1),
                (timestamp_at(1, 10), 5),
                (timestamp_at(2, 9), 7),
            )
        ),
        [
            ("EUR", "A", timestamp_at(1, 9), 2.0, 3.0, 1.0, 1.0, 3),
            ("EUR", "A", timestamp_at(1, 10), 5.0, 5.0, 5.0, 5.0, 1),
        ],
    ),
    intraday.stream_cross_rates: (
        incoming_source(
            fetches(
                "EUR/A",
                1,
                (timestamp_at(1, 9), 3),
                (timestamp_at(1, 9), 6),
                (timestamp_at(1, 10), 5),
            ),
            fetches("INR/A", 1, (timestamp_at(1, 9, 59), 2)),
        ),
        [(timestamp_at(1, 9), "A", 6.0, 2.0, 3.0)],
    ),
    intraday.stream_fetch_sessions: (
        incoming_source(
            fetches(
                "EUR/A",
                1,
                (timestamp_at(1, 23, 45), 1),
                (timestamp_at(1, 23, 45), 2),
                (timestamp_at(2, 0, 15), 1),
                (timestamp_at(2, 0, 46), 1),
            )
        ),
        [
            ("EUR", "A", timestamp_at(1, 23, 45), timestamp_at(2, 0, 15), 3, 1),
            ("EUR", "A", timestamp_at(2, 0, 46), timestamp_at(2, 0, 46), 1, 1),
        ],
    ),
    closes.stream_latest_rates: (
        incoming_source(TIED_QUOTES, quotes("EUR/B", {1: 1})),
        [
            ("EUR", "A", day(6), 8.0, LOADED_AT, 2.0, 300.0),
            ("EUR", "B", day(1), 1.0, LOADED_AT, None, None),
        ],
    ),
    closes.stream_monthly_summary: (
        incoming_source(TIED_QUOTES, quotes("EUR/A", {31: 2, 32: 1})),
        [
            (day(1), "EUR", "A", 4, 4.0, 2.0, 8.0),
            (day(32), "EUR", "A", 1, 1.0, 1.0, 1.0),
        ],
    ),
    closes.stream_rolling_measures: (
        incoming_source(TIED_QUOTES),
        [
            ("EUR", "A", day(1), 4.0, None, 4.0, 4.0, 4.0, 4.0),
            ("EUR", "A", day(2), 2.0, 4.0, 3.0, 3.0, 4.0, 2.0),
            ("EUR", "A", day(6), 8.0, 2.0, 14 / 3, 14 / 3, 8.0, 2.0),
        ],
    ),
    alerts.stream_range_breakouts: (
        incoming_source(
            fetches(
                "EUR/A",
                9,
                (timestamp_at(9, 1), 105),
                (timestamp_at(9, 2), 106),
                (timestamp_at(9, 2), 106),
                (timestamp_at(9, 3), 18),
            ),
            quotes("EUR/A", {1: 1}),
        )
        | raw(quotes("EUR/A", {1: 100, 2: 20, 9: 500})),
        [
            (day(9), "EUR", "A", 106.0, timestamp_at(9, 2), "above", 20.0, 100.0),
            (day(9), "EUR", "A", 18.0, timestamp_at(9, 3), "below", 20.0, 100.0),
        ],
    ),
    loads.stream_insert_new_rates: (
        incoming_source(TIED_QUOTES)
        | raw(quotes("EUR/A", {1: 9}), quotes("eur/A", {2: 9})),
        quotes("EUR/A", {2: 3, 6: 7}),
    ),
    # The last two examples use synthetic API responses.
    loads.stream_payload_upsert: (
        raw(quotes("EUR/A", {1: 9}), quotes("EUR/B", {1: 9}, LATER_LOADED_AT))
        | {
            "load_runs": [(1, day(2), 1, LOADED_AT)],
            "daily_payloads": [
                (
                    1,
                    1,
                    "EUR",
                    200,
                    LOADED_AT,
                    '{"date": "2025-01-01", "rates": {"A": 5, "B": 5}}',
                ),
                (
                    2,
                    1,
                    "EUR",
                    200,
                    LOADED_AT,
                    '{"date": "2025-01-01", "rates": {"A": 4}}',
                ),
                (3, 1, "USD", 503, LOADED_AT, None),
            ],
        },
        quotes("EUR/A", {1: 4}) + quotes("EUR/B", {1: 9}, LATER_LOADED_AT),
    ),
    loads.stream_fetch_health: (
        {
            "daily_payloads": [
                (response_id, 1, "EUR", 404, timestamp_at(1, 9), None)
                for response_id in range(9)
            ]
            + [(9, 1, "EUR", None, timestamp_at(1, 9, 14), None)]
        },
        [(timestamp_at(1, 8, minute), "EUR", 9, 9, 0, False) for minute in (50, 55)]
        + [(timestamp_at(1, 9), "EUR", 10, 9, 1, False)]
        + [(timestamp_at(1, 9, minute), "EUR", 1, 0, 1, True) for minute in (5, 10)],
    ),
}


@pytest.fixture(scope="module")
def examples(started_cases, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def compare(query):
        tables, expected = EXAMPLES[query]
        assert_same_rows(
            query(spark, write_sources(root / query.__name__, **tables)), expected
        )

    return started_cases(test_a_query_gives_what_was_worked_out, compare)


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_a_query_gives_what_was_worked_out(request, examples, query):
    examples[request.node.name].result()
