"""A small dataset of edge cases. All rows and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, time, timedelta

from tests.support import LOADED_AT, make_daily_rates

WEEKDAYS = [
    day
    for day in (date(2024, 11, 1) + timedelta(days=offset) for offset in range(400))
    if day.weekday() < 5
]
LAST_DAY = WEEKDAYS[-1]


def build_sources() -> dict[str, list[tuple]]:
    runs, responses = _daily_runs()
    return {
        "raw_fx_rates": _raw_rates(),
        "incoming_rates": _incoming_rates(),
        "range_payloads": _history_responses(),
        "daily_payloads": responses,
        "load_runs": runs,
        "currency_meta": _CURRENCY_LIST,
        "currency_csv_lines": list(enumerate(_CSV_LINES)),
        "events": _AMOUNTS,
    }


def _raw_rates() -> list[tuple]:
    rng = random.Random(7)
    rows = []
    initial_rates = {
        "EUR/USD": 1.1,
        "INR/USD": 0.012,
        "USD/GBP": 0.8,
        "EUR/GBP": 0.88,
        "INR/AAA": 0.3,
        "USD/AAA": 25.0,
    }
    for pair, rate in {
        **initial_rates,
        "EUR/AAA": 27.5,
        "USD/EUR": 0.9,
        "GBP/AAA": 31.0,
        "BBB/AAA": 2.0,
    }.items():
        for day in WEEKDAYS:
            rate *= math.exp(rng.gauss(0, 0.004))
            outlier_factor = 10 if rng.random() < 0.01 else 1
            if (
                rng.random() < (0.4 if pair == "USD/EUR" else 0.93)
                and day != WEEKDAYS[50]
            ):
                rows.append(
                    (
                        day,
                        *pair.split("/"),
                        float(f"{rate * outlier_factor:.5g}"),
                        datetime.combine(day, time(20)),
                    )
                )

    # Case and whitespace variants of existing keys: duplicates, later rates, and conflicts at the same timestamp.
    for day, base, target, rate, loaded_at in rng.sample(rows, 40):
        rows.append((day, base.lower(), target, rate, loaded_at))
        rows.append(
            (
                day,
                base,
                f" {target} ",
                rate * 1.01,
                loaded_at + timedelta(days=rng.choice([0, 0, 45])),
            )
        )

    chain = ["EUR", "P7", "P2", "P9", "P1", "P5", "P3"]
    for index, edge in enumerate(zip(chain, chain[1:], strict=False)):
        rows += make_daily_rates(*(edge if index % 2 else edge[::-1]), [0.12345] * 35)
    rows += make_daily_rates("ISL", "AND", [0.1] * 19 + [0.2, 0.3])
    rows += make_daily_rates("ISL", "ANE", [0.1] * 18 + [0.2, 0.3, 0.4])
    rows += make_daily_rates("EUR", "NAN", [1.0, math.nan, math.nan, 2.0] + [3.0] * 35)
    rows += make_daily_rates(
        "EUR", "INF", [1.0, math.inf, math.inf, 2.0, -math.inf, 0.0, -1.0]
    )
    rows += make_daily_rates("EUR", "HLF", [0.000001, 0.000002]) + make_daily_rates(
        "EUR", "HLG", [1.0000005, 1.0000015, 1.0000025]
    )
    rows += make_daily_rates("USD", "BIG", [1e18, 1e-18, 1e40, 3.0]) + make_daily_rates(
        "USD", "WEE", [1e-9, 2e-9]
    )
    rows += (
        make_daily_rates("EUR", "EUR", [1.5] * 25)
        + make_daily_rates("SLF", "SLF", [1.0])
        + make_daily_rates("EUR", "", [2.0, 2.5])
    )
    rows += (
        make_daily_rates("EUR", "usd\t", [1.0, 1.2])
        + make_daily_rates("EUR", 'é, "x"', [4.0])
        + make_daily_rates("EUR", "\U0001f4b1", [5.0])
    )
    rows += (
        make_daily_rates("gbp", "USD", [1.2])
        + make_daily_rates(" GBP", "USD", [1.3])
        + make_daily_rates("GBP", "ONE", [7.0], date(2023, 5, 5))
    )
    rows += (
        make_daily_rates("A_B", "C", [1.0])
        + make_daily_rates("A", "B_C", [1.0])
        + make_daily_rates("A/B", "C", [1.0])
        + make_daily_rates("A", "B/C", [2.0])
    )
    return rows


def _incoming_rates() -> list[tuple]:
    rng = random.Random(11)
    rows = []
    for day in WEEKDAYS[-36:] + [
        LAST_DAY + timedelta(days=offset) for offset in (3, 4, 40)
    ]:
        for pair, baseline_rate in {
            "EUR/USD": 1.1,
            "INR/USD": 0.012,
            "EUR/AAA": 27.5,
            "inr/ aaa": 0.3,
            "USD/NEW": 4.0,
        }.items():
            for _ in range(
                rng.randint(4, 14) if pair == "EUR/USD" else rng.randint(0, 3)
            ):
                loaded_at = datetime.combine(day, time(21)) + timedelta(
                    minutes=15 * rng.randint(0, 16)
                )
                rate = baseline_rate * rng.choice(
                    [1.0, 1.0, 1.0, 1.001, 1.002, 0.5, 2.0]
                )
                rows.append((day, *pair.split("/"), rate, loaded_at))
    late_loaded_at = datetime.combine(LAST_DAY, time(12))
    rows += [
        (day, "EUR", "USD", 1.11, late_loaded_at)
        for day in (WEEKDAYS[0], WEEKDAYS[100], WEEKDAYS[50], date(2024, 1, 1))
    ]
    rows += [
        (date(2025, 1, 2), "EUR", "NAN", 1.5, late_loaded_at),
        (date(2025, 1, 1), "EUR", "HLF", 0.000001, late_loaded_at),
    ]
    rows += [(date(2025, 1, 1), "EUR", "HLG", 9.0, LOADED_AT)]
    delays = (
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    )
    rows += [(LAST_DAY, "USD", "GAP", 1.0, late_loaded_at + delay) for delay in delays]
    rows += [
        (LAST_DAY, "EUR", "USD", rate, late_loaded_at)
        for rate in (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
    ]
    rows += [
        (LAST_DAY, "EUR", target, 1.0, late_loaded_at)
        for target in (None, "", "  ", " eur")
    ]
    rows += [
        (None, "EUR", "USD", 1.0, late_loaded_at),
        (None, "", None, None, late_loaded_at),
        (LAST_DAY, " ", "USD", 1.0, late_loaded_at),
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _history_responses() -> list[tuple]:
    existing_date = WEEKDAYS[3].isoformat()
    bodies = [
        f'{{"rates":{{"{existing_date}":{{"USD":9.5,"usd":9.6,"EUR":1}},"2022-02-28":{{"USD":1.5,"ZER":0,"NEG":-2}}}}}}',
        '{"base":"XXX","rates":{"2022-02-28":{"USD":"1.6","NEW":1,"NEW":2E0},"2022-03-01":{}},"more":{"rates":[1]}}',
        '\n{ "rates" : { "2022-02-28" : { "USD" : 1.7, "NEW" : 3 } } }\n',
        '{"rates":{"2025-01-02":{"NAN":1.0}}}',
        '{"rates":{}}',
        '{"rates":{"2022-02-29":{"USD":1}}}',
        '{"rates":{"2022-2-28":{}}}',
        '{"rates":{"2022-02-28":{"USD":1,"BAD":null}}}',
        '{"rates":{"2022-02-28":{"USD":"NaN"}}}',
        '{"rates":{"2022-02-28":[]}}',
        '{"rates":[]}',
        "{}",
        '{"rates":{"2022-02-28":{"USD":1}}',
        '{"rates":{"2022-02-28":{"USD":1}}} and more',
        '[{"rates":{}}]',
        "<html></html>",
        "",
        None,
    ]
    responses = [(200, body) for body in bodies] + [
        (404, "{}"),
        (503, bodies[0]),
        (None, None),
    ]
    return [
        (
            response_id,
            "EUR",
            date(2022, 1, 1),
            LAST_DAY,
            status,
            LOADED_AT + timedelta(hours=response_id == 0),
            body,
        )
        for response_id, (status, body) in enumerate(responses)
    ]


def _daily_runs() -> tuple[list[tuple], list[tuple]]:
    runs, responses = [], []

    def add_run(
        run_id,
        requested_date,
        hour,
        response_date=None,
        bases=("EUR", "USD", "INR"),
        extra_responses=(),
    ):
        started_at = datetime.combine(LAST_DAY, time(hour))
        if requested_date:
            runs.append((run_id, requested_date, 1, started_at))
        for base, status, body in [
            *[(base, 200, None) for base in bases],
            *extra_responses,
        ]:
            rates = {"USD": 1.0 + len(responses) / 64, "AAA": 20.0 + run_id}
            body = body or json.dumps(
                {"date": (response_date or requested_date).isoformat(), "rates": rates}
            )
            responses.append(
                (
                    len(responses),
                    run_id,
                    base,
                    status,
                    started_at + timedelta(minutes=len(responses)),
                    body,
                )
            )

    new_date = LAST_DAY + timedelta(days=30)
    add_run(5, LAST_DAY, 20)
    add_run(4, LAST_DAY, 20, bases=("EUR", "USD", "INR", "GBP"))
    add_run(3, LAST_DAY, 21, extra_responses=[("EUR", 500, None)])
    add_run(
        2,
        WEEKDAYS[20] + timedelta(days=1),
        8,
        response_date=WEEKDAYS[20],
        bases=("EUR", "EUR", "USD", "INR", "GBP"),
    )
    add_run(1, new_date, 9)
    add_run(6, new_date, 10, bases=("EUR", "USD", "inr"))
    add_run(7, new_date, 11, extra_responses=[("INR", 404, "{}")])
    add_run(
        8,
        new_date,
        12,
        bases=("EUR", "INR"),
        extra_responses=[("USD", 200, f'{{"date":"{new_date}","rates":{{"USD":1}}}}')],
    )
    add_run(9, new_date, 13, bases=())
    add_run(
        10,
        new_date,
        14,
        extra_responses=[
            ("EUR", None, None),
            ("EUR", 404, None),
            ("USD", 200, '{"date":"2025-13-01","rates":{}}'),
        ],
    )
    add_run(
        11,
        date(2023, 5, 5),
        15,
        extra_responses=[("EUR", 200, f'{{"date":"{new_date}","rates":{{"ZZZ":1}}}}')],
    )
    add_run(99, None, 16, response_date=new_date)
    return runs, responses


_CURRENCY_LIST = [
    ("EUR", "Euro", "North", "€", True),
    ("USD", ' Dollar, "new"\\ ', "north", "", None),
    ("USD", "Dollar\nsecond line\r\nthird\rfourth", "West", None, False),
    ("AAA", None, None, "\\", True),
    ("GBP", "Pound", "", "£", False),
    ("GBP", "Pound", "", "£", False),
    ("inr", "Rupee", "South", "₹", True),
    ("OLD", "Withdrawn", "West", "o", False),
    ("NUL", None, None, None, None),
    (None, "Nameless", "East", "?", True),
]

_CSV_LINES = [
    "currency_code,currency_name,region,currency_symbol,is_major",
    "EUR,Old name,North,€,no",
    "EUR,Euro,North,€, YES \r",
    '"USD"," Dollar, ""new""\\ ","north","",""',
    "GBP,Pound,,£,0",
    "NUL,,,,",
    ' inr ,"""",#,\\, ',
    "#AB,Hash,East,#,t",
    ",Nameless,East,?,Y",
    "",
    "\r",
    "FEW,Too few,East",
    "MNY,Too many,East,m,true,",
    "FLG,Bad flag,East,f,maybe",
    'QUO,"Open quote,East,q,true',
    'QUP,"After" quote,East,q,true',
]

_AMOUNTS = [
    (1, datetime(2020, 1, 1), 10.0),
    (2, datetime(2025, 1, 4, 23, 59, 59, 999999), 10.0),
    (2, datetime(2025, 1, 4, 23, 59, 59, 999999), 10.0),
    (3, datetime(2031, 1, 1), -2.5),
    (4, None, 1.0),
    (5, datetime(2025, 6, 2), None),
    *[
        (10 + offset, datetime(2024, 10, 30) + timedelta(days=offset), 3.0)
        for offset in range(30)
    ],
]
