"""A well-formed landing dataset, small enough to verify job output by hand. All responses are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from tests.support import make_daily_rates

BASES = ("EUR", "USD", "INR")
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = (
    date(2025, 3, 3) + timedelta(days=offset) for offset in range(6)
)

STORED_RATES = [
    row for base in BASES for row in make_daily_rates(base, "AAA", [1, 2], MONDAY)
]
CSV_LINES = [
    "currency_code,currency_name,region,currency_symbol,is_major",
    "AAA,Ay,North,¤,no",
    "EUR,Euro,North,€,yes",
]

# (run id, requested date, response date, HTTP status per base currency). Later runs have higher ids.
_RUNS = [
    (1, TUESDAY, TUESDAY, (200, 200, 200)),
    (2, WEDNESDAY, WEDNESDAY, (200, 200, 200)),
    (3, THURSDAY, WEDNESDAY, (200, 200, 200)),
    (4, FRIDAY, FRIDAY, (200, 503, 200)),
    (5, SATURDAY, SATURDAY, (404, 404, 404)),
]


def run_start_time(run_id: int) -> datetime:
    return datetime(2025, 3, 10, run_id)


def sources() -> dict[str, list[tuple]]:
    """Return the rows for each source table. Each daily run reports a rate of `10 * run_id`."""
    responses = [
        (
            run_id,
            base,
            status,
            run_start_time(run_id),
            json.dumps({"date": str(response_date), "rates": {"AAA": 10 * run_id}}),
        )
        for run_id, _, response_date, statuses in _RUNS
        for base, status in zip(BASES, statuses, strict=True)
    ]
    history_body = json.dumps(
        {"rates": {"2025-02-28": {"AAA": 0.5, "EUR": 1}, str(MONDAY): {"AAA": 7}}}
    )
    return {
        "raw_fx_rates": STORED_RATES,
        "incoming_rates": [
            (TUESDAY, "eur", "AAA", 2.5, run_start_time(6)),
            (FRIDAY, "EUR", "BBB", 4.0, run_start_time(6)),
            (FRIDAY, "EUR", "BBB", -4.0, run_start_time(7)),
        ],
        "range_payloads": [
            (1, "EUR", MONDAY, MONDAY, 200, run_start_time(0), history_body),
            (2, "USD", MONDAY, MONDAY, 404, run_start_time(0), None),
        ],
        "daily_payloads": [
            (response_id, *response) for response_id, response in enumerate(responses)
        ],
        "load_runs": [
            (run_id, requested_date, 1, run_start_time(run_id))
            for run_id, requested_date, _, _ in _RUNS
        ],
        "currency_csv_lines": list(enumerate(CSV_LINES)),
        "events": [(1, run_start_time(1), 5.0)],
    }
