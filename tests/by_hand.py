"""Plain Python helpers for brute-force reference implementations of logic that SQL cannot express."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

import numpy as np


def clean_currency_code(code: str | None) -> str | None:
    return code and code.strip(" ").upper()


def is_valid_rate(rate: float | None) -> bool:
    return rate is not None and 0 < rate < math.inf


def is_accepted(row: tuple) -> bool:
    day, base, target, rate, _ = row
    return (
        bool(day and clean_currency_code(base) and clean_currency_code(target))
        and clean_currency_code(base) != clean_currency_code(target)
        and is_valid_rate(rate)
    )


def clean_incoming_rates(incoming_rows) -> set[tuple]:
    accepted_rows = filter(is_accepted, incoming_rows)
    return {
        (day, clean_currency_code(base), clean_currency_code(target), rate, loaded_at)
        for day, base, target, rate, loaded_at in accepted_rows
    }


def series(raw_rows) -> dict[tuple, dict]:
    """Return each currency pair's latest valid rate per date, in date order."""
    rates_by_pair = defaultdict(dict)
    valid_rows = [row for row in raw_rows if is_valid_rate(row[3])]
    for day, base, target, rate, _ in sorted(
        valid_rows, key=lambda row: (row[0], row[4], row[3])
    ):
        rates_by_pair[clean_currency_code(base), clean_currency_code(target)][
            day
        ] = rate
    return rates_by_pair


def clipped_returns(raw_rows) -> dict[tuple, dict]:
    """Return each currency pair's clipped log returns, in date order."""
    return {
        pair: {
            day: max(-0.03, min(0.03, math.log(rates[day] / rates[prev_day])))
            for prev_day, day in pairwise(rates)
        }
        for pair, rates in series(raw_rows).items()
    }


def long_nonzero_return_series(raw_rows) -> dict[tuple, dict]:
    return {
        pair: returns
        for pair, returns in clipped_returns(raw_rows).items()
        if len(returns) >= 100 and any(returns.values())
    }


def eur_return_matrix(raw_rows) -> tuple[list[str], np.ndarray]:
    """Return the target currencies of the EUR pairs and a currency-by-date matrix of their returns."""
    returns_by_target = {
        target: returns
        for (base, target), returns in long_nonzero_return_series(raw_rows).items()
        if base == "EUR"
    }
    days = sorted({day for returns in returns_by_target.values() for day in returns})
    return list(returns_by_target), np.array(
        [
            [returns.get(day, 0.0) for day in days]
            for returns in returns_by_target.values()
        ]
    )
