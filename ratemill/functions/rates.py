"""Column expressions for currency codes, rate keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemill.domain import PAIR_COLUMNS
from ratemill.functions.caching import built_once


@built_once
def clean_code(name: str) -> Column:
    """Trim spaces from a currency code and uppercase it. Tabs and invisible characters are not removed."""
    return F.upper(F.trim(name))


def clean_pair_columns() -> dict[str, Column]:
    """Return normalized base and target currency columns, for use with `withColumns`."""
    return {name: clean_code(name) for name in PAIR_COLUMNS}


@built_once
def is_misspelled() -> Column:
    """Return true if normalization would change either currency code of the pair."""
    base_differs, target_differs = (
        clean_code(name) != F.col(name) for name in PAIR_COLUMNS
    )
    return base_differs | target_differs


@built_once
def rate_key() -> Column:
    """Concatenate date, base and target into a key, such as 2025-01-02_EUR_USD. Null if any part is null."""
    underscore = F.lit("_")
    return F.concat(
        F.col("rate_date").cast("string"),
        underscore,
        "base_currency",
        underscore,
        "target_currency",
    )


@built_once
def pair_label() -> Column:
    """Format the currency pair for display, such as EUR/USD."""
    return F.concat("base_currency", F.lit("/"), "target_currency")


def is_pair(base: str, target: str) -> Column:
    """Return true for rows of the given currency pair."""
    return (F.col("base_currency") == base) & (F.col("target_currency") == target)


def trend_label(rate: Column, previous: Column) -> Column:
    """Label the direction of the change from the previous rate."""
    return (
        F.when(previous.isNull(), "no_data")
        .when(rate > previous, "strengthening")
        .when(rate < previous, "weakening")
        .otherwise("unchanged")
    )
