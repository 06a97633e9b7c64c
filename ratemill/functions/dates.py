"""Date expressions. They never convert to a zoned timestamp, so they are independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemill.functions.caching import built_once


@built_once
def period_start(col_name: str, grain: str) -> Column:
    """Truncate a date or timestamp to the start date of its day, week (Monday), month, quarter or year."""
    day = F.col(col_name).cast("date")
    return day if grain == "day" else F.trunc(day, grain)


def explode_periods(col_name: str, grains: Sequence[str]) -> Column:
    """Return a generator expression that emits one (`grain`, `period_start`) row per grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(col_name, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))


def list_days_in_months(months: Iterable[date]) -> list[date]:
    """Return every date in the given months."""
    return [
        month.replace(day=day + 1)
        for month in months
        for day in range(monthrange(month.year, month.month)[1])
    ]


def is_in_dates(col_name: str, dates: Collection[date]) -> Column:
    """Like `isin`, but passed to Spark as a single SQL expression, which is faster to build for hundreds of dates."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{col_name} IN ({literals})") if dates else F.lit(False)


def count_weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""

    def weekday_offset(day: Column) -> Column:
        return F.least(F.weekday(day), F.lit(4))

    weeks = F.datediff(F.trunc(end, "week"), F.trunc(start, "week")) / 7
    return weeks.cast("int") * 5 + weekday_offset(end) - weekday_offset(start)


@built_once
def year_number(col_name: str) -> Column:
    """Extract the year as a bigint, matching the mart schemas."""
    return F.year(col_name).cast("bigint")


@built_once
def month_number(col_name: str) -> Column:
    """Extract the month as a bigint, matching the mart schemas."""
    return F.month(col_name).cast("bigint")


@built_once
def hour_start(col_name: str) -> Column:
    """Truncate a `timestamp_ntz` column to the hour."""
    midnight = F.col(col_name).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(col_name))
