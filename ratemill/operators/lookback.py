"""Incremental recomputation of a daily series without scanning its full history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY, RATE_SHUFFLE_KEY
from ratemill.operators.sieve import split_by_key_bitmap
from ratemill.operators.spread import spread
from ratemill.session import run_concurrently
from ratemill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)
from ratemill.sources.tables import Table, collect_distinct_dates

# Reads the rows with `rate_date` on or after the given date.
HistoryReader = Callable[[date], DataFrame]

# Extra days added to the estimated lookback period to allow for holidays and outages.
_LOOKBACK_BUFFER_DAYS = 21


def get_start_dates(df: DataFrame) -> DataFrame:
    """Return the earliest date for each currency pair as `start`."""
    return df.groupBy(*PAIR_SHUFFLE_KEY).agg(F.min("rate_date").alias("start"))


def read_with_lookback(
    read_history: HistoryReader, start_dates: DataFrame, depth: int
) -> DataFrame:
    """Read each pair in `start_dates` from its `start` onward, plus at least `depth` preceding rows where available.

    Window frames are row-based, so no fixed date range is guaranteed to cover them, although a few weeks is enough for
    almost every pair. Older partitions are scanned only if some pairs have too few rows, and only for those pairs.
    """
    start_dates, min_start = materialize_with_metric(start_dates, F.min("start"))
    if min_start is None:
        return read_history(date.max).limit(0)
    period = _estimate_lookback_period(depth)
    is_recent = F.col("rate_date") >= F.date_sub("start", period.days)
    df = (
        read_history(max(min_start, date.min + period) - period)
        .join(start_dates, list(PAIR_SHUFFLE_KEY))
        .filter(is_recent)
    )
    lookback_counts = (
        df.filter(F.col("rate_date") < F.col("start"))
        .groupBy(*PAIR_SHUFFLE_KEY)
        .count()
    )
    complete_pairs = lookback_counts.filter(F.col("count") >= depth)
    incomplete_pairs, incomplete_count = materialize_with_count(
        start_dates.join(complete_pairs, list(PAIR_SHUFFLE_KEY), "left_anti")
    )
    if incomplete_count:
        df = df.unionByName(
            read_history(date.min)
            .join(incomplete_pairs, list(PAIR_SHUFFLE_KEY))
            .filter(~is_recent)
        )
    return df.drop("start")


def filter_since_with_lookback(rates: DataFrame, start: date, depth: int) -> DataFrame:
    """Like `read_with_lookback`, but with one `start` for all pairs. The date filter is pushed down to the scan."""
    is_recent = F.col("rate_date") >= max(
        start, date.min + _estimate_lookback_period(depth)
    ) - _estimate_lookback_period(depth)
    is_before_start = F.col("rate_date") < start
    is_incomplete = (F.count_if(is_before_start) < depth) & ~F.bool_and(is_before_start)
    pairs = (
        rates.filter(is_recent)
        .groupBy(*PAIR_SHUFFLE_KEY)
        .agg(is_incomplete.alias("is_short"))
    )
    incomplete_pairs, incomplete_count = materialize_with_count(
        pairs.filter("is_short")
    )
    older_df = rates.filter(~is_recent & F.lit(incomplete_count > 0)).join(
        incomplete_pairs, list(PAIR_SHUFFLE_KEY), "left_semi"
    )
    return rates.filter(is_recent).unionByName(older_df)


def _estimate_lookback_period(depth: int) -> timedelta:
    return timedelta(days=depth * 7 // 5 + _LOOKBACK_BUFFER_DAYS)


def mark_affected(rates: DataFrame, changes: DataFrame, depth: int) -> DataFrame:
    """Add `is_affected`, which is true if the row's window frame of `depth` preceding rows covers a changed date.

    `changes` lists the pairs and dates whose rates were inserted, updated or deleted. All rows with the same pair and
    date get the same flag, so they can be replaced together.
    """
    pair_window = Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy("rate_date")
    change_markers = changes.select(
        *RATE_SHUFFLE_KEY, F.col("rate_date").alias("changed_on")
    )
    has_change_in_frame = F.col("last_change") >= F.coalesce(
        F.lag("rate_date", depth).over(pair_window), "last_change"
    )
    return (
        rates.unionByName(change_markers, allowMissingColumns=True)
        .withColumn("last_change", F.max("changed_on").over(pair_window))
        .filter(F.col("changed_on").isNull())
        .withColumn("affected_on", F.when(has_change_in_frame, F.col("rate_date")))
        .select(
            *rates.columns,
            F.max("affected_on")
            .over(pair_window)
            .eqNullSafe(F.col("rate_date"))
            .alias("is_affected"),
        )
    )


def recompute_affected_rows(
    table: Table,
    rates: DataFrame,
    changes: DataFrame,
    depth: int,
    add_metrics: Callable[[DataFrame], DataFrame],
    bookmark: int = 0,
) -> None:
    """Recompute the table rows affected by `changes`, rewriting only the partitions that contain them.

    `rates` holds the current rows of the changed pairs, including their lookback. `add_metrics` adds the table's
    remaining columns.
    """
    flagged_df, row_count = materialize_with_count(mark_affected(rates, changes, depth))
    stale_keys = (
        flagged_df.filter("is_affected")
        .select(*RATE_SHUFFLE_KEY)
        .union(changes.select(*RATE_SHUFFLE_KEY))
    )
    # With one row per pair, this side is far more likely to be broadcast, which avoids shuffling the wide stored rows.
    dates_per_pair = stale_keys.groupBy(*PAIR_SHUFFLE_KEY).agg(
        F.sort_array(F.collect_set("rate_date")).alias("outdated")
    )
    stale_df, dates = run_concurrently(
        table.spark,
        lambda: materialize(dates_per_pair),
        lambda: collect_distinct_dates(stale_keys, "rate_date"),
    )
    is_stale = F.array_contains("outdated", F.col("rate_date")).eqNullSafe(True)
    candidate_df, unmatched_df = split_by_key_bitmap(
        table.read(dates), stale_df.withColumn("rate_date", F.explode("outdated"))
    )
    unchanged_df = unmatched_df.unionByName(
        candidate_df.join(stale_df, list(PAIR_SHUFFLE_KEY), "left")
        .filter(~is_stale)
        .drop("outdated")
    )
    recomputed_df = (
        add_metrics(spread(flagged_df, PAIR_SHUFFLE_KEY, row_count))
        .filter("is_affected")
        .select(*unchanged_df.columns)
    )
    table.replace(unchanged_df.union(recomputed_df), dates, bookmark)
