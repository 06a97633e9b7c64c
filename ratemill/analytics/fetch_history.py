"""Fetch-level rate analytics: rolling measures, revision history and point-in-time snapshots.

The data can be heavily skewed: one pair, even on a single date, may account for a large share of all fetches.
These transformations avoid processing such a key in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.domain import (
    PAIR_SHUFFLE_KEY,
    RATE_SHUFFLE_KEY,
    LONG_WINDOW_ROWS,
    PAIR_COLUMNS,
    RATE_KEY,
)
from ratemill.functions.dates import period_start
from ratemill.ingest.feed import get_accepted_fetches, read_fetches
from ratemill.models.enriched import ROW_ORDER, with_rolling_measures
from ratemill.operators.extremes import last_per_key
from ratemill.operators.long_groups import BLOCK_ROWS, split_into_blocks
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize
from ratemill.sources.warehouse import create_scratch_warehouse

# Maps the daily measure columns to their names at fetch grain, where windows count fetches instead of days.
_PER_FETCH_COLUMN_NAMES = {
    "prev_day_rate": "prev_rate",
    "rolling_7d_avg": "rolling_7_avg",
    "rolling_30d_avg": "rolling_30_avg",
    "rolling_30d_max": "rolling_30_max",
    "rolling_30d_min": "rolling_30_min",
}


def measures_per_fetch(fetches: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add a sequence number and the fact table's rolling measures to each pair's distinct fetches.

    Windows span date boundaries and gaps.
    """
    blocks, window = split_into_blocks(
        fetches, PAIR_SHUFFLE_KEY, ROW_ORDER, LONG_WINDOW_ROWS - 1, block_rows
    )
    measures = with_rolling_measures(blocks, window).filter("NOT is_lookback")
    return measures.select(
        *PAIR_COLUMNS, "seq_no", *ROW_ORDER, *_PER_FETCH_COLUMN_NAMES
    ).withColumnsRenamed(_PER_FETCH_COLUMN_NAMES)


def revision_history(fetches: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build an SCD Type 2 history of each daily rate. A version is valid from its first fetch until the next version.

    Ties on `loaded_at` are resolved by taking the highest rate. Reverting to an earlier rate starts a new version.
    """
    blocks, window = split_into_blocks(
        fetches, RATE_SHUFFLE_KEY, ["loaded_at"], 1, block_rows
    )
    rate_changed = (
        ~F.lag("exchange_rate").over(window).eqNullSafe(F.col("exchange_rate"))
    )
    block_end = F.max("seq_no").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    version_start = F.when(rate_changed, F.struct("seq_no", "loaded_at"))
    flagged = blocks.withColumns(
        {"start": version_start, "block_end": block_end}
    ).filter("NOT is_lookback")

    versions = flagged.filter(F.col("start").isNotNull()).withColumns(
        {
            "number_in_block": F.row_number().over(window),
            "next_in_block": F.lead("start").over(window),
        }
    )
    next_version = F.coalesce("next_in_block", "next_after_block")
    end_seq_no = F.coalesce(next_version.seq_no, F.coalesce("key_end", "block_end") + 1)
    return versions.join(
        _cross_block_context(flagged), [*RATE_KEY, "block"], "left"
    ).select(
        *RATE_KEY,
        (F.coalesce("versions_before", F.lit(0)) + F.col("number_in_block")).alias(
            "version_no"
        ),
        "exchange_rate",
        F.col("loaded_at").alias("valid_from"),
        next_version.loaded_at.alias("valid_to"),
        (end_seq_no - F.col("seq_no")).alias("fetches"),
    )


def _cross_block_context(flagged: DataFrame) -> DataFrame:
    """For each block of a split key, return the prior version count, next version start and the key's last `seq_no`."""
    per_block = flagged.filter(F.col("block").isNotNull()).groupBy(*RATE_KEY, "block")
    per_block = per_block.agg(
        F.count("start").alias("versions"),
        F.min("start").alias("first_start"),
        F.max("seq_no").alias("end"),
    )
    desc_window = Window.partitionBy(*RATE_KEY).orderBy(F.desc("block"))
    later_blocks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = (
        Window.partitionBy(*RATE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return per_block.select(
        *RATE_KEY,
        "block",
        F.sum("versions").over(earlier_blocks).alias("versions_before"),
        F.min("first_start").over(later_blocks).alias("next_after_block"),
        F.first("end").over(desc_window).alias("key_end"),
    )


def get_month_end_snapshots(rates: DataFrame) -> DataFrame:
    """Return each pair's latest rate loaded before each `cutoff`, with a cutoff at the end of every month with a load.

    Rows are first reduced to one per pair and load month to keep the window partitions small.
    """
    cutoff = F.add_months(period_start("loaded_at", "month"), 1)
    monthly = materialize(
        last_per_key(
            rates.withColumn("cutoff", cutoff), [*PAIR_SHUFFLE_KEY, "cutoff"], ROW_ORDER
        )
    )
    all_cutoffs = monthly.select(F.collect_set("cutoff")).scalar()
    window = Window.partitionBy(*PAIR_SHUFFLE_KEY).orderBy("cutoff")
    running_latest = monthly.withColumns(
        {
            "known": F.max(F.struct(*ROW_ORDER)).over(window),
            "next_cutoff": F.lead("cutoff").over(window),
        }
    )
    cutoffs_until_next_load = "filter(cutoffs, day -> day >= cutoff AND (next_cutoff IS NULL OR day < next_cutoff))"
    snapshots = running_latest.withColumn("cutoffs", all_cutoffs).withColumn(
        "cutoff", F.explode(F.expr(cutoffs_until_next_load))
    )
    return snapshots.select(
        "cutoff",
        *PAIR_COLUMNS,
        "known.rate_date",
        "known.exchange_rate",
        "known.loaded_at",
    )


def intraday_rolling_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling measures for every fetch in `data_dir`."""
    return measures_per_fetch(read_fetches(spark, data_dir))


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision history of the fetches in `data_dir` and return the stored table."""
    history = revision_history(read_fetches(spark, data_dir))
    return create_scratch_warehouse(spark).store("history", "rate_revisions", history)


def rates_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end point-in-time snapshots of the combined stored and incoming rates in `data_dir`."""
    all_rates = read_source(spark, data_dir, "raw_fx_rates").unionByName(
        read_source(spark, data_dir, "incoming_rates")
    )
    return get_month_end_snapshots(get_accepted_fetches(all_rates))
