"""Ordered operations on groups that are too large for a single task.

A window function sends all rows of a key to one task. These operators range-partition large groups instead, so the
rows stay ordered across many tasks and only per-partition counts are needed to compute each partition's offset.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemill.operators.extremes import last_per_key
from ratemill.sources.scratch import materialize, materialize_with_count

BLOCK_ROWS = 100_000

# Doubles span about 2,100 powers of two, which bounds the number of histogram buckets per key.
_BUCKETS_PER_OCTAVE = 64
_EXPONENT_OFFSET = 1075


def split_into_blocks(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    lookback: int,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, WindowSpec]:
    """Split large groups into overlapping blocks for window functions that look back at most `lookback` rows.

    Rows are deduplicated on `key_cols` and `order_cols`, keeping the one that sorts last by the remaining columns.
    Key and order columns must not contain nulls. Returns the window spec to use, and the rows with three extra columns:

    * `seq_no`: the 1-based row number within the whole group.
    * `block`: the block index within a large group; null if the group is small enough not to be split.
    * `is_lookback`: true for overlap rows copied from the previous block. Drop them after applying window functions.
    """
    if block_rows < lookback:
        raise ValueError("a block must be at least as long as the lookback")
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    group_sizes = df.groupBy(*key_cols).count()
    large_keys, large_key_count = materialize_with_count(
        group_sizes.filter(F.col("count") > block_rows).select(*key_cols)
    )
    blocked_df = df.withColumn("block", F.lit(None).cast("bigint"))
    base_window = Window.partitionBy(*key_cols)
    if large_key_count:
        # Range partitioning cannot separate duplicate rows, so deduplicate the large groups before shuffling them.
        large_df = df.join(large_keys, list(key_cols), "left_semi")
        deduped_df = (
            last_per_key(large_df, [*order_cols, *key_cols], other_cols)
            if other_cols
            else large_df.distinct()
        )
        block_ids = F.expr(
            f"sequence((seq_no - 1) div {block_rows}, (seq_no - 1 + {lookback}) div {block_rows})"
        )
        split_df = _with_sequence_number(deduped_df, key_cols, order_cols).select(
            *df.columns, F.explode(block_ids).alias("block")
        )
        blocked_df = blocked_df.join(
            large_keys, list(key_cols), "left_anti"
        ).unionByName(split_df)
        base_window = Window.partitionBy(*key_cols, "block")

    dedup_window = base_window.orderBy(*order_cols, *other_cols)
    same_as_next = [
        F.lead(name).over(dedup_window) == F.col(name) for name in order_cols
    ]
    is_last = ~reduce(operator.and_, same_as_next).eqNullSafe(True)
    blocked_df = (
        blocked_df.withColumn("is_last", is_last).filter("is_last").drop("is_last")
    )

    window = base_window.orderBy(*order_cols)
    block_start = F.zeroifnull("block") * block_rows
    seq_no = F.greatest(block_start - lookback, F.lit(0)) + F.row_number().over(window)
    return (
        blocked_df.withColumn("seq_no", seq_no).withColumn(
            "is_lookback", F.col("seq_no") <= block_start
        ),
        window,
    )


def exact_median(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` per key, averaging the two middle values if needed. Keys and values must be non-null.

    Spark's exact percentile holds all distinct values of a group in one task's memory. This function first uses a
    histogram to find bounds around the median. Clamping values to those bounds preserves the median and leaves only
    a few distinct values to shuffle and rank. The input is scanned twice.
    """
    bounded_df = df.join(
        materialize(_find_median_bounds(df, key_cols, value_col)), list(key_cols)
    )
    clamped = F.least(F.greatest(value_col, "low"), "high").alias(value_col)
    value_counts = _range_partition(
        bounded_df.groupBy(*key_cols, clamped).agg(F.count("*").alias("copies")),
        [*key_cols, value_col],
    )
    partition_stats = value_counts.groupBy(*key_cols, "slice").agg(
        F.sum("copies").alias("size")
    )
    partition_stats = partition_stats.withColumns(
        {
            "before": _partition_offset(key_cols),
            "total": F.sum("size").over(Window.partitionBy(*key_cols)),
        }
    )
    median_ranks = partition_stats.withColumn(
        "middle", F.expr("explode(array((total + 1) div 2, total div 2 + 1))")
    )
    median_ranks = median_ranks.filter("middle > before AND middle <= before + size")
    median_ranks = median_ranks.groupBy(*key_cols, "slice").agg(
        F.collect_list(F.col("middle") - F.col("before")).alias("places")
    )

    running_window = (
        Window.partitionBy(*key_cols, "slice")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    middle_values = (
        value_counts.join(median_ranks, [*key_cols, "slice"])
        .withColumn("reached", F.sum("copies").over(running_window))
        .withColumn("place", F.explode("places"))
        .filter("place > reached - copies AND place <= reached")
    )
    return middle_values.groupBy(*key_cols).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def _find_median_bounds(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the `low` and `high` bounds of the log-scale histogram buckets that contain each key's middle values."""
    magnitude = F.rint(
        (F.log2(F.abs(value_col)) + _EXPONENT_OFFSET) * _BUCKETS_PER_OCTAVE
    )
    buckets = df.groupBy(
        *key_cols, F.zeroifnull(F.signum(value_col) * magnitude).alias("level")
    )
    histogram = buckets.agg(
        F.count("*").alias("size"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    key_window = Window.partitionBy(*key_cols)
    count_cols = {
        "reached": F.sum("size").over(key_window.orderBy("level")),
        "total": F.sum("size").over(key_window),
    }
    median_buckets = histogram.withColumns(count_cols).filter(
        "2 * reached >= total AND 2 * (reached - size) <= total"
    )
    return median_buckets.groupBy(*key_cols).agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )


def _with_sequence_number(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `seq_no`, the 1-based row number per key. Rows must be unique on the key and order columns."""
    partitioned_df = _range_partition(df, [*key_cols, *order_cols])
    partition_stats = partitioned_df.groupBy(*key_cols, "slice").agg(
        F.count("*").alias("size"), F.min("position").alias("first")
    )
    offsets = materialize(
        partition_stats.select(
            *key_cols,
            "slice",
            (_partition_offset(key_cols) - F.col("first") + 1).alias("shift"),
        )
    )
    return partitioned_df.join(offsets, [*key_cols, "slice"]).withColumn(
        "seq_no", F.col("position") + F.col("shift")
    )


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID as `slice` and a `position` that is consecutive within it.

    Range boundaries are sampled and differ between evaluations. Materializing the result keeps them stable for all
    downstream reads and task retries.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    position_cols = {
        "slice": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _partition_offset(key_cols: Sequence[str]) -> Column:
    return F.sum("size").over(Window.partitionBy(*key_cols).orderBy("slice")) - F.col(
        "size"
    )
