"""Repartitioning by row count, so that task size stays constant as the input grows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Spark config key and default for the target number of rate rows per task.
ROWS_PER_TASK = ("spark.ratemill.shuffle.rowsPerTask", "1000000")


def spread(
    df: DataFrame, key_cols: Sequence[str], row_count: int, row_weight: int = 1
) -> DataFrame:
    """Repartition roughly `row_count` rows by a key with few rows per value. Each row counts as `row_weight` rate rows.

    Spark sizes partitions by compressed bytes and never exceeds the configured partition count. Rates compress so
    well that such a partition can grow twentyfold once it is sorted, widened or grouped.
    """
    spark = df.sparkSession
    num_tasks = row_count * row_weight / int(spark.conf.get(*ROWS_PER_TASK))
    if num_tasks <= 1:
        return df.repartition(*key_cols)
    num_cores = spark.sparkContext.defaultParallelism
    return df.repartition(math.ceil(num_tasks / num_cores) * num_cores, *key_cols)
