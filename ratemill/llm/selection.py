"""Top-N selection and deterministic sampling of thousands of rows from a table of any size.

A plain top-N makes every partition send its local top N rows to a single partition. Here a small histogram first finds
the cutoff, so that little more than N rows are shuffled. The table is scanned twice.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LEVELS_PER_DOUBLING = 8


def top_n_by_size(df: DataFrame, size: Column, n: int, tiebreak_col: str) -> DataFrame:
    """Return the `n` rows with the largest positive `size`, in descending order."""
    bucket = F.floor(F.log2(size) * _LEVELS_PER_DOUBLING)
    histogram = sorted(
        df.filter(size > 0).groupBy(bucket).count().collect(), reverse=True
    )
    cumulative_counts = zip(
        histogram, accumulate(row_count for _, row_count in histogram)
    )
    cutoff = next(
        (bucket_id for (bucket_id, _), total in cumulative_counts if total >= n), None
    )
    return (
        df.filter(size > 0 if cutoff is None else bucket >= cutoff)
        .orderBy(size.desc(), tiebreak_col)
        .limit(n)
    )


def deterministic_sample(
    df: DataFrame, key_col: str, n: int, seed: int = 0
) -> DataFrame:
    """Sample at most `n` rows by a hash of `key_col`, so the result does not depend on partitioning."""
    return top_n_by_size(
        df, 1 / (F.pmod(F.xxhash64(key_col, F.lit(seed)), F.lit(2**52)) + 1), n, key_col
    )
