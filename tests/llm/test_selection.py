"""Tests for top-N selection and deterministic sampling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratemill.llm.selection import deterministic_sample, top_n_by_size
from tests.support import rows_of


@pytest.mark.parametrize("count", [1, 37, 5_000])
def test_top_n_by_size_matches_full_sort(spark, count):
    df = spark.range(1_000).selectExpr("id", "nullif(id * 7 % 90, 5) AS size")
    expected_df = df.filter("size > 0").orderBy(F.desc("size"), "id").limit(count)
    assert rows_of(top_n_by_size(df, F.col("size"), count, "id")) == rows_of(
        expected_df
    )


def test_sample_is_independent_of_partitioning(spark):
    first, second = (
        rows_of(
            deterministic_sample(spark.range(0, 1_000, 1, num_partitions), "id", 50)
        )
        for num_partitions in (1, 7)
    )
    assert first == second and len(first) == 50 and max(first) > (500,)
