"""Diff the marts of two namespaces before promoting a change."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.functions.numeric import nearly_equal
from ratemill.ingest.currency_list import load_currencies
from ratemill.operators.spread import spread
from ratemill.plans.build import rebuild_marts
from ratemill.plans.daily_load import run_daily_load
from ratemill.session import run_concurrently
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize_with_metric
from ratemill.sources.warehouse import (
    Warehouse,
    copy_currency_list,
    create_working_copy,
)

ROW_KEYS = {
    "fct_exchange_rates": "rate_key",
    "dim_currencies": "currency_code",
    "kpi_monthly_summary": "concat(string(rate_month), '_', currency_pair)",
}

# These columns come from floating-point sums, so they are compared with a relative tolerance.
APPROXIMATE_COLUMNS = ("rolling_7d_avg", "rolling_30d_avg")
TOLERANCE = 1e-9

# Marts whose row keys have a date prefix.
_DATE_KEYED_MARTS = ("fct_exchange_rates", "kpi_monthly_summary")
_BUCKETS_PER_DATE = 16

# Approximate memory use of a row during comparison, relative to one rate row.
_ROW_WEIGHT = 4


@dataclass(frozen=True)
class MartComparison:
    """The keys whose rows differ, as written to `audit/mart_differences`, and their count per mart."""

    differences: DataFrame
    keys_per_mart: dict[str, int]

    @property
    def differs(self) -> bool:
        return bool(self.keys_per_mart)


def compare_marts(
    warehouse: Warehouse, dev: str = "dev_marts", prod: str = "prod_marts"
) -> MartComparison:
    """Compare the three marts across two namespaces without modifying them. All marts must exist in both."""

    def diff_mart(name: str) -> DataFrame:
        mart_dfs = (
            warehouse.mart(mart_namespace, name).required().read()
            for mart_namespace in (dev, prod)
        )
        differing_keys = find_differing_keys(
            *mart_dfs, F.expr(ROW_KEYS[name]), name in _DATE_KEYED_MARTS
        )
        return differing_keys.select(F.lit(name).alias("table_name"), "*")

    differences = warehouse.store(
        "audit", "mart_differences", reduce(DataFrame.union, map(diff_mart, ROW_KEYS))
    )
    return MartComparison(
        differences, dict(sorted(differences.groupBy("table_name").count().collect()))
    )


def find_differing_keys(
    dev: DataFrame, prod: DataFrame, key: Column, dated: bool = False
) -> DataFrame:
    """Return the keys whose rows differ, with row counts and, for keys with one row per side, the changed columns.

    Null equals null and NaN equals NaN. Keys are hashed into buckets, and also bucketed by date prefix if `dated` is
    set. Buckets with the same row count and 128-bit checksum on both sides are skipped without shuffling their rows.
    The rest are shuffled once, and rows with duplicate keys are matched in sort order. Both inputs are scanned twice.
    """
    columns = sorted(dev.columns)
    sort_cols = [
        F.col("row")[name]
        for name in sorted(columns, key=lambda name: name in APPROXIMATE_COLUMNS)
    ]
    row_number = F.row_number().over(
        Window.partitionBy("series", "row_key", "is_dev").orderBy(*sort_cols)
    )
    dev, prod = (
        df.select(key.alias("row_key"), F.struct(*columns).alias("row"))
        for df in (dev, prod)
    )
    combined_df = dev.withColumn("is_dev", F.lit(True)).union(
        prod.withColumn("is_dev", F.lit(False))
    )
    numbered_df = _filter_mismatched_buckets(
        combined_df, columns, len("yyyy-mm-dd") if dated else 0
    ).withColumn("place", row_number)
    paired_df = numbered_df.groupBy("series", "row_key", "place").agg(
        F.expr("any_value(IF(is_dev, row, NULL), true) AS dev"),
        F.expr("any_value(IF(is_dev, NULL, row), true) AS prod"),
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(~_column_matches(name), name) for name in columns)
    )
    key_stats = paired_df.groupBy("series", "row_key").agg(
        F.count("dev").alias("dev_rows"),
        F.count("prod").alias("prod_rows"),
        F.max(changed_columns).alias("changed"),
    )
    return key_stats.filter("dev_rows <> prod_rows OR changed <> ''").selectExpr(
        "row_key",
        "CASE WHEN prod_rows = 0 THEN 'only_dev' WHEN dev_rows = 0 THEN 'only_prod' ELSE 'changed' END AS difference",
        "dev_rows",
        "prod_rows",
        "IF(dev_rows = 1 AND prod_rows = 1, changed, NULL) AS changed_columns",
    )


def _filter_mismatched_buckets(
    combined_df: DataFrame, columns: list[str], date_length: int
) -> DataFrame:
    """Return the rows of mismatched buckets, partitioned by `series` (the key minus its date) to group similar rows."""
    date_prefix = F.substring("row_key", 1, date_length)
    bucket = F.pmod(F.xxhash64("series"), F.lit(_BUCKETS_PER_DATE))
    bucketed_df = combined_df.withColumn(
        "series", F.substr("row_key", F.lit(date_length + 1))
    )
    bucketed_df = bucketed_df.withColumn("slice", F.xxhash64(date_prefix, bucket))
    # xxhash64 skips nulls, so null flags are hashed too. The 32-bit halves are summed separately to avoid overflow.
    values = [F.col("row")[name] for name in columns]
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), *values, *map(F.isnull, values))
        for seed in range(2)
    }
    hash_halves = [
        F.shiftright(name, shift).bitwiseAND(2**32 - 1)
        for name in hashes
        for shift in (0, 32)
    ]
    sign = F.when(F.col("is_dev"), 1).otherwise(-1)
    is_mismatch = F.greatest(
        *(F.sum(sign * part) != 0 for part in (F.lit(1), *hash_halves))
    )
    bucket_stats = (
        bucketed_df.withColumns(hashes)
        .groupBy("slice")
        .agg(is_mismatch.alias("differs"), F.count("*").alias("size"))
    )
    mismatched_buckets, row_count = materialize_with_metric(
        bucket_stats.filter("differs"), F.sum("size")
    )
    return spread(
        bucketed_df.join(mismatched_buckets, "slice", "left_semi"),
        ["series"],
        row_count or 0,
        _ROW_WEIGHT,
    )


def _column_matches(name: str) -> Column:
    dev = F.col("dev")[name]
    prod = F.col("prod")[name]
    is_close = (
        nearly_equal(dev, prod, TOLERANCE).eqNullSafe(True)
        if name in APPROXIMATE_COLUMNS
        else F.lit(False)
    )
    return dev.eqNullSafe(prod) | is_close


def compare_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prod from the tables in `data_dir` and dev after the daily load and currency list update, then diff them."""
    warehouse = create_working_copy(spark, data_dir)
    copy_currency_list(warehouse, data_dir)
    rebuild_marts(warehouse, "prod")
    currency_lines = read_source(spark, data_dir, "currency_csv_lines")
    run_concurrently(
        spark,
        lambda: run_daily_load(warehouse, data_dir),
        lambda: load_currencies(warehouse, currency_lines),
    )
    rebuild_marts(warehouse, "dev")
    return compare_marts(warehouse).differences
