"""Generate warehouse documentation: a catalog of column profiles and the model lineage."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.models.currencies import build_currencies
from ratemill.models.facts import build_facts
from ratemill.models.monthly import build_monthly_summary
from ratemill.models.staging import stage_rates
from ratemill.sources.inputs import read_source
from ratemill.sources.scratch import materialize
from ratemill.sources.warehouse import Warehouse, create_scratch_warehouse

LINEAGE = (
    ("stg_fx_rates", "raw_fx_rates"),
    ("fct_exchange_rates", "stg_fx_rates"),
    ("dim_currencies", "stg_fx_rates"),
    ("dim_currencies", "currency_meta"),
    ("kpi_monthly_summary", "fct_exchange_rates"),
)

_MIN_MAX_COLUMNS = ("min_number", "max_number", "min_date", "max_date")


def document_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite `docs/lineage` and `docs/catalog`, and return the catalog."""
    edges = pa.table(list(map(list, zip(*LINEAGE))), ["table_name", "built_from"])
    warehouse.store("docs", "lineage", warehouse.spark.createDataFrame(edges))
    return warehouse.store("docs", "catalog", profile_columns(tables))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column, even for empty tables: data type, row count, null count, distinct count and min/max.

    Min and max cover finite numbers and calendar dates. Distinct counts are exact, and are skipped for doubles. Each
    table is scanned twice, and all distinct counts share one shuffle by value.
    """
    key_columns = ["table_name", "column_name"]
    column_stats = reduce(
        DataFrame.union,
        (_compute_column_stats(name, df) for name, df in tables.items()),
    )
    values = reduce(
        DataFrame.union, (_unpivot_values(name, df) for name, df in tables.items())
    )
    distinct_counts = (
        values.filter("value IS NOT NULL").distinct().groupBy(*key_columns).count()
    )
    distinct_values = F.when(
        F.col("data_type") != "double", F.zeroifnull("count")
    ).alias("distinct_values")
    return column_stats.join(distinct_counts, key_columns, "left").select(
        *key_columns,
        "data_type",
        "row_count",
        "null_count",
        distinct_values,
        *_MIN_MAX_COLUMNS,
    )


def _compute_column_stats(table_name: str, df: DataFrame) -> DataFrame:
    stack_args = []
    for name, dtype in df.dtypes:
        number_expr = (
            f"IF(abs(double({name})) < double('inf'), {name}, NULL)"
            if dtype in ("double", "bigint")
            else "NULL"
        )
        date_expr = name if dtype in ("date", "timestamp_ntz") else "NULL"
        min_max_exprs = f"double(min({number_expr})), double(max({number_expr})), date(min({date_expr})), date(max({date_expr}))"
        stack_args.append(
            f"'{table_name}', '{name}', '{dtype}', count(*), count(*) - count({name}), {min_max_exprs}"
        )
    stacked = df.selectExpr(f"stack({len(stack_args)}, {', '.join(stack_args)})")
    return stacked.toDF(
        "table_name",
        "column_name",
        "data_type",
        "row_count",
        "null_count",
        *_MIN_MAX_COLUMNS,
    )


def _unpivot_values(table_name: str, df: DataFrame) -> DataFrame:
    stack_args = [
        f"'{name}', string({name})" for name, dtype in df.dtypes if dtype != "double"
    ] or ["'', string(NULL)"]
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, value)",
    )


def build_warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog for the raw table and currency list in `data_dir` and the four models derived from them."""
    tables = {
        name: read_source(spark, data_dir, name)
        for name in ("raw_fx_rates", "currency_meta")
    }
    staged = tables["stg_fx_rates"] = stage_rates(tables["raw_fx_rates"])
    facts = tables["fct_exchange_rates"] = materialize(build_facts(staged))
    tables["dim_currencies"] = materialize(
        build_currencies(facts, tables["currency_meta"])
    )
    tables["kpi_monthly_summary"] = materialize(build_monthly_summary(facts))
    return document_tables(create_scratch_warehouse(spark), tables)
