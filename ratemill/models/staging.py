"""Staging model: raw rates with invalid rows dropped and currency codes normalised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.functions.caching import built_once
from ratemill.functions.rates import clean_code, rate_key
from ratemill.sources.inputs import read_source


@built_once
def is_staged() -> Column:
    """Return true for raw rows with a non-null date and a positive rate. NaN compares greater than any number."""
    rate = F.col("exchange_rate")
    # Check NaN explicitly: Parquet statistics exclude it, so predicate pushdown could skip row groups that contain it.
    return F.col("rate_date").isNotNull() & ((rate > 0.0) | F.isnan(rate))


def stage_rates(raw_df: DataFrame) -> DataFrame:
    """Cast and clean raw rates and add `rate_key`.

    Rows are not deduplicated, so those that differed only in code spelling now share a key. The data tests report them.
    """
    typed_df = raw_df.select(
        F.col("rate_date").cast("date"),
        clean_code("base_currency").alias("base_currency"),
        clean_code("target_currency").alias("target_currency"),
        F.col("exchange_rate").cast("double"),
        F.col("loaded_at").cast("timestamp_ntz"),
    )
    return typed_df.filter(is_staged()).withColumn("rate_key", rate_key())


def create_staging_view(raw_df: DataFrame, namespace: str | None = None) -> DataFrame:
    """Register staged rates as the temp view `stg_fx_rates`, or `<namespace>_stg_fx_rates` if a namespace is given."""
    view_name = f"{namespace}_stg_fx_rates" if namespace else "stg_fx_rates"
    stage_rates(raw_df).createOrReplaceTempView(view_name)
    return raw_df.sparkSession.table(view_name)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the raw rates in `data_dir`."""
    return stage_rates(read_source(spark, data_dir, "raw_fx_rates"))


def stg_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the staging view over the raw rates in `data_dir`."""
    return create_staging_view(read_source(spark, data_dir, "raw_fx_rates"))
