"""Runtime enforcement of table constraints that Parquet does not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def enforce_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows unchanged, but fail the consuming job on a duplicate key or a null in any column.

    Input that was just grouped by the key is validated without an extra shuffle or scan.
    """
    has_no_nulls = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in df.columns))
    error_message = F.concat(
        F.lit("repeated key or null value in "), F.to_json(F.struct(*df.columns))
    )
    numbered_df = df.withColumn(
        "copy_no", F.row_number().over(Window.partitionBy(*key_cols).orderBy(F.lit(0)))
    )
    return numbered_df.filter(
        F.assert_true((F.col("copy_no") == 1) & has_no_nulls, error_message).isNull()
    ).drop("copy_no")
