"""Salted join for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark config key and default for the target number of rows per salt value of a join key.
ROWS_PER_SALT = ("spark.ratemill.join.rowsPerSalt", "250000")

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed `df` to a `lookup_df` of any size with few rows per key. The result matches a regular join.

    Hot keys are detected by counting the rows per key in `df`. Their rows are salted with a hash of `salt_cols`, and
    the matching lookup rows are replicated for each salt value. `df` is scanned twice, so it should be cheap to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join copies lookup rows, so it cannot be a {how} join"
        )
    join_keys = list(join_keys)
    rows_per_salt = int(df.sparkSession.conf.get(*ROWS_PER_SALT))
    salt_counts = (
        df.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    hot_keys = F.broadcast(
        salt_counts.orderBy(F.desc("_salts"), *join_keys).limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
