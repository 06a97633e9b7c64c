"""Bitmap pre-filtering for joins between a large table and a key set that is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.domain import PAIR_SHUFFLE_KEY

# Caps the broadcast at about a million 64-bit words. More keys only increase the false positive rate.
_BITMAP_BITS = 2**26


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, date_col: str = "rate_date"
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into candidate rows whose pair and month may be in `keys_df`, and the rest.

    Each pair and month is hashed to one bit of a broadcast bitmap. There are no false negatives, but false positives
    are possible, so the candidates still need an exact join.
    """
    bit_index = F.pmod(
        F.xxhash64(*PAIR_SHUFFLE_KEY, F.trunc(date_col, "month")), F.lit(_BITMAP_BITS)
    )
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_candidate = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(is_candidate).select(*df.columns), joined_df.filter(
        ~is_candidate
    ).select(*df.columns)


def exclude_keys(
    df: DataFrame, keys_df: DataFrame, date_col: str = "rate_date"
) -> DataFrame:
    """Anti-join `df` against `keys_df` on pair and date. Both inputs are scanned twice."""
    candidate_df, unmatched_df = split_by_key_bitmap(df, keys_df, date_col)
    return unmatched_df.unionByName(
        candidate_df.join(keys_df, [*PAIR_SHUFFLE_KEY, date_col], "left_anti")
    )
