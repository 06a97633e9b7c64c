"""Sharding utilities for shuffling one key per word of a corpus, at a few bytes per key.

Documents are hash-partitioned by id into shards of bounded size, and their keys into the same number of buckets. Each
shard deduplicates its keys before the shuffle, so hot keys do not cause skew. All keys sent from one shard to one
bucket are packed into a single row as an array of 32-bit integers. The bucket id supplies the remaining key bits, so
keys get wider as the corpus grows and the collision rate stays constant. Keys are only used to generate candidates.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.corpus import select_id_and_text
from ratemill.llm.tasks import Columns, ddl_to_arrow_schema, sanitize_text

# Task memory usage is roughly 60x the shard's text size. Larger shards shuffle fewer, larger rows.
SHARD_BYTES = 3 * 2**20

_ROW_BYTES = 64


class Shards:
    """Documents partitioned into shards. Applied functions get rows of doc_id, text_hash and text, in that sort order."""

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        df = select_id_and_text(docs).withColumn("text", sanitize_text("text"))
        total_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        self.count = total_bytes // shard_bytes + 1
        shard = F.pmod(F.xxhash64(F.coalesce("doc_id", "text_hash")), F.lit(self.count))
        self._rows = df.withColumn("shard", shard.cast("int"))

    def each(self, func: Callable[[pa.RecordBatch], Columns], schema: str) -> DataFrame:
        """Apply `func` to each shard."""
        arrow_schema = ddl_to_arrow_schema(schema)
        return self._rows.groupBy("shard").applyInArrow(
            lambda docs: _to_arrow_table(func(_to_sorted_batch(docs)), arrow_schema),
            schema,
        )

    def each_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each shard cogrouped with `other_df`. Calls within a query reuse one shuffle of the text."""
        arrow_schema = ddl_to_arrow_schema(schema)
        cogrouped = self._rows.groupBy("shard").cogroup(other_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda docs, other: _to_arrow_table(
                func(_to_sorted_batch(docs), other), arrow_schema
            ),
            schema,
        )


def apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group rows by `bucket` and apply `func` to each group."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.groupBy("bucket").applyInArrow(
        lambda table: _to_arrow_table(func(table), arrow_schema), schema
    )


def hashes_to_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Convert 64-bit hashes to keys with the bucket id in the high half and 32 hash bits in the low half."""
    return combine_key_halves((hashes >> 32) * np.uint64(num_buckets) >> 32, hashes)


def combine_key_halves(bucket_ids: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    """Pack bucket ids and low 32-bit halves into 64-bit keys."""
    return bucket_ids.astype(np.int64) << 32 | low_bits.astype(np.uint32)


def _to_sorted_batch(docs: pa.Table) -> pa.RecordBatch:
    (batch,) = (
        docs.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    return batch


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pydict(columns, schema)
