"""Pack tokenized documents into fixed-length training sequences, splitting only documents that are too long.

Spark chunks the documents and computes a histogram of chunk lengths, with at most one row per possible length. The
packing plan is built from that histogram. Spark then ranks the chunks of each length and assigns each one the slot
that the plan reserves for its rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.llm.arrays import (
    flatten_lists,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
)
from ratemill.llm.corpus import select_id_and_text, materialize_and_free_shuffle
from ratemill.llm.packing_plan import Pattern, plan_packing
from ratemill.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_text_batches,
    broadcast_per_worker,
)
from ratemill.llm.text_encoder import text_encoder

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1

_CHUNKS_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, first_offset bigint"


def chunk_documents(
    docs: DataFrame,
    tokenizer_json: bytes,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split any that exceed `capacity` into chunks of that length.

    Returns doc_id, piece, start, length and ids_crc32, plus `ids` if requested. The tokenizer adds no special tokens.

    Null or empty text yields one chunk containing only the EOS token. Duplicate rows and rows with a null id are
    chunked like any other. Other columns are ignored. Empty input produces empty output.
    """
    get_tokenizer = broadcast_per_worker(
        docs.sparkSession, text_encoder, tokenizer_json
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded = get_tokenizer()(batch["text"])
        token_counts = list_lengths(encoded)
        token_ids = np.insert(
            flatten_lists(encoded), np.cumsum(token_counts), eos_token_id
        ).astype("<u4")
        chunk_counts = token_counts // capacity + 1
        rows = parent_indices(chunk_counts)
        chunk_indices = np.arange(len(rows)) - lengths_to_offsets(chunk_counts)[rows]
        lengths = np.minimum(
            token_counts[rows] + 1 - chunk_indices * capacity, capacity
        )
        offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(token_ids[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            "ids": to_list_array(token_ids, offsets),
        }

    schema = f"{_CHUNKS_SCHEMA}, ids array<int>" if with_ids else _CHUNKS_SCHEMA
    return map_text_batches(
        select_id_and_text(docs).drop("text_hash"), chunk_batch, schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length`, aiming for the fewest sequences.

    Chunks are contiguous from offset 0. Existing `sequence_id` and `offset` columns are overwritten and all others are
    preserved. Chunks of equal length are interchangeable and are assigned in row hash order, so the result is
    deterministic. Duplicate rows each get their own slot. Raises ValueError if a length is null or outside 1 to
    `capacity`.
    """
    spark = chunks.sparkSession
    num_salt_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = chunks.selectExpr(
        "CAST(length AS BIGINT) AS length", "xxhash64(*) AS turn", "struct(*) AS piece"
    )
    df = materialize_and_free_shuffle(
        df.withColumn("share", F.pmod("turn", F.lit(num_salt_buckets)))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    slots = spark.createDataFrame(
        _build_slots(plan_packing(histogram, capacity)), _SLOTS_SCHEMA
    )

    # Safe to broadcast: the number of slots is bounded by the capacity, regardless of the number of chunks.
    assigned = (
        _rank_within_length(df)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    chunk = F.col("piece").withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV each")
    )
    chunk = chunk.withField(
        "offset", F.expr("first_offset + (rank - first_rank) % each * length")
    )
    return assigned.select(chunk.alias("piece")).select("piece.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks with `ids` into one row per sequence, with its token ids, doc_ids and chunk offsets."""
    grouped = packed_chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    )
    columns = [
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    ]
    return grouped.toDF("sequence_id", "parts").selectExpr("sequence_id", *columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: bytes,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Build training sequences by running `chunk_documents`, `pack_chunks` and `assemble_sequences`."""
    return assemble_sequences(
        pack_chunks(
            chunk_documents(
                docs, tokenizer_json, capacity, eos_token_id, with_ids=True
            ),
            capacity,
        )
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a 0-based rank within each length. Salt buckets are ranked separately to avoid skew on common lengths."""
    bucket_window = Window.partitionBy("length").orderBy("share")
    bucket_counts = df.groupBy("length", "share").count()
    bucket_offsets = bucket_counts.select(
        "length",
        "share",
        (F.sum("count").over(bucket_window) - F.col("count")).alias("before"),
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "share").orderBy("turn")
    )
    return df.join(bucket_offsets, ["length", "share"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _build_slots(patterns: list[Pattern]) -> pa.Table:
    """Return one row per run of equal lengths in a pattern, mapping a range of chunk ranks to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, count in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * count,
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        first_sequence += count
    schema = ddl_to_arrow_schema(_SLOTS_SCHEMA)
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(schema)).T), schema=schema
    )
