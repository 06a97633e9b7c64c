"""Approximate nearest-neighbour search for currencies with similar returns, avoiding an all-pairs comparison.

Each pass sorts the return vectors by a random-hyperplane locality-sensitive hash (LSH), which places similar vectors
close together, and compares each vector with a fixed number of adjacent ones. The cost per currency is therefore
independent of the number of currencies, and duplicate vectors only form a longer run in the sort order. Passes repeat
with new hyperplanes until, across all currencies, they confirm the known neighbours far more often than they improve
on them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from itertools import count as count_from

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.learning.returns import (
    from_padded_matrix,
    to_date_matrix,
    collect_calendar,
    get_histories_for_base,
    iter_chunks,
)
from ratemill.models.series import read_series
from ratemill.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)

BLOCK_VECTORS = 1_024

_BLOCKS_PER_TASK = 16
_NUM_HYPERPLANES = 62
_MATCHES_SCHEMA = "currency_code string, similar_code string, similarity double"


def find_similar_currencies(
    histories_df: DataFrame,
    k: int = 5,
    tolerance: float = 0.05,
    target_recall: float = 0.98,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Rank the `k` nearest neighbours of each history's target currency by cosine similarity of returns.

    Every reported similarity is exact. The search stops once at least `target_recall` of a pass's competitive matches
    are within `tolerance` of the known similarity at that rank. This ratio estimates the fraction of ranks that are
    within `tolerance` of the exact result.
    """
    if block_vectors < k:
        raise ValueError(
            "a block must hold at least as many vectors as there are neighbours to find"
        )
    histories_df, num_currencies = materialize_with_count(histories_df)
    best_df = _rank_matches(
        histories_df.sparkSession.createDataFrame([], _MATCHES_SCHEMA), k
    )
    calendar = collect_calendar(histories_df)
    for pass_number in count_from(1):
        candidates_df = materialize(
            _rank_matches(
                _run_lsh_pass(
                    histories_df,
                    calendar,
                    num_currencies,
                    pass_number,
                    k,
                    block_vectors,
                ),
                k,
            )
        )
        known_df = best_df.withColumnRenamed("similarity", "known")
        compared_df = candidates_df.join(
            known_df, ["currency_code", "neighbour_rank"], "left"
        )
        gain = F.coalesce(F.col("similarity") - F.col("known"), F.lit(np.inf))
        num_confirmed, num_competitive = compared_df.agg(
            F.count_if(F.abs(gain) <= tolerance), F.count_if(gain >= -tolerance)
        ).first()
        best_df, num_matches = materialize_with_count(
            _rank_matches(best_df.union(candidates_df), k)
        )
        if (
            num_matches == num_currencies * min(k, num_currencies - 1)
            and num_confirmed >= target_recall * num_competitive
        ):
            log.info(
                "Found the neighbours of %d currencies in %d passes",
                num_currencies,
                pass_number,
            )
            return best_df


def _run_lsh_pass(
    histories_df: DataFrame,
    calendar: np.ndarray,
    num_currencies: int,
    seed: int,
    k: int,
    block_size: int,
) -> DataFrame:
    """Sort the vectors by a new random-hyperplane hash and find the top matches within each two adjacent blocks."""
    normals = np.random.default_rng(seed).normal(size=(len(calendar), _NUM_HYPERPLANES))

    def hash_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, BLOCK_VECTORS):
            vectors = to_date_matrix(chunk, calendar)
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            hashes = (unit_vectors @ normals > 0) @ (1 << np.arange(_NUM_HYPERPLANES))
            yield pa.record_batch(
                {
                    "code": chunk["target_currency"],
                    "vector": from_padded_matrix(unit_vectors),
                    "sides": hashes,
                }
            )

    def match_adjacent_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_block: list[pa.RecordBatch] = []
        for chunk in iter_chunks(batches, block_size):
            candidates = pa.Table.from_batches([*previous_block, chunk])
            yield from _find_top_matches(candidates, k).to_batches()
            previous_block = candidates[-block_size:].to_batches()

    hashed_df = histories_df.mapInArrow(
        hash_vectors, "code string, vector array<double>, sides bigint"
    )
    partitioned_df = hashed_df.repartitionByRange(
        num_currencies // (block_size * _BLOCKS_PER_TASK) + 1, "sides", "code"
    )
    return partitioned_df.sortWithinPartitions("sides", "code").mapInArrow(
        match_adjacent_blocks, _MATCHES_SCHEMA
    )


def _find_top_matches(candidates: pa.Table, k: int) -> pa.Table:
    vectors = (
        pc.list_flatten(candidates["vector"]).to_numpy().reshape(len(candidates), -1)
    )
    similarities = np.clip(vectors @ vectors.T, -1.0, 1.0)
    np.fill_diagonal(similarities, -np.inf)
    num_neighbours = min(k, len(candidates) - 1)
    columns = np.argpartition(-similarities, num_neighbours, axis=1)[
        :, :num_neighbours
    ].ravel()
    rows = np.repeat(np.arange(len(candidates)), num_neighbours)
    codes = {
        "currency_code": candidates["code"].take(rows),
        "similar_code": candidates["code"].take(columns),
    }
    return pa.table({**codes, "similarity": similarities[rows, columns]})


def _rank_matches(matches_df: DataFrame, k: int) -> DataFrame:
    """Deduplicate the matches and keep the top `k` for each currency."""
    grouped = matches_df.repartition("currency_code").groupBy(
        "currency_code", "similar_code"
    )
    rank = F.row_number().over(
        Window.partitionBy("currency_code").orderBy(
            F.desc("similarity"), "similar_code"
        )
    )
    ranked_df = grouped.agg(F.max("similarity").alias("similarity")).withColumn(
        "neighbour_rank", rank
    )
    top_k_df = ranked_df.filter(F.col("neighbour_rank") <= k)
    return top_k_df.select(
        "currency_code", "neighbour_rank", "similar_code", "similarity"
    )


def approx_similar_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of each currency in `data_dir`, by returns against EUR."""
    return find_similar_currencies(get_histories_for_base(read_series(spark, data_dir)))
