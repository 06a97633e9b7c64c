"""Approximate nearest neighbour search by cosine similarity with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each unit vector are quantised separately, so a cell is a pair of centroids. A query probes cells in
ascending order of summed distance, using a heap to avoid a full sort, until it reaches the search depth. Entries in
the probed cells are reranked using the original vectors. The depth is calibrated against brute-force search.

The index is stored as a Spark table. Queries are replicated once per first centroid they probe, batched, and cogrouped
with the index in tiles of bounded size. Salting spreads skewed cells over more tiles.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ratemill.llm.arrays import factorize, flatten_lists, list_lengths, parent_indices
from ratemill.llm.corpus import materialize_and_free_shuffle
from ratemill.llm.selection import deterministic_sample
from ratemill.llm.tasks import Columns, ddl_to_arrow_schema, map_batches

SAMPLE_VECTORS = 32_768
CALIBRATION_QUERIES = 400
TARGET_RECALL = 0.97

# Maximum centroids per half. The broadcast cell size matrix has at most this number squared elements.
MAX_CENTROIDS = 2_048

TILE_ENTRIES = 4_096
TILE_QUERIES = 1_024

ArrowRows = pa.Table | pa.RecordBatch

_WALK_BATCH_SIZE = 64
_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CENTROIDS_SCHEMA = "firsts array<array<double>>, seconds array<array<double>>"

# Matrix products introduce rounding error, so candidates within this tolerance of the top-k cutoff are also rescored.
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantizer:
    """Centroids for the first and second halves of unit vectors."""

    firsts: np.ndarray
    seconds: np.ndarray

    def distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half to its centroids, up to a per-row constant."""
        half = self.firsts.shape[1]
        return _centroid_distances(
            unit_vectors[:, :half], self.firsts
        ), _centroid_distances(unit_vectors[:, half:], self.seconds)


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: one `entries` row per valid vector with its cell (`first`, `second`), plus cell sizes."""

    entries: DataFrame
    dimensions: int
    quantizer: Quantizer
    cell_sizes: np.ndarray

    def search(
        self, queries: DataFrame, k: int, depth: int, tile_entries: int = TILE_ENTRIES
    ) -> DataFrame:
        """Return each query's `k` nearest neighbours, probing at least `depth` non-empty cells.

        Queries need vec_id and embedding columns and are validated like index entries. The result has query_id, rank
        (1-based), vec_id and score. A query never matches its own id, and returns all other entries if there are fewer
        than `k`. Ties are broken by the smaller id.
        """
        spark = queries.sparkSession
        quantizer = self.quantizer
        dimensions = self.dimensions
        broadcast_sizes = spark.sparkContext.broadcast(self.cell_sizes)

        def select_cells(batch: pa.RecordBatch) -> Columns:
            return _select_probe_cells(
                batch, dimensions, quantizer, broadcast_sizes.value, depth, k
            )

        schema = "vec_id bigint, embedding array<double>, first int, seconds array<int>"
        probes = materialize_and_free_shuffle(
            map_batches(
                _get_valid_vectors(queries, dimensions),
                select_cells,
                schema,
                _unit_weights,
                _WALK_BATCH_SIZE,
            )
        )
        query_counts = dict(probes.groupBy("first").count().collect())
        query_buckets = _num_salt_buckets(
            [query_counts.get(first, 0) for first in range(len(self.cell_sizes))],
            TILE_QUERIES,
        )
        entry_buckets = _num_salt_buckets(
            self.cell_sizes.sum(axis=1).tolist(), tile_entries
        )
        query_tiles = _group_into_tiles(
            probes, ("batch", query_buckets), ("part", entry_buckets)
        )
        entry_tiles = _group_into_tiles(
            self.entries, ("part", entry_buckets), ("batch", query_buckets)
        )
        result_schema = ddl_to_arrow_schema(_RESULTS_SCHEMA)

        def rerank(query_tile: pa.Table, entry_tile: pa.Table) -> pa.Table:
            return pa.Table.from_pydict(
                _rerank(query_tile, entry_tile, dimensions, k), result_schema
            )

        return _rank_top_k(
            query_tiles.cogroup(entry_tiles).applyInArrow(rerank, _RESULTS_SCHEMA), k
        )

    def depth_for(
        self,
        k: int,
        recall: float = TARGET_RECALL,
        num_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate the search depth needed to reach the target `recall` of the true `k` nearest neighbours.

        Samples `num_queries` entries by id hash and computes their ground truth by batched brute-force search.
        """
        dimensions = self.dimensions
        queries = deterministic_sample(
            self.entries, "vec_id", num_queries, seed=1
        ).toArrow()

        def brute_force(entries: pa.RecordBatch) -> Columns:
            scores = (
                _l2_normalise(_to_scaled_matrix(queries, dimensions))
                @ _l2_normalise(_to_scaled_matrix(entries, dimensions)).T
            )
            return _select_top_entries(scores, queries, entries, dimensions, k)

        candidates = map_batches(
            self.entries, brute_force, _RESULTS_SCHEMA, _unit_weights, TILE_ENTRIES
        )
        ground_truth = (
            self.entries.join(F.broadcast(_rank_top_k(candidates, k)), "vec_id")
            .select("query_id", "first", "second")
            .toArrow()
        )
        query_ids, firsts, seconds = (
            column.to_numpy() for column in ground_truth.columns
        )
        depths = []
        all_first_distances, all_second_distances = self.quantizer.distances(
            _l2_normalise(_to_scaled_matrix(queries, dimensions))
        )
        for query_id, first_distances, second_distances in zip(
            queries["vec_id"].to_numpy(), all_first_distances, all_second_distances
        ):
            cell_distances, query_mask = (
                first_distances[:, None] + second_distances,
                query_ids == query_id,
            )
            non_empty_distances = cell_distances[self.cell_sizes > 0]
            depths += [
                (non_empty_distances <= distance).sum()
                for distance in cell_distances[firsts[query_mask], seconds[query_mask]]
            ]
        return int(np.quantile(depths, recall, method="higher")) if depths else 1


def build_index(vectors: DataFrame, sample_vectors: int = SAMPLE_VECTORS) -> MultiIndex:
    """Build an index from vec_id and embedding columns, fitting the centroids on at most `sample_vectors` rows.

    A row is dropped if its id is null, or if its vector is null, empty or all zeros, contains a null or non-finite
    value, or differs from the most common length. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Other columns are ignored. Empty input produces an empty index.
    """
    dimensions = (
        _filter_finite_vectors(vectors)
        .agg(F.mode(F.size("embedding"), deterministic=True))
        .first()[0]
        or 1
    )
    valid_vectors = materialize_and_free_shuffle(
        _get_valid_vectors(vectors, dimensions)
    )
    sample = _l2_normalise(
        _to_scaled_matrix(
            deterministic_sample(valid_vectors, "vec_id", sample_vectors).toArrow(),
            dimensions,
        )
    )
    # The cube root scales both the cell count and the cell size with the data, balancing traversal and reranking cost.
    num_centroids = min(math.ceil(valid_vectors.count() ** (1 / 3)), MAX_CENTROIDS)
    quantizer = Quantizer(
        *(
            _fit_k_means(half, num_centroids)
            for half in np.hsplit(sample, [dimensions // 2])
        )
    )
    schema = "vec_id bigint, embedding array<double>, first int, second int"
    assign = partial(_assign_cells, dimensions, quantizer)
    return _index_from_entries(
        materialize_and_free_shuffle(
            map_batches(valid_vectors, assign, schema, _unit_weights, TILE_ENTRIES)
        ),
        quantizer,
    )


def save_index(index: MultiIndex, path: str) -> None:
    """Save an index for later jobs as two new Parquet tables: `entries` first, then `centroids`."""
    index.entries.write.parquet(f"{path}/entries")
    halves = [[index.quantizer.firsts.tolist()], [index.quantizer.seconds.tolist()]]
    centroids = index.entries.sparkSession.createDataFrame(
        pa.table(halves, schema=ddl_to_arrow_schema(_CENTROIDS_SCHEMA))
    )
    centroids.write.parquet(f"{path}/centroids")


def load_index(spark: SparkSession, path: str) -> MultiIndex:
    """Load an index written by `save_index`. The entries are read in place, not copied."""
    quantizer = Quantizer(
        *map(
            np.array,
            spark.read.schema(_CENTROIDS_SCHEMA).parquet(f"{path}/centroids").first(),
        )
    )
    return _index_from_entries(spark.read.parquet(f"{path}/entries"), quantizer)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Build an index and search it at the depth calibrated for `recall`. See `build_index` and `MultiIndex.search`."""
    index = build_index(vectors)
    return index.search(queries, k, index.depth_for(k, recall))


def walk_cells(
    first_distances: np.ndarray, second_distances: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all centroid pairs by ascending summed distance. The heap holds at most one pair per first centroid."""
    first_order = np.argsort(first_distances).tolist()
    second_order = np.argsort(second_distances).tolist()
    first_sorted = first_distances[first_order].tolist()
    second_sorted = second_distances[second_order].tolist()
    heap = [(first_sorted[0] + second_sorted[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield first_order[row], second_order[column]
        if column + 1 < len(second_sorted):
            heapq.heappush(
                heap, (first_sorted[row] + second_sorted[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(first_sorted):
            heapq.heappush(heap, (first_sorted[row + 1] + second_sorted[0], row + 1, 0))


def _index_from_entries(entries: DataFrame, quantizer: Quantizer) -> MultiIndex:
    firsts, seconds, counts = (
        column.to_numpy()
        for column in entries.groupBy("first", "second").count().toArrow().columns
    )
    cell_sizes = np.zeros((len(quantizer.firsts), len(quantizer.seconds)), np.int64)
    cell_sizes[firsts, seconds] = counts
    return MultiIndex(
        entries,
        quantizer.firsts.shape[1] + quantizer.seconds.shape[1],
        quantizer,
        cell_sizes,
    )


def _num_salt_buckets(rows_per_centroid: list[int], rows_per_bucket: int) -> Column:
    """Return a column with the number of salt buckets for each row's first centroid."""
    bucket_counts = ", ".join(
        f"{num_rows // rows_per_bucket + 1}L" for num_rows in rows_per_centroid
    )
    return F.expr(f"array({bucket_counts})[first]")


def _group_into_tiles(
    df: DataFrame, own_salt: tuple[str, Column], other_salt: tuple[str, Column]
) -> GroupedData:
    """Salt rows into this side's buckets, replicate them across the other side's buckets, and group by tile."""
    salted = df.withColumn(own_salt[0], F.pmod(F.xxhash64("vec_id"), own_salt[1]))
    return salted.withColumn(
        other_salt[0], F.explode(F.sequence(F.lit(0), other_salt[1] - 1))
    ).groupBy("first", "part", "batch")


def _unit_weights(batch: pa.RecordBatch) -> np.ndarray:
    return np.ones(len(batch), int)


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        "CAST(embedding AS ARRAY<DOUBLE>) AS embedding",
    )
    # NaN sorts above infinity, so the array_max check rejects both. array_contains returns null when the value is
    # absent and the array contains a null, so that check also rejects null elements.
    return df.filter(
        """vec_id IS NOT NULL AND array_max(embedding) < double('inf') AND NOT array_contains(embedding, double('-inf'))
        AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"""
    )


def _get_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    df = _filter_finite_vectors(vectors).filter(F.size("embedding") == dimensions)
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_scaled_matrix(rows: ArrowRows, dimensions: int) -> np.ndarray:
    """Return the embeddings as a matrix, scaling each row by a power of two.

    Scaling preserves cosine similarity and prevents overflow and underflow when computing norms.
    """
    vectors = flatten_lists(rows["embedding"]).reshape(-1, dimensions)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first distinct points, until the error improves by less than 0.1%."""
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:num_centroids]
    ]
    sum_of_squares = (points**2).sum()
    previous_error = math.inf
    while True:
        distances = _centroid_distances(points, centroids)
        labels = distances.argmin(axis=1)
        error = sum_of_squares + distances.min(axis=1).sum()
        if error >= previous_error * 0.999 - _SCORE_TOLERANCE:
            return centroids
        cluster_sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.add.at(cluster_sums, labels, points)
        centroids = np.where(
            cluster_sizes > 0, cluster_sums / np.maximum(cluster_sizes, 1), centroids
        )
        previous_error = error


def _assign_cells(
    dimensions: int, quantizer: Quantizer, vectors: pa.RecordBatch
) -> Columns:
    first, second = (
        distances.argmin(axis=1)
        for distances in quantizer.distances(
            _l2_normalise(_to_scaled_matrix(vectors, dimensions))
        )
    )
    return {
        "vec_id": vectors["vec_id"],
        "embedding": vectors["embedding"],
        "first": first,
        "second": second,
    }


def _select_probe_cells(
    queries: pa.RecordBatch,
    dimensions: int,
    quantizer: Quantizer,
    cell_sizes: np.ndarray,
    depth: int,
    k: int,
) -> Columns:
    """Return one row per query and first centroid, listing the second centroids of the cells to probe."""
    rows, firsts, seconds = [], [], []
    for row, distances in enumerate(
        zip(*quantizer.distances(_l2_normalise(_to_scaled_matrix(queries, dimensions))))
    ):
        probe_cells: dict[int, list[int]] = {}
        num_cells = num_entries = 0
        for first, second in walk_cells(*distances):
            if cell_size := cell_sizes.item(first, second):
                probe_cells.setdefault(first, []).append(second)
                num_cells = num_cells + 1
                num_entries = num_entries + cell_size
                if num_cells >= depth and num_entries > k:
                    break
        rows += [row] * len(probe_cells)
        firsts += probe_cells.keys()
        seconds += probe_cells.values()
    replicated_queries = queries.take(np.array(rows, np.int64))
    return {
        "vec_id": replicated_queries["vec_id"],
        "embedding": replicated_queries["embedding"],
        "first": firsts,
        "seconds": seconds,
    }


def _rerank(queries: pa.Table, entries: pa.Table, dimensions: int, k: int) -> Columns:
    """Score each cell's entries against the queries that probe it, and return the top `k` per query."""
    query_vectors = _l2_normalise(_to_scaled_matrix(queries, dimensions))
    entry_vectors = _l2_normalise(_to_scaled_matrix(entries, dimensions))
    query_rows = parent_indices(list_lengths(queries["seconds"]))
    probed_cells = flatten_lists(queries["seconds"])
    entry_cells = entries["second"].to_numpy()
    scores = np.full((len(queries), len(entries)), -np.inf)
    for cell in np.unique(entry_cells):
        rows = query_rows[probed_cells == cell]
        columns = np.flatnonzero(entry_cells == cell)
        scores[np.ix_(rows, columns)] = query_vectors[rows] @ entry_vectors[columns].T
    return _select_top_entries(scores, queries, entries, dimensions, k)


def _select_top_entries(
    scores: np.ndarray, queries: pa.Table, entries: ArrowRows, dimensions: int, k: int
) -> Columns:
    """Return the top `k` entries per query. Scores are recomputed per pair so that identical vectors tie exactly."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries, dimensions)
    entry_vectors = _to_scaled_matrix(entries, dimensions)
    scores[query_ids[:, None] == vec_ids] = -np.inf
    duplicate_groups = factorize(
        pa.array([vector.tobytes() for vector in entry_vectors], pa.binary())
    )
    scores[:, ~_top_n_per_group_mask(duplicate_groups, [vec_ids], k + 1)] = -np.inf
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]] if len(vec_ids) > k else -np.inf
    rows, columns = np.nonzero(
        np.isfinite(scores) & (scores >= cutoff - _SCORE_TOLERANCE)
    )
    exact_scores = np.zeros(len(rows))
    for start in range(0, len(rows), TILE_ENTRIES):
        chunk = slice(start, start + TILE_ENTRIES)
        left = query_vectors[rows[chunk]]
        right = entry_vectors[columns[chunk]]
        exact_scores[chunk] = (left * right).sum(axis=1) / (
            np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        )
    is_top_k = _top_n_per_group_mask(rows, [vec_ids[columns], -exact_scores], k)
    return {
        "query_id": query_ids[rows[is_top_k]],
        "vec_id": vec_ids[columns[is_top_k]],
        "score": exact_scores[is_top_k],
    }


def _top_n_per_group_mask(
    groups: np.ndarray, sort_keys: list[np.ndarray], n: int
) -> np.ndarray:
    """Return a mask of the first `n` elements in each group. The last array in `sort_keys` is the primary key."""
    order = np.lexsort([*sort_keys, groups])
    mask = np.zeros(len(groups), bool)
    mask[order] = (
        np.arange(len(groups)) - np.searchsorted(groups[order], groups[order]) < n
    )
    return mask
