"""Tests for the inverted multi-index, using brute-force nearest neighbour search as the reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratemill.llm import queries
from ratemill.llm.multi_index import build_index, find_nearest_neighbours, walk_cells
from tests.support import assert_same_rows, rows_of


def create_vectors_df(spark, rows):
    ids = [row[0] for row in rows]
    embeddings = [row[1] for row in rows]
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(embeddings, pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in ("first", "score", "rank", "part")}
    )


def brute_force_knn(rows, query_ids, k):
    unit_vectors = {
        key: np.array(vector) / np.linalg.norm(vector) for key, vector in rows
    }
    nearest = {
        key: sorted(
            (-float(unit_vectors[key] @ unit), other)
            for other, unit in unit_vectors.items()
            if other != key
        )
        for key in query_ids
    }
    return [
        (key, rank, other, -score)
        for key in query_ids
        for rank, (score, other) in enumerate(nearest[key][:k], 1)
    ]


def recall(actual, expected):
    return len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )


def test_walk_cells_yields_each_cell_once_in_distance_order():
    first_distances = np.random.default_rng(1).random(7)
    second_distances = np.random.default_rng(2).random(5)
    assert [
        first_distances[a] + second_distances[b]
        for a, b in walk_cells(first_distances, second_distances)
    ] == sorted((first_distances[:, None] + second_distances).ravel())


def test_recall_and_scores_on_sample_vectors(spark, sample_dir):
    rows = rows_of(
        pq.read_table(
            f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
        )
    )
    ranked = brute_force_knn(rows, [key for key, _ in rows if key % 50 == 0], len(rows))
    actual = rows_of(queries.nearest_embeddings(spark, sample_dir))
    expected = [row for row in ranked if row[1] <= 5]
    scores = {row[:3:2]: row[3] for row in ranked}
    assert (
        sorted(row[:2] for row in actual) == [row[:2] for row in expected]
        and recall(actual, expected) >= 0.9
    )
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[:3:2]] for row in actual], abs=1e-14
    )


def test_clustered_data_needs_low_search_depth_and_skewed_cell_is_tiled(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(10, 16))[np.arange(1_500) % 10] + rng.normal(
        0, 0.2, (1_500, 16)
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(create_vectors_df(spark, rows), sample_vectors=500)
    query_rows = rows[::25]
    expected = brute_force_knn(rows, dict(query_rows), 5)
    depth = index.depth_for(5)
    assert (
        index.cell_sizes.sum() == len(rows)
        and depth < np.count_nonzero(index.cell_sizes) / 3
    )
    assert (
        recall(
            rows_of(index.search(create_vectors_df(spark, query_rows), 5, depth)),
            expected,
        )
        >= 0.9
    )
    assert_same_rows(
        index.search(
            create_vectors_df(spark, query_rows), 5, len(rows), tile_entries=100
        ),
        expected,
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0, 0.0]),
        (2, [0.0, -2.0, 0.0]),
        (3, [3.0, 4.0, 0.0]),
        (4, [6.0, 8.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [1.0, math.nan, 1.0],
        [math.inf, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    rows = [
        *valid_rows[:3],
        (4, [6.0 * 2.0**900, 8.0 * 2.0**900, 0.0]),
        valid_rows[0],
        (2, [5.0] * 3),
        (None, [1.0] * 3),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (5, [1.0, 1.0]), *enumerate(invalid_vectors, start=10)]
    )
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df, 5),
        brute_force_knn(valid_rows, [1, 2, 3, 4], 5),
    )


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert (
        rows_of(
            find_nearest_neighbours(
                create_vectors_df(spark, rows), create_vectors_df(spark, rows), 5
            )
        )
        == []
    )
