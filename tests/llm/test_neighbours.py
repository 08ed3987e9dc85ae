"""Test that the tiled nearest-neighbour search exactly matches a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from provender.llm.neighbours import TilingConfig, find_nearest_neighbours
from provender.llm.queries import embedding_neighbours
from tests.support import assert_rows, read_rows

SMALL_TILES = TilingConfig(query_rows=15, candidate_rows=40, fan_in=2)


def brute_force_knn(queries, candidates, k):
    neighbours = []
    for query_id, query in queries:
        scores = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        neighbours += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return sorted(neighbours)


@pytest.fixture
def vectors(spark):
    def make_vectors(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        return df.withColumns(
            {name: F.lit("x") for name in ("id", "vector", "block", "score")}
        )

    return make_vectors


@pytest.mark.parametrize(
    "shape", ["spread", "one_loud_component", "few_distinct", "wide"]
)
def test_quantisation_preserves_full_recall(vectors, shape):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(200, 1100 if shape == "wide" else 12))
    if shape == "spread":
        matrix *= 10.0 ** rng.integers(-6, 6, size=(200, 1))
    if shape == "one_loud_component":
        matrix[:, 0] = 1e4
    if shape == "few_distinct":
        matrix = matrix[rng.integers(3, size=200)]
    rows = list(enumerate(matrix.tolist()))
    result_df = find_nearest_neighbours(
        vectors(rows[::7]), vectors(rows), 5, tiling=SMALL_TILES
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        rows[::7], rows, 5
    )


def test_skips_invalid_vectors_and_deduplicates_ids(vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [1.0]),
    ]
    df = vectors(
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [5.0, 5.0])]
    )
    assert_rows(find_nearest_neighbours(df, df), [(1, 1, 2, -2.0), (2, 1, 1, -2.0)])


def test_empty_queries_or_candidates_return_no_rows(vectors):
    df, empty_df = vectors([(1, [1.0])]), vectors([])
    assert (
        find_nearest_neighbours(df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, df).isEmpty()
    )


def test_job_has_full_recall(spark, typical_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(typical_dir, "embeddings")
    ]
    expected = brute_force_knn([row for row in rows if row[0] % 20 == 0], rows, 20)
    assert (
        sorted(map(tuple, embedding_neighbours(spark, typical_dir).collect()))
        == expected
    )
