"""Test the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from sonolake.llm.centroid_graph import (
    CentroidGraph,
    balanced_centroids,
    nearest_indices,
)
from sonolake.llm.neighbours import VectorIndex
from sonolake.llm.queries import nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import run_sql, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 4, (12, 8))
    return (
        centres[np.minimum(rng.geometric(0.3, count), 12) - 1]
        + rng.normal(0, 1, (count, 8))
    ).astype("f4")


def exact_neighbours(vectors, query_id, k=10):
    ranked = sorted(
        (math.dist(vectors[query_id], vector), vec_id)
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    )
    return [
        (query_id, rank, vec_id, pytest.approx(score))
        for rank, (score, vec_id) in enumerate(ranked[:k], 1)
    ]


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = make_clustered_vectors(4000).astype(float)
    graph = CentroidGraph.over(balanced_centroids(points, 100))
    nearest_centroids = nearest_indices(points, graph.centroids, 1)[:, 0]
    assert np.bincount(nearest_centroids).max() < 2.5 * len(points) / 100
    point_indices, list_ids, replica_ranks = graph.closure(
        points, replicas=4, ratio=1.2
    )
    assert np.mean(list_ids[replica_ranks == 0] == nearest_centroids) > 0.99
    assert set(np.bincount(point_indices)) == {1, 2, 3, 4}


def test_recall_is_at_least_90_percent_on_sample_data(spark, training_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in run_sql(training_dir, "FROM embeddings")
    }
    expected = {
        hit[::2]
        for vec_id in vectors
        if vec_id % 100 == 0
        for hit in exact_neighbours(vectors, vec_id)
    }
    actual = collect_tuples(
        nearest_neighbours(spark, training_dir), "query_id", "rank", "vec_id", "score"
    )
    assert len(actual) == len(expected) and len(
        {hit[::2] for hit in actual} & expected
    ) >= 0.9 * len(expected)
    assert all(
        score == pytest.approx(math.dist(vectors[a], vectors[b]), rel=1e-12)
        for a, _, b, score in actual
    )


def test_heavily_duplicated_vector_is_split_across_tasks_and_ties_break_by_lowest_id(
    spark, tmp_path
):
    points = make_clustered_vectors(900).tolist()
    vectors = {
        vec_id: points[0] if vec_id % 3 == 0 else point
        for vec_id, point in enumerate(points)
    }
    vectors_df = with_conflicting_columns(spark, list(vectors.items()), VECTOR_SCHEMA)
    VectorIndex.build(vectors_df, str(tmp_path), sample_rows=500)
    index = VectorIndex.load(spark, str(tmp_path))
    queries_df = vectors_df.filter("vec_id < 30")
    exact_df = index.search(queries_df, exact=True, cell_rows=20)
    assert collect_tuples(exact_df, *exact_df.columns) == [
        hit for vec_id in range(30) for hit in exact_neighbours(vectors, vec_id)
    ]
    assert index.recall(queries_df) >= 0.9


def test_invalid_vectors_are_ignored(spark):
    valid = {1: [1.0, 0.0], 2: [3e38, -3e38], 3: [0.0, 1.0]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid.items(), (1, valid[1]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    vectors_df = with_conflicting_columns(spark, rows, VECTOR_SCHEMA)
    result_df = VectorIndex.build(vectors_df).search(vectors_df)
    assert collect_tuples(result_df, *result_df.columns) == [
        hit for vec_id in valid for hit in exact_neighbours(valid, vec_id)
    ]
    assert VectorIndex.build(vectors_df.limit(0)).search(vectors_df).isEmpty()
