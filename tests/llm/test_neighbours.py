"""Test collision-counting nearest neighbour search against brute-force inner products."""

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.rows import table
from tillhouse.llm.neighbours import CollisionSearch

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(
    "shape", ["on a sphere", "of all lengths", "in tight clusters"]
)
def test_recall_is_high_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((3000, 32))
    if shape == "in tight clusters":
        points = points * 0.01 + points[np.arange(3000) % 20]
    norms = rng.lognormal(0, 0.5, (3000, 1)) if shape == "of all lengths" else 1
    points = (points / np.linalg.norm(points, axis=1, keepdims=True) * norms).astype(
        np.float32
    )
    vectors = table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    search = CollisionSearch(k=10, shard_size=2000, block_size=40)
    neighbours = (
        search.nearest(vectors.where("vec_id % 50 = 0"), vectors)
        .orderBy("query_id", "rank")
        .collect()
    )

    inner_products = points.astype(np.float64) @ points.astype(np.float64).T
    np.fill_diagonal(inner_products, -np.inf)
    assert [row.rank for row in neighbours] == list(range(1, 11)) * 60
    assert all(
        row.score == pytest.approx(inner_products[row.query_id, row.vec_id], rel=1e-12)
        for row in neighbours
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-inner_products[row.query_id])[:10]
                for row in neighbours
            ]
        )
        >= 0.95
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (6, [1, 1, 1]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors = table(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_embeddings, start=10), (None, [9, 9])],
    )
    vectors = with_conflicting_columns(vectors, "block", "rank")
    neighbours = CollisionSearch().nearest(
        vectors.where("vec_id = 0 OR vec_id > 5"), vectors
    )
    assert_rows_equal(neighbours, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)])


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors = table(
        spark, VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(400)]
    )
    neighbours = CollisionSearch(k=3, shard_size=150).nearest(
        vectors.where("vec_id = 1"), vectors
    )
    assert_rows_equal(neighbours.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    for queries, vectors in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert CollisionSearch().nearest(queries, vectors).collect() == []


def test_measured_recall_reflects_high_miss_rate(spark):
    points = np.random.default_rng(4).standard_normal((2000, 32))
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors = table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    search = CollisionSearch(k=10, miss_rate=0.8)
    queries = vectors.where("vec_id < 30")
    ground_truth = np.argsort(-points @ points.T)[:, 1:11]
    hits = [
        row.vec_id in ground_truth[row.query_id]
        for row in search.nearest(queries, vectors).collect()
    ]
    assert (
        search.recall(queries, vectors) == pytest.approx(np.mean(hits))
        and np.mean(hits) < 0.9
    )


def test_index_is_replicated_only_as_needed_for_block_size_or_idle_cores():
    search = CollisionSearch(shard_size=10_000, block_size=20_000)
    assert search.tiling(vectors=99_999_999, queries=99_999, cores=4000) == (10_000, 5)
    assert search.tiling(vectors=19_999, queries=19_999, cores=8) == (2, 8)
    assert search.tiling(vectors=100, queries=5, cores=4000) == (1, 1)
