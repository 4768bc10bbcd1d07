"""Test vantage-point tree nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from panelrisk.llm import neighbours
from panelrisk.llm.neighbours import build_index, find_nearest_neighbours, recall
from panelrisk.llm.vantage_tree import KnnSearch, VantageTree
from panelrisk.operators.frames import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, small_limits

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        nearest = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        results += [
            (query_id, rank, int(row), scores[row])
            for rank, row in enumerate(nearest, 1)
        ]
    return results


def test_approximation_factor_one_is_exact_across_shards_and_blocks_with_ties(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 5))
    vectors[::3] = vectors[0]
    df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    with small_limits(spark):
        index = build_index(df, shard_rows=200, leaf_rows=8)
        actual = find_nearest_neighbours(
            index, df.filter("vec_id % 10 = 0"), 5, 1.0, block_rows=40
        )
        expected = create_local_dataframe(
            spark,
            brute_force_neighbours(vectors, range(0, 900, 10), 5),
            NEIGHBOUR_SCHEMA,
        )
        assert_same_rows(actual, expected)
    assert index.count() == 5
    assert recall(expected.filter("rank > 1"), expected) == pytest.approx(0.8)


def test_index_is_not_shuffled_with_many_query_blocks(spark, monkeypatch):
    vectors = np.random.default_rng(3).normal(size=(320, 4))
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, shard_rows=100)
    plans = []
    original_stored = neighbours.stored

    def capture_plan(frame, purpose):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return original_stored(frame, purpose)

    monkeypatch.setattr(neighbours, "stored", capture_plan)
    assert find_nearest_neighbours(index, df, 2, block_rows=20).count() == 640
    (search_plan,) = [plan for plan in plans if "radii" in plan]
    assert (
        "Exchange" not in search_plan[search_plan.index("MapInArrow") :]
        and "Join" not in search_plan
    )


def test_approximate_search_reduces_comparisons_with_bounded_error():
    vectors = np.random.default_rng(2).normal(size=(4000, 8))
    ids = np.arange(4000)
    tree = VantageTree.build(ids, vectors, leaf_rows=16)
    exact, approx, coarse = (
        KnnSearch(tree, ids[:200], vectors[:200], 5, f) for f in (1, 1.5, 6)
    )
    assert exact.ids.ravel().tolist() == [
        row[2] for row in brute_force_neighbours(vectors, range(200), 5)
    ]
    assert (
        200 * 4000 * 0.8
        > exact.comparisons
        > approx.comparisons
        > 2 * coarse.comparisons
    )
    assert (approx.ids[:, :, None] == exact.ids[:, None]).any(axis=2).mean() >= 0.9
    assert (np.sqrt(1 - approx.scores) <= 1.5 * np.sqrt(1 - exact.scores)).all()


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 1.0])
    ]
    rows += [
        (1, [1e300, 0.0]),
        (2, [0.0, 1e-300]),
        *[(3, [-2.0, 0.0])] * 2,
        (4, [1.0, 2.0, 3.0]),
    ]
    df = create_local_dataframe(spark, rows, VECTOR_SCHEMA)
    assert collect_sorted_rows(
        find_nearest_neighbours(build_index(df), df, 5), "query_id", "rank"
    ) == [
        *[(1, 1, 2, 0.0), (1, 2, 3, -1.0), (1, 3, 3, -1.0)],
        *[(2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 3, 0.0)],
        *[(3, 1, 2, 0.0), (3, 2, 1, -1.0)],
    ]


def test_empty_input_returns_no_neighbours(spark):
    df = create_local_dataframe(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_index(df), df, 5).collect() == []
