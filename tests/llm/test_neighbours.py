"""Test nearest-neighbour search against brute-force pairwise distances."""

import math

import numpy as np
import pytest

from aqcast.llm.neighbours import (
    _Block,
    _quantise_block,
    _prune_by_distance_bounds,
    find_nearest_neighbours,
)
from tests.llm.texts import with_extra_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        candidates = [
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ]
        ranked = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in candidates
        )
        for rank, (distance, vec_id) in enumerate(ranked[:k], 1):
            hits.append(
                (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12, abs=0))
            )
    return hits


@pytest.mark.parametrize("block_values", [300, 2**19])
def test_full_recall_with_mixed_scales_and_duplicates(spark, block_values):
    rng = np.random.default_rng(1)
    mixed_scale = rng.normal(size=(300, 12)) * 10.0 ** rng.integers(-20, 20, (300, 1))
    # These vectors differ by less than one quantisation step.
    clustered = 5 + rng.normal(size=(150, 12)) * 1e-4
    rows = list(
        enumerate(np.vstack([mixed_scale, clustered, np.ones((200, 12))]).tolist())
    )
    vectors = spark.createDataFrame(rows, SCHEMA)
    hits = find_nearest_neighbours(
        vectors, vectors.where("vec_id % 10 = 0"), block_values=block_values
    )
    assert sorted(map(tuple, hits.collect())) == brute_force_neighbours(
        rows, rows[::10], 10
    )


def test_skips_invalid_vectors_and_returns_all_candidates_if_fewer_than_k(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, -1.0])]
    valid_rows += [(3, [1.0] * 2000), (4, [2.0] * 2000), (5, [7.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "id", "vector", "rank", "score"
    )
    hits = find_nearest_neighbours(vectors, vectors)
    assert sorted(map(tuple, hits.collect())) == brute_force_neighbours(
        [*valid_rows, valid_rows[1]], valid_rows, 10
    )


def test_returns_self_match_when_own_id_is_not_excluded(spark):
    vectors = spark.createDataFrame([(1, [3.0]), (2, [4.0])], SCHEMA)
    hits = find_nearest_neighbours(vectors, vectors, k=1, exclude_own_id=False)
    assert sorted(map(tuple, hits.collect())) == [(1, 1, 1, 0.0), (2, 1, 2, 0.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df, non_empty_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert find_nearest_neighbours(empty_df, non_empty_df).isEmpty()
    assert find_nearest_neighbours(non_empty_df, empty_df).isEmpty()


def test_distance_bounds_prune_most_pairs():
    vectors = np.random.default_rng(2).normal(size=(4000, 64))
    block = _Block.of(_quantise_block(np.arange(4000), vectors).to_struct_array())
    candidate_mask = _prune_by_distance_bounds(
        block, block, slice(0, 20), np.zeros((20, 4000), bool), 10
    )
    assert (
        10 <= candidate_mask.sum(axis=1).min() <= candidate_mask.sum(axis=1).max() < 100
    )
