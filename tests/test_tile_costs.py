"""Tests for the compute cost and memory usage of a single similarity search task."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starfold.operators.similarity import arrays, kernels
from starfold.operators.similarity.kernels import SearchSpec
from tests.support import assert_same_rows, collect_sorted_rows
from tests.test_similarity import (
    COMPARED_COLUMNS,
    SEARCH_SPECS,
    brute_force_search,
    norm,
    generate_users_and_raters,
)


def make_vector_table(vectors, id_col, **extra_columns):
    movie_ids = [sorted(vector) for vector in vectors.values()]
    ratings = [
        [vector[movie] for movie in sorted(vector)] for vector in vectors.values()
    ]
    norms = list(map(norm, vectors.values()))
    base_columns = {
        id_col: list(vectors),
        "movie_ids": movie_ids,
        "ratings": ratings,
        "norm": norms,
    }
    return pa.table(base_columns | extra_columns)


@pytest.mark.parametrize("goal", SEARCH_SPECS)
@pytest.mark.parametrize("kind", ["sparse", "off scale", "negative"])
@pytest.mark.parametrize("scale", [1, 0.3, 4097])
def test_search_is_batched_for_users_with_score_threshold(
    monkeypatch, goal, kind, scale
):
    users, raters = (
        {
            vector_id: {movie: scale * vector[movie] for movie in vector}
            for vector_id, vector in vectors.items()
            if norm(vector)
        }
        for vectors in generate_users_and_raters(kind)
    )
    expected = brute_force_search(users, raters, goal)
    thresholds = {
        user: score for user, rank, _, score, *_ in expected if rank == goal.k
    }
    users_with_threshold = {user: users[user] for user in thresholds}
    queries = make_vector_table(
        users_with_threshold, "query_id", floor=list(thresholds.values())
    )
    monkeypatch.setattr(
        arrays, "kth_largest", lambda *_: pytest.fail("a user was searched alone")
    )
    result = kernels.search_tile(
        goal, queries, make_vector_table(raters, "rater_id")
    ).select(COMPARED_COLUMNS)
    assert_same_rows(
        collect_sorted_rows(result), [row for row in expected if row[0] in thresholds]
    )


def generate_raters(rating_values, n_raters=4000, length=250):
    """Return an Arrow table of raters who all rated movie 0, and the total rating count."""
    rng = np.random.default_rng(0)
    offsets = np.arange(n_raters + 1) * length
    movie_ids = rng.integers(1, 9, (n_raters, length)).cumsum(axis=1)
    movie_ids[:, 0], ratings = 0, rng.choice(rating_values, movie_ids.shape)
    columns = {
        "rater_id": rng.permutation(n_raters),
        "movie_ids": pa.ListArray.from_arrays(offsets, movie_ids.ravel()),
        "ratings": pa.ListArray.from_arrays(offsets, ratings.ravel()),
        "norm": np.linalg.norm(ratings, axis=1),
        "tile": np.zeros(n_raters, int),
    }
    return pa.table(columns), ratings.size


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_search_with_fewer_than_k_results_does_not_copy_block():
    raters, n_ratings = generate_raters([1.0, 3.5, 5.0])
    query = make_vector_table(
        {1: dict.fromkeys(range(2000), 4.0)}, "query_id", floor=[-np.inf]
    )
    spec = SearchSpec("movies", "distance", 100)
    assert (
        measure_peak_memory(lambda: kernels.search_tile(spec, query, raters))
        < 45 * n_ratings
    )


@pytest.mark.parametrize("goal", SEARCH_SPECS)
@pytest.mark.parametrize("few", [0, 10_000])
def test_chunked_search_matches_brute_force(monkeypatch, goal, few):
    monkeypatch.setattr(arrays, "SLICE", 40)
    overrides = {
        "_FEW_RATERS": few,
        "_SCAN_COST": 0.1,
        "_DENSE_ROWS": 7,
        "_GROUP_ENTRIES": 1500,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(kernels, name, value)
    users, raters = (
        {vector_id: vector for vector_id, vector in vectors.items() if norm(vector)}
        for vectors in generate_users_and_raters("sparse")
    )
    queries = make_vector_table(
        users, "query_id", floor=[goal.lowest_score] * len(users)
    )
    result = kernels.search_tile(
        goal, queries, make_vector_table(raters, "rater_id")
    ).select(COMPARED_COLUMNS)
    assert_same_rows(
        collect_sorted_rows(result), brute_force_search(users, raters, goal)
    )


def test_search_with_all_scores_tied_does_not_copy_block():
    raters, n_ratings = generate_raters([5.0])
    user_vector = dict.fromkeys(range(2000), 0.0) | {-1: 4.0}
    query = make_vector_table({1: user_vector}, "query_id", floor=[5.0])
    spec = SearchSpec("movies", "distance", 100)
    assert (
        measure_peak_memory(lambda: kernels.search_tile(spec, query, raters))
        < 50 * n_ratings
    )


@pytest.fixture
def entries_read(monkeypatch):
    """Record the number of entries returned by each call to `SparseRows.take`."""

    def take_spy(*args):
        result = original_take(*args)
        counts.append(len(result[0]))
        return result

    counts, original_take = [], arrays.SparseRows.take
    monkeypatch.setattr(arrays.SparseRows, "take", take_spy)
    return counts


def test_only_top_ratings_are_read_when_others_cannot_reach_threshold(entries_read):
    raters = {
        rater: dict.fromkeys(range(50), 1.0) | {100 + rater: 5.0}
        for rater in range(100)
    }
    users = {user: {user: 4.0} for user in range(30)}
    spec = SearchSpec("movies", "similarity", 3)
    expected = brute_force_search(users, raters, spec)
    queries = make_vector_table(users, "query_id", floor=[expected[-1][3]] * len(users))
    result = kernels.search_tile(
        spec, queries, make_vector_table(raters, "rater_id")
    ).select(COMPARED_COLUMNS)
    assert_same_rows(collect_sorted_rows(result), expected)
    assert sum(entries_read) < 10 * len(users) * len(raters)


@pytest.mark.parametrize("weighting", ["distance", "similarity"])
def test_rater_search_is_batched_without_score_threshold(monkeypatch, weighting):
    table, _ = generate_raters([1.0, 3.5, 5.0], n_raters=1500, length=12)
    raters = {
        row["rater_id"]: dict(zip(row["movie_ids"], row["ratings"]))
        for row in table.to_pylist()
    }
    users = {user: {0: 2.0, user: 4.0} for user in range(1, 9)}
    spec = SearchSpec("raters", weighting, 5)
    queries = make_vector_table(
        users, "query_id", floor=[spec.lowest_score] * len(users)
    )
    monkeypatch.setattr(
        kernels._UserBatch, "_alone", lambda *_: pytest.fail("searched alone")
    )
    result = kernels.search_tile(
        spec, queries, make_vector_table(raters, "rater_id")
    ).select(COMPARED_COLUMNS)
    assert_same_rows(
        collect_sorted_rows(result), brute_force_search(users, raters, spec)
    )


@pytest.mark.parametrize(
    "stars", [[4.5, 5.0], [-7.5, 0.0, 0.5, 7.5], [1.0, 63.5], [1.0, 64.0]]
)
def test_popular_movies_avoid_per_rating_sparse_reads(entries_read, stars):
    def generate_vector(n_movies):
        return dict(enumerate(rng.choice(stars, n_movies).tolist()))

    rng = np.random.default_rng(0)
    spec = SearchSpec("raters", "similarity", 2)
    raters = {rater: generate_vector(600) for rater in range(60)}
    users = {user: generate_vector(600 if user % 4 else 30) for user in range(20)}
    queries = make_vector_table(
        users, "query_id", floor=[spec.lowest_score] * len(users)
    )
    result = kernels.search_tile(
        spec, queries, make_vector_table(raters, "rater_id")
    ).select(COMPARED_COLUMNS)
    assert_same_rows(
        collect_sorted_rows(result), brute_force_search(users, raters, spec)
    )
    assert sum(entries_read) < 3 * 600 * len(raters)
