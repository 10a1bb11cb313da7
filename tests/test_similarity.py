"""Tests comparing pruned, tiled similarity search with a brute-force Python reference."""

import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starfold.operators.ratings import build_rating_vectors
from starfold.operators.recommending import recommend_by_max_product, index_raters
from starfold.operators.similarity import kernels, tolerant
from starfold.operators.similarity.kernels import SearchSpec
from starfold.operators.similarity.search import (
    RaterIndex,
    PartitionSizes,
    materialize_vectors,
)
from starfold.operators.similarity.tolerant import ApproximateRaterIndex
from tests.support import assert_same_rows, collect_sorted_rows

SEARCH_SPECS = [
    SearchSpec("movies", "distance", 8),
    SearchSpec("movies", "similarity", 8),
    SearchSpec("raters", "distance", 5),
    SearchSpec("raters", "similarity", 5),
]
SMALL_PARTITION_SIZES = PartitionSizes(block=400, section=100, batch=150, growth=4)
COMPARED_COLUMNS = ["query_id", "list_rank", "item_id", "score", "rater_id", "n_shared"]


def norm(vector):
    return math.sqrt(sum(rating * rating for rating in vector.values()))


def cosine(left, right):
    return sum(left[key] * right[key] for key in left if key in right) / (
        norm(left) * norm(right)
    )


def brute_force_search(users, raters, spec):
    rows = []
    for user, user_vector in users.items():
        candidates = []
        for rater, rater_vector in raters.items():
            if not norm(user_vector) or not norm(rater_vector):
                continue
            weight, n_shared = spec.weight(cosine(user_vector, rater_vector)), len(
                user_vector.keys() & rater_vector.keys()
            )
            if spec.items == "movies":
                scores = {
                    movie: round(weight * rater_vector[movie], 9)
                    for movie in rater_vector.keys() - user_vector
                }
                candidates += [
                    (-score, movie, rater, n_shared)
                    for movie, score in scores.items()
                    if score
                ]
            elif spec.weighting == "distance" or round(weight, 9) > 0:
                candidates.append((-round(weight, 9), rater, rater, n_shared))
        best_by_item = {}
        for neg_score, item, rater, n_shared in sorted(candidates):
            best_by_item.setdefault(item, (item, -neg_score, rater, n_shared))
        rows += [
            (user, rank, *row)
            for rank, row in enumerate(list(best_by_item.values())[: spec.k], 1)
        ]
    return sorted(rows)


def generate_rating_vectors(rng, count, sizes, rating_values, hot_movie=None):
    vectors = {}
    for vector_id in rng.sample(range(-50, 5000), count):
        movie_ids = rng.sample(range(60), rng.choice(sizes)) + (
            [hot_movie] if hot_movie else []
        )
        vectors[vector_id] = {
            movie: float(rng.choice(rating_values)) for movie in movie_ids
        }
    return vectors


def make_ratings_df(spark, vectors, id_col):
    rows = [
        (vector_id, movie, rating)
        for vector_id in vectors
        for movie, rating in vectors[vector_id].items()
    ]
    return spark.createDataFrame(
        rows, f"{id_col} bigint, movie_id bigint, rating double"
    )


def generate_users_and_raters(scenario):
    rng = random.Random(scenario)
    rating_values = {
        "off scale": [-2, 0, 0.5, *[1, 2, 3, 4, 5] * 12, 7],
        "negative": [-3, -1, 0],
    }.get(scenario, [1, 2, 3, 4, 5])
    hot_movie = 30 if scenario != "sparse" else None
    users = generate_rating_vectors(
        rng, 25, [1, 3, 8, 55], [0, *rating_values], hot_movie
    )
    users |= generate_rating_vectors(rng, 10, [2, 5], [0, 1, *rating_values])
    return users, generate_rating_vectors(
        rng, 500, [3, 6, 20], rating_values, hot_movie
    )


@pytest.mark.parametrize(
    "weighting, expected",
    [
        ("distance", [(1, 5, 2.0), (2, 3, 1.76), (3, 4, 1.76), (4, 9, 0.5)]),
        ("similarity", [(1, 3, 1.866666667), (2, 4, 0.24)]),
    ],
)
def test_recommendations_match_hand_computed_scores(spark, weighting, expected):
    users = {101: {1: 3.0, 2: 4.0, 6: 0.0}}
    raters = {
        101: {1: 4.0, 2: 4.0, 3: 2.0},
        102: {1: 1.0, 3: 2.0, 4: 2.0, 6: 4.0},
        103: {4: 1.0, 5: 2.0, 9: 0.5},
        104: {7: 5.0, 8: 5.0},
    }
    index = index_raters(make_ratings_df(spark, raters, "rater_id"), above=2)
    recommendations_df = recommend_by_max_product(
        make_ratings_df(spark, users, "user_id"), index, weighting
    )
    assert (
        collect_sorted_rows(recommendations_df.select("list_rank", "movie_id", "score"))
        == expected
    )


_vector_strategy = st.dictionaries(
    st.integers(0, 25),
    st.sampled_from([-1.0, 0.0, 0.5, 5.0, 5.0, 7.0]),
    min_size=1,
    max_size=8,
).filter(norm)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(_vector_strategy, min_size=1, max_size=3),
    st.lists(_vector_strategy, min_size=1, max_size=30),
    st.sampled_from(SEARCH_SPECS),
    st.integers(1, 4),
)
def test_search_tile_matches_brute_force(users, raters, spec, k):
    def to_arrow_table(vectors, id_col):
        return pa.Table.from_pylist(
            [
                {
                    id_col: vector_id,
                    "movie_ids": sorted(vector),
                    "ratings": [vector[movie] for movie in sorted(vector)],
                    "norm": norm(vector),
                    "floor": spec.lowest_score,
                }
                for vector_id, vector in enumerate(vectors)
            ]
        )

    spec = SearchSpec(spec.items, spec.weighting, k)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kernels, "_PROBE", 2)
        patch.setattr(kernels, "_SCAN_COST", 0.1)
        result = kernels.search_tile(
            spec, to_arrow_table(users, "query_id"), to_arrow_table(raters, "rater_id")
        )
    expected = brute_force_search(dict(enumerate(users)), dict(enumerate(raters)), spec)
    assert_same_rows(collect_sorted_rows(result.select(COMPARED_COLUMNS)), expected)


@pytest.mark.parametrize("kind", ["sparse", "hot movie", "off scale", "negative"])
def test_multi_round_search_with_pruning_matches_brute_force(spark, kind):
    users, raters = generate_users_and_raters(kind)
    index = RaterIndex(
        build_rating_vectors(make_ratings_df(spark, raters, "rater_id"), "rater_id"),
        SMALL_PARTITION_SIZES,
    )
    queries = materialize_vectors(
        build_rating_vectors(make_ratings_df(spark, users, "user_id"), "user_id")
    )
    for spec in SEARCH_SPECS:
        result_df = index.search(queries, spec).select(COMPARED_COLUMNS)
        assert_same_rows(
            collect_sorted_rows(result_df), brute_force_search(users, raters, spec)
        )


def test_ids_too_close_to_split_into_rounds_are_searched_in_blocks(spark):
    users, raters = generate_users_and_raters("sparse")
    raters = {2**62 + i: vector for i, vector in enumerate(list(raters.values())[:150])}
    index = RaterIndex(
        build_rating_vectors(make_ratings_df(spark, raters, "rater_id"), "rater_id"),
        SMALL_PARTITION_SIZES,
    )
    queries = materialize_vectors(
        build_rating_vectors(make_ratings_df(spark, users, "user_id"), "user_id")
    )
    result_df = index.search(queries, SEARCH_SPECS[0]).select(COMPARED_COLUMNS)
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force_search(users, raters, SEARCH_SPECS[0]),
    )


@pytest.mark.parametrize("hot_movie", [None, 30])
def test_distance_search_prunes_most_of_the_corpus(spark, work, hot_movie):
    rng = random.Random(1)
    users = generate_rating_vectors(rng, 30, [2, 3], [3, 4, 5], hot_movie)
    raters = generate_rating_vectors(rng, 1500, [6], [1, 2, 3, 4, 5], hot_movie)
    sizes = PartitionSizes(block=1500, section=200, batch=1000, growth=3)
    index = index_raters(
        make_ratings_df(spark, raters, "rater_id"), above=0, sizes=sizes
    )
    recommend_by_max_product(make_ratings_df(spark, users, "user_id"), index, k=8)
    n_batches = sum(len(vector) + 8 for vector in users.values()) / sizes.batch
    n_blocks = sum(map(len, raters.values())) / sizes.block
    assert sum(work) < 0.4 * n_batches * n_blocks


def test_least_similar_raters_are_searched_first_regardless_of_id(spark, work):
    raters = {
        rater: {0: 4.0, 1 + rater // 200: 3.0, 1000 + rater: 2.0}
        for rater in range(300)
    }
    raters |= {rater: {1000 + rater: 2.0} for rater in range(300, 312)}
    index = RaterIndex(
        build_rating_vectors(make_ratings_df(spark, raters, "rater_id"), "rater_id"),
        SMALL_PARTITION_SIZES,
    )

    def search_and_verify(users):
        queries = materialize_vectors(
            build_rating_vectors(make_ratings_df(spark, users, "user_id"), "user_id")
        )
        actual = collect_sorted_rows(
            index.search(queries, SEARCH_SPECS[2]).select(COMPARED_COLUMNS)
        )
        assert_same_rows(actual, brute_force_search(users, raters, SEARCH_SPECS[2]))
        return [row[2] for row in actual]

    assert search_and_verify({7: {0: 5.0, 900: 3.0}}) == [300, 301, 302, 303, 304]
    assert not any(work[1:])
    # Ties are still broken by lowest ID, regardless of which raters were searched first.
    assert search_and_verify({8: {1: 5.0}}) == [200, 201, 202, 203, 204]


def test_approximate_search_reduces_work_and_stays_within_tolerance(
    spark, work, monkeypatch
):
    monkeypatch.setattr(tolerant, "_LAYOUT", SMALL_PARTITION_SIZES)
    users, raters = generate_users_and_raters("hot movie")
    # The scenario's existing heavy users have too few unseen movies to fill their top-k lists.
    users |= generate_rating_vectors(random.Random(2), 4, [35], [3, 4, 5], hot_movie=30)
    vectors_df = build_rating_vectors(
        make_ratings_df(spark, raters, "rater_id"), "rater_id"
    )

    def recommend_and_measure(index):
        work.clear()
        result_df = recommend_by_max_product(
            make_ratings_df(spark, users, "user_id"), index, k=8
        )
        return collect_sorted_rows(
            result_df.select("user_id", "list_rank", "score")
        ), sum(work)

    def find_users_outside_tolerance(approx_rows):
        assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
        return {
            exact[0]
            for exact, approx in zip(exact_rows, approx_rows)
            if not 0 <= exact[2] - approx[2] <= 0.2
        }

    exact_rows, exact_work = recommend_and_measure(
        RaterIndex(vectors_df, SMALL_PARTITION_SIZES)
    )
    approx_rows, approx_work = recommend_and_measure(
        ApproximateRaterIndex(vectors_df, 0.2, SMALL_PARTITION_SIZES)
    )
    assert approx_work < exact_work
    assert not find_users_outside_tolerance(approx_rows)


def test_search_spec_rejects_unknown_weighting():
    with pytest.raises(ValueError, match="weighting"):
        SearchSpec("movies", "closeness", 3)
