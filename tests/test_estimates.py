"""Tests that approximate and randomized jobs stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from starfold.operators.recommending import rank_raters
from starfold.operators.similarity.search import PartitionSizes
from starfold.operators.similarity.tolerant import ApproximateRaterIndex
from starfold.plans import reports, scoring, scoring_sql, serving, storage
from starfold.plans.common_sql import (
    ACTIVE_RATERS_CTE,
    CORPUS_CTE,
    GENRES_CTE,
    USER_RATINGS_CTE,
)
from starfold.plans.inputs import load_user_ratings, load_rater_vectors
from starfold.sources.store import Store
from tests.hostile import generate_edge_case_rows
from tests.support import collect_sorted_rows, query_rows, write_tables


def recall(actual, tables):
    exact = query_rows(scoring_sql.NEAREST_RATERS, tables)
    min_cosine = defaultdict(lambda: 1.0)
    for user, _, _, cosine, _ in exact:
        min_cosine[user] = min(min_cosine[user], cosine)
    return sum(
        cosine >= min_cosine[user] for user, cosine in collect_sorted_rows(actual)
    ) / len(exact)


def compared_pair_fraction(tile_counts, data_store, k):
    """Return the fraction of the user-rater cross product covered by the searched tiles."""
    user_entries = (
        load_user_ratings(data_store)
        .selectExpr(f"count(*) + {k} * count(DISTINCT user_id)")
        .first()[0]
    )
    rater_entries = (
        load_rater_vectors(data_store).selectExpr("sum(n_ratings)").first()[0]
    )
    return (
        sum(tile_counts)
        * PartitionSizes().block
        * PartitionSizes().batch
        / (user_entries * rater_entries)
    )


def test_approx_nearest_raters_meets_recall_target(spark, large_tables, work):
    actual = scoring.approx_nearest_raters(spark, large_tables)
    assert recall(actual.select("user_id", "cosine"), large_tables) >= 0.85
    assert compared_pair_fraction(work, Store(spark, large_tables), 20) < 0.95


def test_approx_neighbors_have_exact_cosines_across_partition_sizes(
    spark, sample_tables, as_on_a_cluster
):
    data_store = Store(spark, sample_tables)

    def find_nearest_raters(sizes):
        index = ApproximateRaterIndex(load_rater_vectors(data_store), 0.1, sizes)
        return collect_sorted_rows(
            rank_raters(load_user_ratings(data_store), index, "similarity", 20)
        )

    actual = find_nearest_raters(PartitionSizes())
    assert (
        find_nearest_raters(
            PartitionSizes(block=3000, section=800, batch=2000, growth=2)
        )
        == actual
    )
    all_pairs_sql = f"WITH {CORPUS_CTE}, {USER_RATINGS_CTE}, {scoring_sql.cosines_cte('own')} FROM cosines"
    exact = {row[:2]: row[3] for row in query_rows(all_pairs_sql, sample_tables)}
    for user, rater, _, cosine, *_ in actual:
        assert cosine == pytest.approx(exact.pop((user, rater)), abs=1e-9)


@pytest.mark.parametrize(
    "tables, most_work", [("hostile_tables", 1.001), ("large_tables", 0.8)]
)
def test_approx_top_movie_scores_are_within_tolerance(
    spark, request, work, tables, most_work
):
    tables = request.getfixturevalue(tables)
    columns = ["user_id", "list_rank", "score"]
    actual = collect_sorted_rows(
        scoring.approx_top_movies(spark, tables).select(columns)
    )
    assert compared_pair_fraction(work, Store(spark, tables), 100) < most_work
    exact = collect_sorted_rows(
        scoring.recommend_top_movies(spark, tables).select(columns)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(
        0 <= exact_row[2] - row[2] <= 0.02 for exact_row, row in zip(exact, actual)
    )


def test_approx_similar_movies_meets_recall_target(spark, large_tables):
    similarity_sql = f"""
        WITH {CORPUS_CTE}, {ACTIVE_RATERS_CTE},
        units AS (
            SELECT *, rating / sqrt(sum(rating * rating) OVER movie) AS x FROM active
            WINDOW movie AS (PARTITION BY movie_id) QUALIFY count(*) OVER movie >= 10)
        SELECT a.movie_id AS low, b.movie_id AS high, sum(a.x * b.x) AS cosine
        FROM units a JOIN units b ON a.rater_id = b.rater_id AND a.movie_id < b.movie_id
        GROUP BY 1, 2 HAVING cosine >= 0.15"""
    exact = {row[:2]: row[2] for row in query_rows(similarity_sql, large_tables)}
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            scoring.approx_similar_movies(spark, large_tables)
        )
    }
    similar_pairs = {pair for pair, cosine in exact.items() if cosine >= 0.3}
    assert actual.keys() <= exact.keys()
    assert len(similar_pairs & actual.keys()) >= 0.95 * len(similar_pairs) > 0
    errors = [abs(actual[pair] - exact[pair]) for pair in actual]
    assert sum(error <= 0.05 for error in errors) >= 0.95 * len(actual)
    assert max(errors) > 1e-3


def test_approx_audience_sizes_are_within_tolerance(spark, large_tables):
    audience_sql = f"""
        WITH {GENRES_CTE}, kept AS (
            SELECT * FROM corpus_ratings WHERE rater_id + movie_id IS NOT NULL AND isfinite(rating))
        SELECT 'movie', movie_id::VARCHAR, count(*), count(DISTINCT rater_id) FROM kept GROUP BY 2
        UNION ALL SELECT 'genre', genre, count(*), count(DISTINCT rater_id)
        FROM kept JOIN genres USING (movie_id) GROUP BY 2
        UNION ALL SELECT 'all', 'all', count(*), count(DISTINCT rater_id) FROM kept"""
    exact = query_rows(audience_sql, large_tables)
    actual = collect_sorted_rows(reports.approx_audience_sizes(spark, large_tables))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert all(
        abs(row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])
        for row, exact_row in zip(actual, exact)
    )


def test_approx_activity_quantiles_are_within_tolerance(spark, sample_tables):
    actual = collect_sorted_rows(
        reports.approx_activity_quantiles(spark, sample_tables)
    )
    assert len(actual) == 14
    for entity, pct, n_members, estimate in actual:
        counts_sql = (
            f"WITH {CORPUS_CTE} SELECT count(*) FROM corpus GROUP BY {entity}_id"
        )
        counts = [count for (count,) in query_rows(counts_sql, sample_tables)]
        assert n_members == len(counts) and estimate in counts
        assert (
            100 * sum(count < estimate for count in counts) <= (pct + 0.5) * n_members
        )
        assert (
            100 * sum(count <= estimate for count in counts) >= (pct - 0.5) * n_members
        )


def test_small_corpus_is_sampled_by_rater_and_can_be_indexed(
    spark, sample_tables, store
):
    raters = collect_sorted_rows(
        storage.sample_small_corpus(spark, sample_tables, store)
    )
    sampled = {rater for rater, _, is_sampled in raters if is_sampled}
    assert abs(len(sampled) - 0.05 * len(raters)) <= 2 + 1.2 * math.sqrt(len(raters))
    data_store = Store(spark, None, store)
    index, malformed = scoring.index_rating_file(
        data_store, data_store.folders("small_corpus")[0]
    )
    vectors = query_rows(scoring_sql.RATER_VECTORS, sample_tables)
    assert collect_sorted_rows(index.vectors) == [
        row[:5] for row in vectors if row[0] in sampled
    ]
    assert malformed.isEmpty()


def test_rating_queues_sample_unrated_movies_by_stride(
    spark, tmp_path, as_on_a_cluster
):
    rows = generate_edge_case_rows()
    rows["app_users"] += [(user, None, None) for user in range(100, 900)]
    rows["user_ratings"] += [
        (-1000 * user - movie, user, movie, None, 0)
        for user in range(100, 900)
        for movie in range(user % 3, 40, 3)
    ]
    tables = write_tables(tmp_path, **rows)
    n_rows = len(rows["movies"])
    rated_pairs = {row[1:3] for row in rows["user_ratings"]}
    queues = collect_sorted_rows(serving.rating_queue(spark, tables))
    assert [row[0] for row in queues] == sorted(row[0] for row in rows["app_users"])
    assert {row[1] for row in queues} == set(range(1, 101))
    for user, stride, movie_ids, n_movies in queues:
        candidates = [
            movie
            for pos, movie in sorted(row[:2] for row in rows["movies"])
            if movie is not None
            and pos in range(0, n_rows, stride)
            and (user, movie) not in rated_pairs
        ]
        assert sorted(movie_ids) == sorted(candidates[:25])
        assert n_movies == len(movie_ids)
        assert n_movies < 25 or movie_ids != candidates[:25]
    assert collect_sorted_rows(serving.rating_queue(spark, tables)) == queues
    assert collect_sorted_rows(serving.rating_queue(spark, tables, seed=1)) != queues


@pytest.mark.parametrize(
    "job",
    [
        scoring.approx_nearest_raters,
        scoring.approx_top_movies,
        scoring.approx_similar_movies,
        reports.approx_audience_sizes,
        reports.approx_activity_quantiles,
        storage.sample_small_corpus,
        serving.rating_queue,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_tables, job):
    assert collect_sorted_rows(job(spark, empty_tables)) == []
