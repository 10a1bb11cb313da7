"""Tests for physical plan properties that affect performance at scale."""

import pytest

from starfold.operators.joins import anti_join_existing
from starfold.operators.similarity.kernels import SearchSpec
from starfold.operators.similarity.search import merge_search_results
from starfold.plans import reports, serving
from starfold.plans.inputs import load_user_ratings
from starfold.sources.store import Store


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_movie_stats_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, hostile_tables, plan_of
):
    plan = plan_of(reports.movie_stats(spark, hostile_tables))
    assert "partial_min_by(rating" in plan
    assert "epoch_seconds" not in plan and "imdb_id" not in plan


def test_user_filter_is_pushed_down_to_scan(spark, hostile_tables, plan_of):
    plan = plan_of(
        load_user_ratings(Store(spark, hostile_tables)).filter("user_id IN (3, 5)")
    )
    assert "In(user_id, [3,5])" in plan


def test_anti_join_pushes_down_key_range_filter(spark, hostile_tables, plan_of):
    new_df = spark.range(100, 110).toDF("event_id")
    plan = plan_of(
        anti_join_existing(
            new_df, Store(spark, hostile_tables).read("feedback_events"), ["event_id"]
        )
    )
    assert "GreaterThanOrEqual(event_id,100)" in plan


def test_results_are_decoded_without_shuffle_or_python_udf(
    spark, hostile_tables, plan_of
):
    plan = plan_of(serving.decode_stored_results(spark, hostile_tables))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json") == 2


def test_top_rated_reports_apply_limit_before_shuffle(spark, hostile_tables, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        reports.top_rated_movies(spark, hostile_tables)
    )
    assert "3, Partial" in plan_of(reports.top_rated_per_genre(spark, hostile_tables))


def test_rater_results_are_merged_with_one_sort(spark, plan_of):
    candidates = [(1, rater, 0.5, rater, 1) for rater in (9, 3, 7)]
    candidates_df = spark.createDataFrame(
        candidates, "query_id item_id score rater_id list_rank".split()
    )
    merged_df = merge_search_results(
        candidates_df, SearchSpec("raters", "similarity", 2)
    )
    assert plan_of(merged_df).count(") Sort\n") == 1
    assert sorted((row.list_rank, row.item_id) for row in merged_df.collect()) == [
        (1, 3),
        (2, 7),
    ]


def test_movie_scores_are_merged_with_one_sort(spark, plan_of):
    candidates = [
        (1, 5, 0.5, 2, 1),
        (1, 5, 0.75, 9, 1),
        (1, 5, 0.75, 4, 1),
        (1, 3, 0.25, 8, 2),
    ]
    candidates_df = spark.createDataFrame(
        candidates, "query_id item_id score rater_id list_rank".split()
    )
    merged_df = merge_search_results(candidates_df, SearchSpec("movies", "distance", 2))
    assert plan_of(merged_df.drop("rater_id")).count(") Sort\n") == 1
    assert sorted(merged_df.collect()) == [(1, 3, 0.25, 8, 2), (1, 5, 0.75, 4, 1)]
