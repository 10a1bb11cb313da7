"""Tests that streaming jobs reach the same final state regardless of batching or restarts."""

import os
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starfold.plans import feedback, feedback_sql, serving, serving_sql
from starfold.plans.accounts import register_users
from starfold.plans.common_sql import COUNTED_EVENTS_CTE
from starfold.sources.store import Append, Store
from starfold.streaming import accounts, corpus
from starfold.streaming import feedback as events
from starfold.streaming import final_states_sql as final
from starfold.streaming.runner import StreamSource, read_stream, run
from starfold.streaming.serving import stream_queue_to_pages
from tests.hostile import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    query_rows,
)

ROWS = generate_edge_case_rows()
N_BATCHES = 4


def shuffled(table):
    return [ROWS[table][i::N_BATCHES] for i in range(N_BATCHES)]


def in_order(table, with_repeats=False):
    rows = sorted({row[0]: row for row in ROWS[table]}.values(), key=lambda row: row[0])
    boundaries = [0, len(rows) // 20, len(rows) // 5, len(rows) // 2, len(rows)]
    return [
        rows[start:end] + (rows[:start:3] if with_repeats else [])
        for start, end in zip(boundaries, boundaries[1:])
    ]


@pytest.fixture
def follow(spark, hostile_tables, store, tmp_path, stop_at_commit):
    """Run a job over two deliveries of batches, injecting failures before and after a commit."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_with_restarts(job, table, batches):
        def write_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    make_arrow_table(table, batches[batch_id]),
                    input_dir / f"{batch_id}.parquet",
                )
                os.utime(
                    input_dir / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id)
                )

        def run_job():
            return job(
                spark,
                hostile_tables,
                store,
                feed=StreamSource(str(input_dir), files_per_batch=1),
            )

        write_batches(0)
        run_job()
        write_batches(1, 2, 3)
        for after_commit in (True, False):
            stop_at_commit(after=after_commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                run_job()
        return run_job()

    return run_with_restarts


@pytest.mark.parametrize(
    "job, table, batches, statement",
    [
        (
            events.stream_daily_feedback,
            "feedback_events",
            shuffled,
            final.DAILY_FEEDBACK,
        ),
        (
            events.stream_rating_sessions,
            "feedback_events",
            shuffled,
            final.RATING_SESSIONS,
        ),
        (corpus.stream_movie_stats, "corpus_ratings", in_order, final.MOVIE_TOTALS),
    ],
    ids=["daily feedback", "sessions", "movie stats"],
)
def test_aggregates(follow, hostile_tables, job, table, batches, statement):
    assert_matches_sql(follow(job, table, batches(table)), statement, hostile_tables)


def test_feedback(spark, follow, hostile_tables, store, tmp_path):
    ratings_df = follow(
        events.stream_feedback, "feedback_events", shuffled("feedback_events")
    )
    assert_matches_sql(ratings_df, feedback_sql.RATINGS_AFTER_FEEDBACK, hostile_tables)

    feedback.apply_feedback(spark, hostile_tables, str(tmp_path / "batch"))
    stream_store = Store(spark, None, store)
    batch_store = Store(spark, None, str(tmp_path / "batch"))
    for table in ("refused_events", "rating_log"):
        assert_same_rows(
            collect_sorted_rows(stream_store.read(table)),
            collect_sorted_rows(batch_store.read(table)),
        )
    rating_ids = collect_sorted_rows(
        stream_store.read("user_ratings").select("rating_id")
    )
    assert len(rating_ids) == len(set(rating_ids))


def test_scoring_triggers(spark, follow, hostile_tables, store):
    batches = in_order("feedback_events", with_repeats=True)
    queue_df = follow(events.stream_scoring_triggers, "feedback_events", batches)
    assert_matches_sql(queue_df, final.SCORING_QUEUE, hostile_tables)
    pending_counts_df = (
        Store(spark, None, store).read("waiting_ratings").groupBy("user_id").count()
    )
    assert all(
        n_pending < 10 for _, n_pending in collect_sorted_rows(pending_counts_df)
    )


@pytest.mark.parametrize("job", [events.stream_scoring_triggers, stream_queue_to_pages])
def test_new_user_is_queued_at_tenth_rating(
    spark, hostile_tables, store, tmp_path, job
):
    (tmp_path / "inbox").mkdir()
    source = StreamSource(str(tmp_path / "inbox"))
    job(spark, hostile_tables, store, feed=source)
    registered_df = register_users(spark, hostile_tables, store).filter(
        "request_id IS NOT NULL"
    )
    user = max(
        {row[0] for row in registered_df.collect()}
        - {row[1] for row in ROWS["user_ratings"]}
    )
    movies = sorted({row[1] for row in ROWS["movies"]} - {None})[:12]
    now = datetime(2025, 1, 1)
    rating_events = [
        (event_id, now, user, movie, "rate", 4.0)
        for event_id, movie in enumerate(movies)
    ]
    pq.write_table(
        make_arrow_table("feedback_events", rating_events),
        tmp_path / "inbox" / "0.parquet",
    )
    user_rows = (
        job(spark, hostile_tables, store, feed=source)
        .filter(f"user_id = {user}")
        .collect()
    )
    if job is stream_queue_to_pages:
        assert {row[-2:] for row in user_rows} == {(True, 9)}
        assert not {row["movie_id"] for row in user_rows} & set(movies)
    else:
        assert user_rows == [(user, 9, now, 0)]


def test_queue_to_pages(spark, follow, hostile_tables, store):
    ratings_by_user = defaultdict(dict)
    expected_queue = {}
    for user, movie, rating, _ in collect_sorted_rows(
        feedback.get_current_ratings(Store(spark, hostile_tables))
    ):
        ratings_by_user[user][movie] = rating
    unscored_users = {user for user, _, result in ROWS["app_users"] if result is None}
    events_sql = f"WITH {COUNTED_EVENTS_CTE} SELECT event_id, user_id, movie_id, act, rating FROM counted"
    initial_steps = [(None, user, None, None, None) for user in unscored_users]
    for event_id, user, movie, action, rating in initial_steps + query_rows(
        events_sql, hostile_tables
    ):
        if action == "clear" and movie in ratings_by_user[user]:
            del ratings_by_user[user][movie]
        elif action:
            ratings_by_user[user][movie] = rating
        if user in unscored_users and len(ratings_by_user[user]) >= 10:
            expected_queue.setdefault(
                user,
                (
                    user,
                    *map(list, zip(*sorted(ratings_by_user[user].items()))),
                    event_id,
                ),
            )

    batches = in_order("feedback_events", with_repeats=True)
    pages_df = follow(stream_queue_to_pages, "feedback_events", batches)
    table_store = Store(spark, hostile_tables, store)
    assert collect_sorted_rows(table_store.read("page_queue")) == sorted(
        expected_queue.values()
    )
    users_without_result = (
        table_store.read("app_users").filter("recommendations IS NULL").collect()
    )
    assert {
        row["user_id"] for row in users_without_result
    } == unscored_users - expected_queue.keys()
    catalog = {row[1] for row in ROWS["movies"]}
    eligible_by_user = defaultdict(list)
    for user, movie, score, rank in collect_sorted_rows(
        serving.decode_stored_results(spark, None, store)
    ):
        if movie in catalog and movie not in ratings_by_user[user]:
            eligible_by_user[user].append((rank, movie, score))
    assert collect_sorted_rows(
        pages_df.select("user_id", "movie_id", "slot", "score", "is_fresh")
    ) == sorted(
        (user, movie, slot, score, user in expected_queue)
        for user, entries in eligible_by_user.items()
        for slot, (_, movie, score) in enumerate(sorted(entries)[:25], 1)
    )


def test_single_batch_backfill_scores_and_builds_pages_once(
    spark, hostile_tables, store, monkeypatch
):
    def commit_spy(table_store, changes, *args):
        written_tables.extend(changes)
        return original_commit(table_store, changes, *args)

    written_tables, original_commit = [], Store.commit
    monkeypatch.setattr(Store, "commit", commit_spy)
    pages_df = stream_queue_to_pages(spark, hostile_tables, store)
    assert (
        written_tables.count("app_users")
        == written_tables.count("recommendation_pages")
        == 1
    )
    assert pages_df.filter("is_fresh AND trigger_event_id IS NULL").count()


def test_rating_import(spark, follow, hostile_tables, store):
    imported_df = follow(
        corpus.stream_import_ratings, "rating_lines", in_order("rating_lines")
    )
    assert_matches_sql(imported_df, final.IMPORTED_RATINGS, hostile_tables)
    table_store = Store(spark, None, store)
    n_ids = table_store.read("corpus_ratings").select("rating_id").distinct().count()
    assert n_ids == table_store.read("corpus_ratings").count()
    assert n_ids == len(ROWS["corpus_ratings"]) + imported_df.count()
    rejected = collect_sorted_rows(table_store.read("rejected_streamed_lines"))
    assert len(rejected) == len(set(rejected))
    assert "rater,movie,stars,seconds" not in {text for _, _, text in rejected}


def test_signups(spark, follow, hostile_tables, store):
    batches = in_order("account_requests", with_repeats=True)
    outcomes_df = follow(accounts.stream_signups, "account_requests", batches)
    assert_matches_sql(outcomes_df, final.SIGNUP_OUTCOMES, hostile_tables)
    users_df = Store(spark, None, store).read("app_users").select("user_id").distinct()
    assert (
        users_df.count()
        == len(ROWS["app_users"]) + outcomes_df.filter("outcome = 'created'").count()
    )


def test_posted_results(spark, follow, hostile_tables, store):
    latest_df = follow(
        accounts.stream_posted_results, "result_posts", shuffled("result_posts")
    )
    assert_matches_sql(latest_df, final.POSTED_RESULTS, hostile_tables)
    stored_results_sql = (
        f"SELECT * EXCLUDE (post_id) FROM ({serving_sql.RESULTS_AFTER_POSTS})"
    )
    assert_matches_sql(
        serving.decode_stored_results(spark, None, store),
        stored_results_sql,
        hostile_tables,
    )


def test_profile_scoring(spark, follow, hostile_tables, store):
    recommendations_df = follow(
        accounts.stream_score_profiles, "profile_docs", shuffled("profile_docs")
    )
    assert_matches_sql(
        recommendations_df, final.LATEST_PROFILE_RECOMMENDATIONS, hostile_tables
    )
    ignore_only_user_df = (
        Store(spark, None, store).read("scored_users").filter("user_id = 4")
    )
    assert ignore_only_user_df.first()["result"] == {}


def test_stream_fails_when_checkpoint_is_missing_for_committed_batches(
    spark, hostile_tables, store
):
    Store(spark, None, store).commit({}, {"last batch of daily_feedback": 3})
    with pytest.raises(FileNotFoundError, match="committed batches"):
        events.stream_daily_feedback(spark, hostile_tables, store)


def test_batch_is_retried_on_commit_conflict(spark, hostile_tables, store):
    table_store = Store(spark, hostile_tables, store)
    attempts = []

    def process_batch(batch_df):
        attempts.append(table_store.has("table"))
        if len(attempts) == 1:
            Store(spark, None, store).put("table", spark.range(1))
        return {"table": Append(spark.range(1, 2))}

    run(
        table_store,
        "overtaken",
        read_stream(table_store, "result_posts", StreamSource()),
        process_batch,
        StreamSource(),
    )
    assert attempts == [False, True]
    assert collect_sorted_rows(table_store.read("table")) == [(0,), (1,)]


def test_processing_time_trigger_ingests_files_until_stopped(
    spark, hostile_tables, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        source = StreamSource(str(input_dir), every=0.2)
        future = pool.submit(
            events.stream_daily_feedback, spark, hostile_tables, store, feed=source
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for batch_id, rows in enumerate(shuffled("feedback_events")):
                pq.write_table(
                    make_arrow_table("feedback_events", rows), tmp_path / "draft"
                )
                (tmp_path / "draft").rename(input_dir / f"{batch_id}.parquet")
                time.sleep(0.3)
                query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_sql(future.result(), final.DAILY_FEEDBACK, hostile_tables)
