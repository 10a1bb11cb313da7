"""Tests for the data that batch jobs write to the store, including after interruptions and reruns."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from starfold import schemas
from starfold.plans import (
    accounts,
    feedback,
    feedback_sql,
    imports,
    imports_sql,
    scoring,
    scoring_sql,
    serving,
    storage,
    storage_sql,
)
from starfold.plans.inputs import load_rater_vectors
from starfold.sources.store import Store
from tests.hostile import generate_edge_case_rows
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    write_tables,
)

ROWS = generate_edge_case_rows()


def read_stored_rows(spark, tables, store):
    data_store = Store(spark, tables, store)
    return [
        row
        for name in schemas.STORED_TABLES
        for row in collect_sorted_rows(data_store.read(name))
    ]


def get_input_lines(table):
    return [text for _, text in sorted(ROWS[table])]


def read_exported_lines(spark, store, name):
    data_store = Store(spark, None, store)
    (folder,) = (
        data_store.folders(name) if data_store.has(name) else [f"{store}/{name}"]
    )
    parts = sorted(Path(folder).glob("part-*"))
    return [line for part in parts for line in part.read_text().split("\n")[:-1]]


@pytest.fixture
def release(tmp_path):
    for kind in ("movie", "link", "rating"):
        (tmp_path / f"{kind}s.csv").write_text(
            "\r\n".join(get_input_lines(f"{kind}_lines"))
        )
    return str(tmp_path)


@pytest.mark.parametrize(
    "job, commit",
    [
        (imports.load_dataset, 2),
        (accounts.register_users, 1),
        (serving.store_posted_results, 1),
        (serving.feedback_to_pages, 2),
    ],
)
def test_job_is_idempotent_after_interruption(
    spark, hostile_tables, store, tmp_path, stop_at_commit, job, commit
):
    job(spark, hostile_tables, str(tmp_path / "undisturbed"))
    expected = read_stored_rows(spark, hostile_tables, str(tmp_path / "undisturbed"))
    stop_at_commit(commit)
    with pytest.raises(InterruptedError):
        job(spark, hostile_tables, store)
    for _ in range(2):
        job(spark, hostile_tables, store)
        assert_same_rows(read_stored_rows(spark, hostile_tables, store), expected)


def test_movie_import_commits_movies_and_genres_atomically(
    spark, hostile_tables, store, stop_at_commit
):
    rows_before = read_stored_rows(spark, hostile_tables, store)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        imports.import_movies(spark, hostile_tables, store)
    assert_same_rows(read_stored_rows(spark, hostile_tables, store), rows_before)


def test_rating_import_preserves_existing_rows_and_records_rejected_lines(
    spark, hostile_tables, store
):
    n_added = (
        imports.import_ratings(spark, hostile_tables, store).filter("is_new").count()
    )
    data_store = Store(spark, None, store)
    existing = collect_sorted_rows(
        make_arrow_table("corpus_ratings", ROWS["corpus_ratings"])
    )
    merged = collect_sorted_rows(data_store.read("corpus_ratings"))
    assert_same_rows(merged[: len(existing)], existing)
    assert [row[0] - existing[-1][0] for row in merged[len(existing) :]] == [
        *range(1, n_added + 1)
    ]
    reasons = {
        text: reason
        for _, reason, text in collect_sorted_rows(
            data_store.read("rejected_rating_lines")
        )
    }
    assert reasons["1,2,3"] == reasons['1,901,4,5,"unclosed'] == "bad_fields"
    assert reasons["9223372036854775808,1,4,5"] == "bad_id"
    assert reasons["1,900,NaN,5"] == "bad_rating"
    assert reasons["1,900,4,2024-06-01"] == "bad_time"


def test_release_loads_from_csv_files(spark, hostile_tables, release):
    loaded_df = imports.load_dataset(spark, hostile_tables, release=release)
    assert_matches_sql(loaded_df, imports_sql.LOADED_RELEASE, hostile_tables)


def test_release_loads_incrementally_into_empty_store(spark, release, store, tmp_path):
    first_load_df = imports.load_dataset(
        spark, None, store, release=release, only=["movies"]
    )
    assert first_load_df.filter(
        "NOT is_new OR n_raters > 0 OR imdb_id IS NOT NULL"
    ).isEmpty()
    second_load_df = imports.load_dataset(
        spark, None, store, release=release, only=["links", "ratings"]
    )
    lines = {name: ROWS[name] for name in ("movie_lines", "link_lines", "rating_lines")}
    expected_sql = (
        f"SELECT * REPLACE (false AS is_new) FROM ({imports_sql.LOADED_RELEASE})"
    )
    assert_matches_sql(
        second_load_df, expected_sql, write_tables(tmp_path / "lines", **lines)
    )


def test_late_arriving_feedback_is_applied_in_event_time_order(
    spark, hostile_tables, store, tmp_path
):
    partial_tables = write_tables(
        tmp_path, **ROWS | {"feedback_events": ROWS["feedback_events"][::2]}
    )
    feedback.apply_feedback(spark, partial_tables, store)
    history_df = feedback.rating_history(spark, hostile_tables, store)
    assert_matches_sql(history_df, feedback_sql.RATING_HISTORY, hostile_tables)
    ratings_df = feedback.apply_feedback(spark, hostile_tables, store)
    assert_matches_sql(ratings_df, feedback_sql.RATINGS_AFTER_FEEDBACK, hostile_tables)
    rejected = collect_sorted_rows(Store(spark, None, store).read("refused_events"))
    assert {row[-1] for row in rejected} == {"no_movie", "unknown_kind", "no_rating"}
    assert len(rejected) + history_df.count() == len(
        {row[0] for row in ROWS["feedback_events"]}
    )


def test_refresh_stores_double_encoded_recommendations_for_due_users_only(
    spark, hostile_tables, store
):
    recommendations = collect_sorted_rows(
        scoring.refresh_recommendations(spark, hostile_tables, store)
    )
    user_steps = collect_sorted_rows(accounts.users_due(spark, hostile_tables))
    due_user_ids = {user_id for user_id, *_, step in user_steps if step == "score"}
    users_after = collect_sorted_rows(Store(spark, None, store).read("app_users"))
    assert {row for row in users_after if row[0] not in due_user_ids} == {
        row for row in ROWS["app_users"] if row[0] not in due_user_ids
    }
    results = {
        user_id: json.loads(json.loads(text))
        for user_id, _, text in users_after
        if user_id in due_user_ids
    }
    assert results[41] == {}
    assert results == {
        user_id: {
            str(movie_id): score
            for rec_user_id, movie_id, score, _ in recommendations
            if rec_user_id == user_id
        }
        for user_id in due_user_ids
    }
    assert scoring.refresh_recommendations(spark, hostile_tables, store).isEmpty()
    forced_df = scoring.refresh_recommendations(
        spark, hostile_tables, store, force=True
    )
    assert set(collect_sorted_rows(forced_df)) > set(recommendations)


def test_recommendations_for_user_subset_match_full_run(spark, hostile_tables):
    subset_df = scoring.recommend_top_movies(
        spark, hostile_tables, user_ids=[3, 5, 12345]
    )
    expected_sql = (
        f"FROM ({scoring_sql.DISTANCE_RECOMMENDATIONS}) WHERE user_id IN (3, 5)"
    )
    assert_matches_sql(subset_df, expected_sql, hostile_tables)


def test_exported_profiles_are_complete_and_can_be_scored(
    spark, hostile_tables, store, release
):
    exported = collect_sorted_rows(
        accounts.export_user_profiles(spark, hostile_tables, store)
    )
    assert sorted(read_exported_lines(spark, store, "user_profiles")) == sorted(
        row[4] for row in exported
    )
    for (user_id, email, stored_result), row in zip(
        sorted(ROWS["app_users"]), exported, strict=True
    ):
        expected_pairs = [
            [str(movie_id), f"{rating + 0.0:g}"]
            for _, rating_user_id, movie_id, rating, _ in sorted(ROWS["user_ratings"])
            if rating_user_id == user_id
            and movie_id is not None
            and rating is not None
            and abs(rating) < 1e9
        ]
        is_json_string = stored_result and stored_result[0] == stored_result[-1] == '"'
        expected_result = json.loads(stored_result) if is_json_string else stored_result
        assert row[:4] == (user_id, email, expected_pairs, expected_result)
        assert json.loads(row[4]) == dict(
            zip(["id", "email", "ratings", "recommendations"], row)
        )

    (profiles_path,) = Store(spark, None, store).folders("user_profiles")
    ratings_path = f"{release}/ratings.csv"
    recommendations_df = scoring.score_profiles(
        spark, None, store, rating_file=ratings_path, profile_file=profiles_path
    )
    results = [
        json.loads(line)
        for line in read_exported_lines(spark, store, "profile_results")
    ]
    counts_by_user = Counter(row[1] for row in collect_sorted_rows(recommendations_df))
    assert {
        result["user_id"]: len(result["recommendations"]) for result in results
    } == {row[0]: counts_by_user[row[0]] for row in exported}
    assert counts_by_user[41] == 0 < counts_by_user[3]


def test_invalid_profiles_and_rating_pairs_are_recorded(spark, hostile_tables, store):
    accounts.read_profiles(spark, hostile_tables, store)
    data_store = Store(spark, None, store)
    profile_reason_counts = Counter(
        row[1] for row in collect_sorted_rows(data_store.read("unreadable_profiles"))
    )
    assert profile_reason_counts == {"not_a_json_object": 6, "no_integer_id": 3}
    pair_reason_counts = Counter(
        row[2] for row in collect_sorted_rows(data_store.read("unusable_pairs"))
    )
    assert pair_reason_counts == {"not_a_pair": 5, "bad_movie": 1, "bad_rating": 2}


def test_publish_writes_data_verbatim_and_overwrites_previous_version(
    spark, hostile_tables, sample_tables, store, stop_at_commit, as_on_a_cluster
):
    storage.publish_dataset(spark, sample_tables, target=store)
    storage.publish_dataset(spark, hostile_tables, target=store)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        storage.publish_dataset(spark, sample_tables, target=store)
    assert read_exported_lines(spark, store, "small/ratings") == get_input_lines(
        "rating_lines"
    )
    assert read_exported_lines(spark, store, "full/movies") == get_input_lines(
        "movie_lines"
    )
    records = [
        line.split(",") for line in read_exported_lines(spark, store, "full/ratings")
    ]
    assert records[0] == schemas.RATING_FILE.names
    parsed_rows = [
        tuple(
            field_type(text) if text else None
            for field_type, text in zip((int, int, float, int), record)
        )
        for record in records
        if record != records[0]
    ]
    assert_same_rows(parsed_rows, [row[1:] for row in sorted(ROWS["corpus_ratings"])])


def test_standard_spark_reader_loads_latest_published_version(
    spark, hostile_tables, store, stop_at_commit
):
    storage.publish_dataset(spark, hostile_tables, target=store)
    stop_at_commit(4)
    with pytest.raises(InterruptedError):
        storage.publish_dataset(spark, hostile_tables, target=store)
    report_df = storage.publish_dataset(spark, hostile_tables, target=store)
    for variant, kind, n_records, n_bytes in collect_sorted_rows(report_df):
        reader = spark.read.format("csv" if n_bytes is None else "text")
        records_df = reader.load(
            f"{store}/{variant}/{kind}", header=True, recursiveFileLookup=True
        )
        assert records_df.count() == n_records


def test_publish_does_not_overwrite_unmanaged_folders(spark, hostile_tables, tmp_path):
    (tmp_path / "full" / "links").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="full/links"):
        storage.publish_dataset(spark, hostile_tables, target=str(tmp_path))


def test_feedback_uses_row_written_by_another_job_as_baseline(spark, store, tmp_path):
    def apply_clear_events(n_events):
        clear_events = [
            (i, datetime(2025, 1, 1 + i), 1, 7, "rate", 0.0) for i in range(n_events)
        ]
        rows = {"user_ratings": [(1, 1, 7, 3.0, 0)], "feedback_events": clear_events}
        tables = write_tables(tmp_path / str(n_events), **rows)
        history_df = feedback.rating_history(spark, tables, store).select(
            "event_id", "rating_before"
        )
        return collect_sorted_rows(history_df), collect_sorted_rows(
            feedback.apply_feedback(spark, tables, store)[["rating"]]
        )

    assert apply_clear_events(1) == ([(0, 3.0)], [])
    restored_ratings = make_arrow_table("user_ratings", [(2, 1, 7, 5.0, 9)])
    Store(spark, None, store).put(
        "user_ratings", spark.createDataFrame(restored_ratings)
    )
    assert apply_clear_events(2) == ([(0, 3.0), (1, 5.0)], [])
    assert apply_clear_events(3) == ([(0, 3.0), (1, 5.0), (2, None)], [(0.0,)])


def test_invalid_json_member_does_not_affect_valid_members(spark, tmp_path):
    duplicate_key_json = '{"a": 1, "a": 2}'
    pairs = f'[["19", "3"], {duplicate_key_json}, [17, 4], ["18", 1e0], "[\\"1\\", \\"2\\"]", ["20", "3"]]'
    tables = write_tables(
        tmp_path,
        profile_docs=[(1, f'{{"id": 5, "ratings": {pairs}}}')],
        app_users=[
            (5, "", json.dumps(f'{{"1": 2, "9": {duplicate_key_json}, "3": "4"}}'))
        ],
    )
    assert collect_sorted_rows(accounts.read_profiles(spark, tables)) == [
        (1, 1, 5, 19, 3),
        (1, 6, 5, 20, 3),
    ]
    assert collect_sorted_rows(serving.decode_stored_results(spark, tables)) == [
        (5, 1, 2.0, 1)
    ]


def test_repair_loses_no_rows_and_is_idempotent(spark, sample_tables, store):
    report_df = storage.repair_stored_tables(spark, sample_tables, store)
    assert_matches_sql(report_df, storage_sql.REPAIRED_ROWS, sample_tables)
    assert storage.repair_stored_tables(spark, sample_tables, store).isEmpty()
    original_store = Store(spark, sample_tables)
    repaired_store = Store(spark, None, store)
    for name in schemas.STORED_TABLES:
        combined_df = repaired_store.read(name).union(
            repaired_store.read(f"removed_{name}").drop("action", "kept_id")
        )
        moved_df = report_df.filter(f"table_name = '{name}' AND action = 'moved'")
        assert combined_df.count() == original_store.read(name).count()
        assert (
            combined_df.exceptAll(original_store.read(name)).count() == moved_df.count()
        )


@pytest.mark.parametrize("kind", ["movie", "link", "rating"])
def test_validation_writes_accepted_and_rejected_lines(
    spark, hostile_tables, store, kind
):
    validated_df = getattr(imports, f"validate_{kind}_file")(
        spark, hostile_tables, store
    )
    data_store = Store(spark, None, store)
    status_by_line = dict(collect_sorted_rows(validated_df.select("line_no", "status")))
    accepted = {
        line_no
        for (line_no,) in collect_sorted_rows(
            data_store.read(f"accepted_{kind}_lines")[["line_no"]]
        )
    }
    (accepted_status,) = {status_by_line[line_no] for line_no in accepted}
    assert accepted == {
        line_no
        for line_no in status_by_line
        if status_by_line[line_no] == accepted_status
    }
    rejected = collect_sorted_rows(data_store.read(f"rejected_{kind}_lines"))
    text_by_line = dict(ROWS[f"{kind}_lines"])
    assert rejected and all(
        row[1:] == (status_by_line[row[0]], text_by_line[row[0]]) for row in rejected
    )


@pytest.mark.parametrize(
    "job, table, reason",
    [
        (accounts.register_users, "refused_signups", "taken"),
        (serving.store_posted_results, "refused_posts", "unknown_user"),
        (scoring.score_profiles, "unreadable_rating_lines", "bad_rating"),
    ],
)
def test_rejected_rows_are_written_without_duplicates(
    spark, hostile_tables, store, job, table, reason
):
    job(spark, hostile_tables, store)
    rejected = Store(spark, None, store).read(table).collect()
    reasons = {row["reason"] for row in rejected}
    assert (
        reason in reasons
        and None not in reasons
        and len(set(rejected)) == len(rejected)
    )


def test_genre_import_assigns_unique_ids(spark, hostile_tables, store):
    imports.import_genres(spark, hostile_tables, store)
    ids = collect_sorted_rows(
        Store(spark, None, store).read("movie_genres").select("genre_row_id")
    )
    assert len(set(ids)) == len(ids) > len(ROWS["movie_genres"])


def test_snapshot_matches_source_after_failed_overwrite(
    spark, hostile_tables, sample_tables, store, stop_at_commit
):
    storage.snapshot_tables(spark, hostile_tables, target=store)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        storage.snapshot_tables(spark, sample_tables, target=store)
    assert_same_rows(
        read_stored_rows(spark, None, store),
        read_stored_rows(spark, hostile_tables, None),
    )


def test_stored_vectors_are_reused_until_corpus_changes(spark, hostile_tables, store):
    def get_source_tables():
        return {
            path.split("/")[-3] for path in load_rater_vectors(data_store).inputFiles()
        }

    scoring.rater_vectors(spark, hostile_tables, store)
    data_store = Store(spark, hostile_tables, store)
    assert get_source_tables() == {"rater_vectors"}
    recommendations_df = scoring.recommend_top_movies(spark, hostile_tables, store)
    assert_matches_sql(
        recommendations_df, scoring_sql.DISTANCE_RECOMMENDATIONS, hostile_tables
    )
    imports.import_ratings(spark, hostile_tables, store)
    data_store.refresh()
    assert get_source_tables() == {"corpus_ratings"}
