"""Tests for column functions and skew-resistant operators."""

from datetime import datetime, timedelta
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from starfold import schemas
from starfold.functions import text
from starfold.functions.numbers import format_decimal
from starfold.operators import feedback, ranking
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import number_rows, range_partition_rows, running_sum
from starfold.operators.sessions import sessionize
from starfold.operators.validation import validate_movie_lines
from tests.support import collect_sorted_rows

EPOCH = datetime(1970, 1, 1)


def largest_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def make_event_steps(spark, rows):
    events = [(event_id, *row) for event_id, row in enumerate(rows)]
    return feedback.events_to_steps(
        spark.createDataFrame(events, schemas.TABLES["feedback_events"])
    )


def test_title_and_year_are_parsed_by_position(spark):
    cases = {
        "Paper Kite (1995)": ("Paper Kite", 1995),
        '"""Quoted Run (1984)"""': ("Quoted Run", 1984),
        "Long Show (1975-1979)": ("Long Show (197", 1979),
        "Station 2049": ("Stati", 204),
        "(1999)": ("", 1999),
        '"""Stage"" Cats (1998)"': (None, None),
        "Open Show (2007-)": (None, None),
    }
    lines = list(enumerate(["header", *(f"1,{title},Drama" for title in cases)]))
    validated_df = validate_movie_lines(spark.createDataFrame(lines, schemas.LINES))
    assert [row[4:6] for row in collect_sorted_rows(validated_df)[1:]] == list(
        cases.values()
    )


def test_format_decimal_uses_plain_notation(spark):
    expected = [
        "4",
        "0",
        "-3.5",
        "100",
        "12345678.5",
        "0.00001",
        "-0.000125",
        "1" + "0" * 22,
    ]
    numbers_df = spark.createDataFrame(
        [(value, float(value)) for value in expected], "text string, x double"
    )
    assert [
        row[0] for row in numbers_df.select(format_decimal(col("x"))).collect()
    ] == expected


def test_imdb_link_is_relative_path_or_absolute_url(spark):
    links = [
        text.build_imdb_link(lit("007"), base_url)
        for base_url in ("", "https://films.test")
    ]
    actual = spark.range(1).select(*links, text.build_imdb_link(lit(None))).first()
    assert tuple(actual) == ("/title/tt007", "https://films.test/title/tt007", None)


def test_replay_handles_all_short_feedback_sequences(spark, as_on_a_cluster):
    actions = [("rate", 4.0), ("rate", 0.0), ("ignore", None)]
    sequences = [
        sequence for n in range(1, 7) for sequence in product(actions, repeat=n)
    ]
    events, initial_ratings, expected = [], [], []
    for movie, (state, sequence) in enumerate(
        product([None, (2.0, 0), (0.0, 0)], sequences)
    ):
        initial_ratings += [(1, movie, *state)] if state else []
        for time, (kind, rating) in enumerate(sequence, 1):
            events.append((EPOCH + timedelta(seconds=time), 1, movie, kind, rating))
            if rating or not state:
                state = (rating or 0.0, time)
            else:
                state = (0.0, state[1]) if kind == "ignore" else None
        expected += [(1, movie, *state)] if state else []
    ratings_df = spark.createDataFrame(
        initial_ratings, schemas.TABLES["user_ratings"][1:]
    )
    steps_df = make_event_steps(spark, events).unionByName(
        feedback.ratings_to_initial_steps(ratings_df)
    )
    assert (
        collect_sorted_rows(feedback.get_final_ratings(feedback.replay(steps_df)))
        == expected
    )


def test_session_ends_only_when_gap_exceeds_30_minutes(spark):
    gaps = [timedelta(minutes=30), timedelta(minutes=30, microseconds=1), timedelta(0)]
    times = list(accumulate(gaps, initial=EPOCH - timedelta(minutes=7)))
    sessions_df = sessionize(
        make_event_steps(spark, [(time, 1, 5, "ignore", None) for time in times])
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, *times[:2], 2, 1, 2),
        (1, *times[2:], 2, 1, 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_on_a_cluster, how):
    key = when(col("id") % 10 < 8, 1).when(col("id") % 10 == 8, col("id") % 70)
    skewed_df = spark.range(4000).withColumn("key", key)
    lookup_df = spark.range(60).select(
        (col("id") % 40).alias("key"), col("id").alias("value")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert how == "left_anti" or largest_partition_fraction(joined_df) < 0.6


def test_lookup_table_is_broadcast_only_within_threshold(spark, capsys):
    def explain_join(width):
        lookup_df = spark.range(50).withColumn("x", repeat(lit("x"), width))
        lookup_join(spark.range(5), lookup_df, ["id"]).explain()
        return capsys.readouterr().out

    assert "BroadcastHashJoin" in explain_join(10)
    assert "Broadcast" not in explain_join(300_000)


def test_skewed_key_is_ordered_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(3000).withColumn("key", (col("id") % 10 == 0).cast("int"))
    assert (
        largest_partition_fraction(range_partition_rows(skewed_df, ["key", "id"])) < 0.4
    )
    numbered_df = number_rows(skewed_df, [desc("id")], "number", after=10)
    assert numbered_df.filter("number <> 3010 - id").isEmpty()
    totals, expected = [0, 0], []
    for value, key in collect_sorted_rows(skewed_df):
        totals[key] += value
        expected.append((value, key, totals[key]))
    assert (
        collect_sorted_rows(running_sum(skewed_df, ["key"], ["id"], col("id"), "total"))
        == expected
    )


def test_top_n_unseen_finds_movies_across_ranking_chunks(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(ranking, "_RUN_LENGTH", 3)
    seen, expected = [], []
    for user, has_seen in enumerate(product([False, True], repeat=10)):
        seen += [
            (user, -position) for position in range(1, 11) if has_seen[position - 1]
        ]
        unseen = [-position for position in range(1, 11) if not has_seen[position - 1]]
        expected += [(user, slot, movie) for slot, movie in enumerate(unseen[:3], 1)]
    ranked_df = spark.range(1, 11).selectExpr("id AS position", "-id AS movie_id")
    seen_df = spark.createDataFrame(seen, "user_id bigint, movie_id bigint")
    result_df = ranking.top_n_unseen(
        spark.range(1024).toDF("user_id"), ranked_df, seen_df, 3, []
    )
    assert (
        collect_sorted_rows(result_df.select("user_id", "slot", "movie_id")) == expected
    )
