"""Replay rate, clear and ignore events against the users' ratings.

``set`` upserts a rating and its timestamp. ``ignore`` upserts a rating of 0, preserving the
timestamp of an existing row. ``clear`` deletes the row if it exists and otherwise inserts 0, so
the last event alone doesn't determine the final state. Every other action leaves a row, so the
state follows from the parity of the clears since the last non-clear action (the anchor), which
window functions can compute without iteration.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from starfold.functions.columns import first_match
from starfold.functions.numbers import is_finite
from starfold.functions.times import to_epoch_seconds
from starfold.operators.ordering import first_per_key, range_partition_rows, running_sum

USER_MOVIE_KEY = ["user_id", "movie_id"]
EVENT_TIME_ORDER = ["ts", "event_id"]
ARRIVAL_ORDER = ["event_id"]


def _rejection_reason() -> Column:
    kind = col("kind")
    return first_match(
        no_movie=isnull("movie_id"),
        unknown_kind=kind.isNull() | ~kind.isin("rate", "ignore"),
        no_rating=(kind == "rate") & ~is_finite(col("rating")),
    )


def refused_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated invalid events with their rejection ``reason``."""
    return (
        events.withColumn("reason", _rejection_reason())
        .filter(isnotnull("reason"))
        .distinct()
    )


def events_to_steps(events: DataFrame) -> DataFrame:
    """Convert valid events to replay steps: an ``action`` and the rating and time to write.

    Events are not deduplicated here, so that this also works on streaming DataFrames.
    """
    is_ignore = col("kind") == "ignore"
    return events.filter(_rejection_reason().isNull()).select(
        "event_id",
        "ts",
        *USER_MOVIE_KEY,
        first_match("set", ignore=is_ignore, clear=col("rating") == 0).alias("action"),
        when(is_ignore, 0.0).otherwise(col("rating") + 0.0).alias("rating"),
        to_epoch_seconds(col("ts")).alias("epoch_seconds"),
    )


def ratings_to_initial_steps(ratings: DataFrame) -> DataFrame:
    """Convert stored ratings to steps with null event_id and ts, which sort before all events."""
    return ratings.select(
        lit(None).cast("bigint").alias("event_id"),
        lit(None).cast("timestamp_ntz").alias("ts"),
        *USER_MOVIE_KEY,
        lit("set").alias("action"),
        "rating",
        "epoch_seconds",
    )


def replay(
    steps: DataFrame,
    order: list[str] = EVENT_TIME_ORDER,
    key: list[str] = USER_MOVIE_KEY,
) -> DataFrame:
    """Add each step's rating_before, rating_after, change_kind, valid_until and ``step_no``.

    The steps for one key may span many range partitions (slices). Windows run within a slice,
    and one summary row per key and slice supplies the boundary state from the other slices.
    """
    numbered = range_partition_rows(steps, [*key, *order]).withColumnRenamed(
        "place", "step_no"
    )
    step_no = col("step_no")
    is_clear = col("action") == "clear"
    anchor = when(~is_clear, step_no)
    slice_key = [*key, "slice"]

    slice_window = Window.partitionBy(key).orderBy("slice")
    boundary_state = (
        numbered.groupBy(slice_key)
        .agg(
            F.min(step_no).alias("first_no"),
            F.max(anchor).alias("last_anchor"),
            max_by("rating", step_no).alias("last_rating"),
            min_by("ts", step_no).alias("first_ts"),
        )
        .select(
            *slice_key,
            F.min("first_no").over(slice_window).alias("pair_start"),
            F.max("last_anchor")
            .over(_preceding_rows(slice_window))
            .alias("earlier_anchor"),
            lag("last_rating").over(slice_window).alias("earlier_rating"),
            lead("first_ts").over(slice_window).alias("later_ts"),
        )
    )

    step_window = Window.partitionBy(slice_key).orderBy(step_no)
    last_anchor = coalesce(
        F.max(anchor).over(_preceding_rows(step_window)), "earlier_anchor"
    )
    n_clears = step_no - coalesce(last_anchor + 1, "pair_start")
    row_existed = last_anchor.isNotNull() != (n_clears % 2 == 1)
    rating_before = when(
        row_existed, coalesce(lag("rating").over(step_window), "earlier_rating")
    )
    change_kind = first_match("update", insert=isnull("rating_before"), delete=is_clear)
    return (
        numbered.join(boundary_state, slice_key)
        .select(
            *steps.columns,
            step_no,
            rating_before.alias("rating_before"),
            coalesce(lead("ts").over(step_window), "later_ts").alias("valid_until"),
        )
        .withColumn("change_kind", change_kind)
        .withColumn("rating_after", when(col("change_kind") != "delete", col("rating")))
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def get_final_ratings(replayed: DataFrame) -> DataFrame:
    """Return the final rating and timestamp per (user, movie), excluding deleted ratings."""
    sets_timestamp = (col("action") == "set") | (col("change_kind") == "insert")
    return (
        replayed.groupBy(USER_MOVIE_KEY)
        .agg(
            max_by("rating_after", "step_no").alias("rating"),
            max_by("epoch_seconds", when(sets_timestamp, col("step_no"))).alias(
                "epoch_seconds"
            ),
        )
        .filter(isnotnull("rating"))
    )


def find_first_threshold_events(
    replayed: DataFrame, n_movies: int, order: list[str]
) -> DataFrame:
    """Return the event (user_id, event_id, ts) at which a user first has ``n_movies`` ratings."""
    change_kind = col("change_kind")
    changes = replayed.filter(change_kind != "update").select(
        "user_id", "event_id", "ts", change_kind
    )
    count_delta = when(change_kind == "insert", 1).otherwise(-1)
    running_counts = running_sum(changes, ["user_id"], order, count_delta, "n_held")
    qualifying = running_counts.filter(col("n_held") >= n_movies).select(
        "user_id", "event_id", "ts"
    )
    return first_per_key(qualifying, ["user_id"], order)
