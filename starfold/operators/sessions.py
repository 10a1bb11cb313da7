"""Group user events into sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, floor, lag

from starfold.functions.times import seconds_interval, to_epoch_seconds

SESSION_GAP_SECONDS = 30 * 60


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per user session. Inactivity longer than ``gap_seconds`` ends a session.

    Events are pre-aggregated into buckets of ``gap_seconds``, which cannot span two sessions.
    The per-user window then processes one row per bucket, regardless of event volume.
    """
    bucket_key = ["user_id", "stretch"]
    time_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    movie_stats = (
        events.withColumn("stretch", floor(to_epoch_seconds(col("ts")) / gap_seconds))
        .groupBy(*bucket_key, "movie_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_events"),
            count_if(col("action") == "ignore").alias("n_ignored"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("stretch")
    exceeds_gap = col("first_ts") - lag("last_ts").over(user_window) > seconds_interval(
        gap_seconds
    )
    session_ids = (
        movie_stats.groupBy(bucket_key)
        .agg(*time_bounds)
        .withColumn("after_pause", exceeds_gap)
        .select(*bucket_key, count_if("after_pause").over(user_window).alias("session"))
    )
    return (
        movie_stats.join(session_ids, bucket_key)
        .groupBy("user_id", "session")
        .agg(
            *time_bounds,
            F.sum("n_events").alias("n_events"),
            count_distinct("movie_id").alias("n_movies"),
            F.sum("n_ignored").alias("n_ignored"),
        )
        .drop("session")
    )
