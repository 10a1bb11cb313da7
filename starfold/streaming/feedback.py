"""Streaming jobs that consume rate, clear and ignore events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from starfold import rules
from starfold.functions.times import seconds_interval
from starfold.operators import feedback
from starfold.operators.accounts import with_next_step
from starfold.operators.feedback import ARRIVAL_ORDER, USER_MOVIE_KEY
from starfold.operators.joins import lookup_join
from starfold.operators.sessions import SESSION_GAP_SECONDS, sessionize
from starfold.plans.feedback import (
    build_feedback_changes,
    get_stored_ratings,
    get_current_ratings,
)
from starfold.plans.inputs import load_user_ratings
from starfold.plans.models import corpus_model, saved_model
from starfold.sources.checkpoints import materialize, measure
from starfold.sources.store import Append, Change, Upsert, Replace, Store, empty_table
from starfold.streaming.runner import StreamSource, deduplicate_stream, read_stream, run
from starfold.streaming.totals import accumulate_totals

_DAILY_FEEDBACK_SCHEMA = (
    "event_day date, movie_id bigint, n_rated bigint, n_cleared bigint, n_ignored bigint,"
    " rating_sum double"
)
_QUEUE_SCHEMA = "user_id bigint, event_id bigint, ts timestamp_ntz, n_start bigint"


def stream_feedback(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Apply feedback events to ``user_ratings`` and return the final ratings.

    The result matches ``apply_feedback``, even with late or duplicate events.
    """
    data = Store(spark, tables, store)
    events = read_stream(data, "feedback_events", feed)
    run(
        data,
        "feedback",
        events,
        lambda batch_df: build_feedback_changes(data, batch_df),
        feed,
    )
    return get_current_ratings(data)


def stream_daily_feedback(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Maintain rating, clear and ignore counts per movie and UTC day in ``daily_feedback``.

    Late events are counted under their event date, with no limit on lateness.
    """
    data = Store(spark, tables, store)
    action = col("action")

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        counts = batch_df.groupBy(
            col("ts").cast("date").alias("event_day"), "movie_id"
        ).agg(
            count_if(action == "set").alias("n_rated"),
            count_if(action == "clear").alias("n_cleared"),
            count_if(action == "ignore").alias("n_ignored"),
            F.sum("rating").alias("rating_sum"),
        )
        key_cols = ["event_day", "movie_id"]
        totals = accumulate_totals(data, "daily_feedback", counts, key_cols)
        return {
            "daily_feedback": Upsert(with_mean_rating(totals), totals.select(key_cols))
        }

    def with_mean_rating(totals: DataFrame) -> DataFrame:
        return totals.withColumn("mean_rating", try_divide("rating_sum", "n_rated"))

    run(
        data,
        "daily_feedback",
        read_deduplicated_events(data, feed),
        process_batch,
        feed,
    )
    return with_mean_rating(
        data.read_or_empty("daily_feedback", _DAILY_FEEDBACK_SCHEMA)
    ).drop("rating_sum")


def stream_rating_sessions(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Sessionize each user's events into ``rating_sessions``, splitting on gaps over 30 minutes.

    A late event may extend a session or merge two, which a watermark would prevent. Instead,
    each batch reopens and rebuilds a user's sessions from their earliest new event onward.
    """
    data = Store(spark, tables, store)
    stream = read_deduplicated_events(data, feed).select(
        "user_id", "ts", "movie_id", "action"
    )
    schema = sessionize(empty_table(spark, stream.schema)).schema

    def process_batch(batch_df: DataFrame) -> dict[str, Change]:
        events = batch_df
        reopened = data.read_or_empty("rating_sessions", schema)
        if data.has("rating_sessions"):
            cutoff_ts = (F.min("ts") - seconds_interval(SESSION_GAP_SECONDS)).alias(
                "reach"
            )
            user_sessions = lookup_join(
                reopened, batch_df.groupBy("user_id").agg(cutoff_ts), ["user_id"]
            )
            reopened = user_sessions.filter(col("last_ts") >= col("reach"))
            session_starts = measure(
                reopened.groupBy("user_id").agg(F.min("first_ts").alias("since")),
                earliest=F.min("since").cast("string"),
            )
            earliest_ts = lit(session_starts.totals["earliest"]).cast("timestamp_ntz")
            recent_events = data.read("session_events").filter(col("ts") >= earliest_ts)
            prior_events = lookup_join(
                recent_events, session_starts, ["user_id"]
            ).filter(col("ts") >= col("since"))
            events = batch_df.unionByName(prior_events.drop("since"))
        return {
            "rating_sessions": Upsert(
                sessionize(events), reopened.select("user_id", "first_ts")
            ),
            "session_events": Append(batch_df),
        }

    run(data, "rating_sessions", stream, process_batch, feed)
    return data.read_or_empty("rating_sessions", schema)


def stream_scoring_triggers(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Append a user to ``scoring_queue`` when their feedback first brings them to 10 ratings.

    The job tracks users with too few ratings and no result: existing users from its first run,
    and new users from their first event. Events are applied in arrival order. The state holds
    each tracked user's rated movies (fewer than 10) until the user is queued.
    """
    data = Store(spark, tables, store)

    def build_waiting_state(
        users: DataFrame, ratings: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        waiting_users = with_next_step(users, ratings).filter(
            col("next_step") == "rate_more"
        )
        waiting_users = materialize(
            waiting_users.select("user_id", col("n_ratings").alias("n_start"))
        )
        waiting_ratings = ratings.join(waiting_users, "user_id", "left_semi")
        return waiting_users, waiting_ratings.select(
            *USER_MOVIE_KEY, "rating", "epoch_seconds"
        )

    if not data.has("waiting_users"):
        initial_users, initial_ratings = build_waiting_state(
            data.read("app_users"), load_user_ratings(data)
        )
        data.commit(
            {
                "waiting_users": Replace(initial_users),
                "waiting_ratings": Replace(initial_ratings),
            }
        )

    def process_batch(steps: DataFrame) -> dict[str, Change]:
        batch_users = materialize(steps.select("user_id").distinct())
        waiting_users = data.read("waiting_users", near=batch_users)
        queue = data.read_or_empty("scoring_queue", _QUEUE_SCHEMA, near=batch_users)
        tracked_users = waiting_users.select("user_id").union(queue.select("user_id"))
        untracked_users = measure(
            batch_users.join(tracked_users, "user_id", "left_anti")
        )
        accounts = lookup_join(
            data.read("app_users", near=batch_users), untracked_users, ["user_id"]
        )
        new_users, new_user_ratings = build_waiting_state(
            accounts, get_stored_ratings(data, untracked_users)
        )
        active_users = measure(
            waiting_users.join(batch_users, "user_id").unionByName(new_users)
        )
        stored_ratings = data.read("waiting_ratings", near=batch_users).unionByName(
            new_user_ratings
        )
        steps = steps.unionByName(feedback.ratings_to_initial_steps(stored_ratings))
        active_steps = lookup_join(steps, active_users, ["user_id"], "left_semi")
        replayed = materialize(feedback.replay(active_steps, ARRIVAL_ORDER))
        threshold_events = feedback.find_first_threshold_events(
            replayed, rules.MIN_RATINGS_TO_SCORE, ARRIVAL_ORDER
        )
        queued_users = materialize(threshold_events.join(active_users.rows, "user_id"))
        waiting_ratings = feedback.get_final_ratings(replayed).join(
            queued_users, "user_id", "left_anti"
        )
        upsert_keys = active_users.rows.select("user_id")
        return {
            "scoring_queue": Append(queued_users, by="user_id"),
            "waiting_users": Upsert(
                active_users.rows.join(queued_users, "user_id", "left_anti"),
                upsert_keys,
            ),
            "waiting_ratings": Upsert(waiting_ratings, upsert_keys),
        }

    run(
        data,
        "scoring_triggers",
        read_deduplicated_events(data, feed),
        process_batch,
        feed,
    )
    return data.read_or_empty("scoring_queue", _QUEUE_SCHEMA)


def stream_model_updates(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.MAX_RECOMMENDATIONS,
    reuse_model: bool = False,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Update ``user_factors`` and ``live_recommendations`` as feedback arrives.

    The corpus model's movie factors stay fixed, and each batch recomputes the factors of users
    who sent feedback. The recommendations therefore match a fold-in on the final ratings,
    regardless of batch boundaries. The model is selected at startup as in ``als_fold_in_users``.
    After it is refitted, the next batch folds in all users.
    """
    data = Store(spark, tables, store)
    corpus_model(data, reuse_model)

    def has_model_changed() -> bool:
        return data.note("model of live_recommendations") != data.version_of(
            "movie_factors"
        )

    def fold_in_and_recommend(ratings: DataFrame) -> dict[str, DataFrame]:
        model = saved_model(data)
        user_factors = materialize(model.fold_in(ratings))
        recommendations = model.best_unrated(user_factors, ratings, k)
        return {"user_factors": user_factors, "live_recommendations": recommendations}

    def refresh_all_users() -> None:
        outputs = fold_in_and_recommend(materialize(load_user_ratings(data)))
        changes = {name: Replace(df) for name, df in outputs.items()}
        data.commit(
            changes, {"model of live_recommendations": data.version_of("movie_factors")}
        )

    def process_batch(events: DataFrame) -> dict[str, Change]:
        data.commit(build_feedback_changes(data, events))
        if has_model_changed():
            refresh_all_users()
            return {}
        batch_users = measure(
            feedback.events_to_steps(events).select("user_id").distinct()
        )
        outputs = fold_in_and_recommend(get_stored_ratings(data, batch_users))
        return {name: Upsert(df, batch_users) for name, df in outputs.items()}

    run(
        data,
        "model_updates",
        read_stream(data, "feedback_events", feed),
        process_batch,
        feed,
    )
    if has_model_changed():
        refresh_all_users()
    return data.read("live_recommendations")


def read_deduplicated_events(data: Store, feed: StreamSource) -> DataFrame:
    """Return the stream of valid feedback events, deduplicated by ``event_id``."""
    steps = feedback.events_to_steps(read_stream(data, "feedback_events", feed))
    return deduplicate_stream(steps, ["event_id"], "ts")
