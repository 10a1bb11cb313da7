"""End-to-end streaming job from feedback events to recommendation pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, isnull, lit, nullif

from starfold import rules
from starfold.operators import feedback, results, serving
from starfold.operators.feedback import ARRIVAL_ORDER, USER_MOVIE_KEY
from starfold.operators.joins import lookup_join
from starfold.operators.ratings import build_rating_vectors
from starfold.operators.recommending import recommend_by_max_product
from starfold.operators.similarity.search import RaterIndex
from starfold.plans.feedback import get_stored_ratings, build_rating_upsert
from starfold.plans.inputs import load_user_ratings
from starfold.plans.scoring import index_rating_file
from starfold.sources.checkpoints import materialize, measure
from starfold.sources.store import Append, Change, Upsert, Replace, Store
from starfold.streaming.feedback import read_deduplicated_events
from starfold.streaming.runner import StreamSource, run

_QUEUE_SCHEMA = "user_id bigint, movie_ids array<bigint>, ratings array<double>, trigger_event_id bigint"
# Sentinel event ID for ratings that existed before the batch.
_MIN_EVENT_ID = -(1 << 63)
_SERVED_VERSION_KEY = "served version of stale_pages"


def stream_queue_to_pages(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    rating_file: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Score users once they reach ten ratings, build their pages, and return all final pages.

    Events are applied to ``user_ratings`` in arrival order. A user without a result is added to
    ``page_queue`` with a snapshot of their ratings when they first reach ten. The snapshot is
    scored against the release's rating lines, or ``rating_file``, and later events never change
    the result. ``recommendation_pages`` is refreshed after every batch. ``trigger_event_id`` is
    the event that queued the user, or null if they already had enough ratings.
    """
    data = Store(spark, tables, store)
    rater_index, _ = index_rating_file(data, rating_file)
    users = data.read("app_users")
    unqueued_users = _find_unqueued_users(data, users).withColumn(
        "trigger_event_id", lit(None).cast("bigint")
    )
    entries = measure(_build_queue_entries(unqueued_users, load_user_ratings(data)))
    if entries.count or not data.has("page_queue"):
        affected_users = entries.rows if data.has("page_queue") else users
        data.commit(
            _build_enqueue_changes(data, entries.rows, affected_users.select("user_id"))
        )
        # An availableNow run defers these pages to its first batch or its end, to avoid building
        # them twice. A long-running job may wait a long time for a batch, so it refreshes now.
        if feed.every:
            _refresh_stale_pages(data, rater_index)

    def process_batch(steps: DataFrame) -> dict[str, Change]:
        batch_keys = measure(steps.select(USER_MOVIE_KEY).distinct())
        batch_users = measure(batch_keys.rows.select("user_id").distinct())
        stored_ratings = get_stored_ratings(data, batch_users)
        initial_steps = feedback.ratings_to_initial_steps(stored_ratings).withColumn(
            "event_id", lit(_MIN_EVENT_ID)
        )
        replayed = materialize(
            feedback.replay(steps.unionByName(initial_steps), ARRIVAL_ORDER)
        )
        final_ratings = lookup_join(
            feedback.get_final_ratings(replayed),
            batch_keys,
            USER_MOVIE_KEY,
            "left_semi",
        )

        threshold_events = feedback.find_first_threshold_events(
            replayed, rules.MIN_RATINGS_TO_SCORE, ARRIVAL_ORDER
        )
        threshold_events = threshold_events.select(
            "user_id", col("event_id").alias("moment")
        )
        eligible_users = measure(
            threshold_events.join(
                _find_unqueued_users(data, batch_users.rows), "user_id"
            )
        )
        snapshot_steps = lookup_join(replayed, eligible_users, ["user_id"]).filter(
            "event_id <= moment"
        )
        trigger_event_id = nullif("moment", lit(_MIN_EVENT_ID)).alias(
            "trigger_event_id"
        )
        queued_users = eligible_users.rows.select("user_id", trigger_event_id)
        entries = _build_queue_entries(
            queued_users, feedback.get_final_ratings(snapshot_steps)
        )
        rating_upsert = build_rating_upsert(
            data, batch_keys, stored_ratings, final_ratings
        )
        return {"user_ratings": rating_upsert} | _build_enqueue_changes(
            data, entries, batch_users.rows
        )

    run(
        data,
        "queue_to_pages",
        read_deduplicated_events(data, feed),
        process_batch,
        feed,
        lambda: _refresh_stale_pages(data, rater_index),
    )
    _refresh_stale_pages(data, rater_index)
    queue = data.read("page_queue").withColumn("is_fresh", lit(True))
    output_cols = [
        "user_id",
        "movie_id",
        "slot",
        "score",
        "movie_name",
        "is_fresh",
        "trigger_event_id",
    ]
    pages = data.read("recommendation_pages").join(queue, "user_id", "left")
    return pages.select(output_cols).fillna({"is_fresh": False})


def _find_unqueued_users(data: Store, near: DataFrame) -> DataFrame:
    """Return the IDs of users who have no result and have never been queued."""
    users = (
        data.read("app_users", near).filter(isnull("recommendations")).select("user_id")
    )
    return users.join(
        data.read_or_empty("page_queue", _QUEUE_SCHEMA, near), "user_id", "left_anti"
    )


def _build_queue_entries(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the users who have enough ratings to be scored, with their rating vectors."""
    user_ratings = ratings.join(users, "user_id", "left_semi")
    vectors = build_rating_vectors(
        user_ratings, "user_id", rules.MIN_RATINGS_TO_SCORE - 1
    )
    return vectors.select("user_id", "movie_ids", "ratings").join(users, "user_id")


def _build_enqueue_changes(
    data: Store, entries: DataFrame, affected_users: DataFrame
) -> dict[str, Change]:
    """Build the changes that enqueue the entries and mark the affected users' pages as stale."""
    if _has_stale_pages(data):
        affected_users = affected_users.union(data.read("stale_pages")).distinct()
    return {
        "page_queue": Append(entries, by="user_id"),
        "stale_pages": Replace(affected_users),
    }


def _has_stale_pages(data: Store) -> bool:
    return data.has("stale_pages") and data.note(
        _SERVED_VERSION_KEY
    ) != data.version_of("stale_pages")


def _refresh_stale_pages(data: Store, rater_index: RaterIndex) -> None:
    """Score pending queue entries for the users in ``stale_pages``, then rebuild their pages."""
    if not _has_stale_pages(data):
        return
    stale_users = measure(data.read("stale_pages"))

    def read_accounts() -> DataFrame:
        return lookup_join(
            data.read("app_users", near=stale_users.rows),
            stale_users,
            ["user_id"],
            "left_semi",
        )

    unscored = read_accounts().filter(isnull("recommendations"))
    pending = measure(
        unscored.join(data.read("page_queue", near=stale_users.rows), "user_id")
    )
    if pending.count:
        exploded_ratings = inline(arrays_zip("movie_ids", "ratings")).alias(
            "movie_id", "rating"
        )
        recommendations = recommend_by_max_product(
            pending.rows.select("user_id", exploded_ratings), rater_index
        )
        scored = results.apply_recommendations(
            pending.rows.select(unscored.columns), recommendations
        )
        data.commit({"app_users": Upsert(scored, pending.only("user_id"))})
    entries = results.explode_ranked_entries(read_accounts())
    pages = serving.build_recommendation_pages(
        entries, get_stored_ratings(data, stale_users), data.read("movies")
    )
    commit_metadata = {_SERVED_VERSION_KEY: data.version_of("stale_pages")}
    data.commit({"recommendation_pages": Upsert(pages, stale_users)}, commit_metadata)
