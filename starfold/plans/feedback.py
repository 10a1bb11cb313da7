"""Apply feedback events to user ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from starfold.operators import feedback
from starfold.operators.feedback import USER_MOVIE_KEY
from starfold.operators.joins import anti_join_existing, lookup_join
from starfold.operators.ordering import number_rows
from starfold.operators.ratings import deduplicate_ratings
from starfold.plans.inputs import load_user_ratings
from starfold.sources.checkpoints import Measured, materialize, measure
from starfold.sources.store import Append, Change, Upsert, Store

# ``era`` versions a (user, movie) key's log and increments when another job has changed its row.
_ERA_KEY = [*USER_MOVIE_KEY, "era"]


def apply_feedback(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Apply rate, clear and ignore events in event-time order, and return the updated ratings.

    Each event is applied exactly once, even if it is redelivered or the job is rerun. Invalid
    events are written to ``refused_events``.
    """
    data = Store(spark, tables, store)
    data.commit(build_feedback_changes(data, data.read("feedback_events")))
    return get_current_ratings(data)


def rating_history(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write ``rating_history``: the rating before and after each event, and its validity period."""
    data = Store(spark, tables, store)
    log, new_steps, affected_keys = _find_unlogged_events(
        data, data.read("feedback_events"), whole_log=True
    )
    new_entries, _ = _build_log_entries(
        data, log, new_steps, affected_keys, get_stored_ratings(data, affected_keys)
    )
    replayed = feedback.replay(log.unionByName(new_entries), key=_ERA_KEY)
    history = replayed.filter(isnotnull("event_id")).select(
        "event_id",
        "ts",
        *USER_MOVIE_KEY,
        "change_kind",
        "rating_before",
        "rating_after",
        "valid_until"
    )
    return data.put("rating_history", history)


def get_current_ratings(data: Store) -> DataFrame:
    """Return the current user ratings with their timestamps."""
    return load_user_ratings(data).select(*USER_MOVIE_KEY, "rating", "epoch_seconds")


def build_feedback_changes(data: Store, events: DataFrame) -> dict[str, Change]:
    """Build the changes to commit for ``events``, which may be late or already applied.

    ``rating_log`` holds each applied event and the initial rating of its (user, movie) key. Keys
    with new events are replayed from that log, so late events are applied in event-time order.
    If another job has since changed a key's row, replay restarts from that row. Only the
    buckets containing the events' users are read and written.
    """
    log, new_steps, affected_keys = _find_unlogged_events(data, events)
    stored_ratings = get_stored_ratings(data, affected_keys)
    new_entries, prior_entries = _build_log_entries(
        data, log, new_steps, affected_keys, stored_ratings
    )
    final_ratings = feedback.get_final_ratings(
        feedback.replay(new_entries.unionByName(prior_entries))
    )
    rejected = feedback.refused_events(events)
    if data.has("refused_events"):
        rejected = anti_join_existing(
            rejected, data.read("refused_events", near=rejected), ["event_id"]
        )
    return {
        "user_ratings": build_rating_upsert(
            data, affected_keys, stored_ratings, final_ratings
        ),
        "rating_log": Append(new_entries, by="user_id"),
        "refused_events": Append(rejected, by="user_id"),
    }


def get_stored_ratings(data: Store, keys: Measured) -> DataFrame:
    """Return the deduplicated stored ratings for the given user or (user, movie) keys."""
    stored_ratings = data.read_or_empty("user_ratings", near=keys.rows)
    matched = lookup_join(stored_ratings, keys, keys.rows.columns, "left_semi").select(
        stored_ratings.columns
    )
    return materialize(deduplicate_ratings(matched, "user_id"))


def build_rating_upsert(
    data: Store,
    affected_keys: Measured,
    stored_ratings: DataFrame,
    final_ratings: DataFrame,
) -> Upsert:
    """Build an upsert replacing the affected rows with ``final_ratings``, keeping existing ids."""
    final_ratings = materialize(
        final_ratings.join(
            stored_ratings.select(*USER_MOVIE_KEY, "rating_id"), USER_MOVIE_KEY, "left"
        )
    )
    is_new = isnull("rating_id")
    inserted = number_rows(
        final_ratings.filter(is_new),
        USER_MOVIE_KEY,
        "rating_id",
        data.last_id("user_ratings"),
    )
    return Upsert(
        final_ratings.filter(~is_new)
        .unionByName(inserted)
        .select(stored_ratings.columns),
        affected_keys,
    )


def _find_unlogged_events(
    data: Store, events: DataFrame, whole_log: bool = False
) -> tuple[DataFrame, DataFrame, Measured]:
    """Return the log, the replay steps for events not yet logged, and the keys they affect."""
    steps = feedback.events_to_steps(events).distinct()
    schema = steps.withColumn("era", lit(0)).schema
    log = data.read_or_empty("rating_log", schema, near=None if whole_log else events)
    new_steps = materialize(
        anti_join_existing(steps, log, ["event_id"])
        if data.has("rating_log")
        else steps
    )
    return log, new_steps, measure(new_steps.select(USER_MOVIE_KEY).distinct())


def _build_log_entries(
    data: Store,
    log: DataFrame,
    new_steps: DataFrame,
    affected_keys: Measured,
    stored_ratings: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the log entries to append and the prior entries with the same key and era."""
    if not data.has("rating_log"):
        return (
            new_steps.unionByName(
                feedback.ratings_to_initial_steps(stored_ratings)
            ).withColumn("era", lit(0)),
            log,
        )

    def select_rating_struct(ratings: DataFrame, alias: str) -> DataFrame:
        return ratings.select(
            *USER_MOVIE_KEY, struct("rating", "epoch_seconds").alias(alias)
        )

    logged_steps = materialize(
        lookup_join(log, affected_keys, USER_MOVIE_KEY, "left_semi")
    )
    latest_eras = measure(
        logged_steps.groupBy(USER_MOVIE_KEY).agg(F.max("era").alias("era"))
    )
    replayed_ratings = feedback.get_final_ratings(
        feedback.replay(lookup_join(logged_steps, latest_eras, _ERA_KEY, "left_semi"))
    )
    eras = measure(
        latest_eras.rows.join(
            select_rating_struct(replayed_ratings, "logged"), USER_MOVIE_KEY, "left"
        )
        .join(select_rating_struct(stored_ratings, "stored"), USER_MOVIE_KEY, "left")
        .select(*_ERA_KEY, col("logged").eqNullSafe(col("stored")).alias("goes_on"))
        .withColumn("era", col("era") + when(col("goes_on"), 0).otherwise(1))
    )
    initial_steps = feedback.ratings_to_initial_steps(
        stored_ratings.join(eras.rows.filter("goes_on"), USER_MOVIE_KEY, "left_anti")
    )
    new_entries = lookup_join(
        new_steps.unionByName(initial_steps), eras, USER_MOVIE_KEY, "left"
    ).fillna(0, ["era"])
    return new_entries.select(log.columns), lookup_join(
        logged_steps, eras, _ERA_KEY, "left_semi"
    )
