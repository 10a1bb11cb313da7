"""Streaming jobs for signups, posted results and profile scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, posexplode, struct

from starfold.operators import accounts, profiles, results
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import last_per_key
from starfold.plans.scoring import index_rating_file, recommend_for_profiles
from starfold.sources.checkpoints import materialize, measure
from starfold.sources.store import Append, Change, Upsert, Store
from starfold.streaming.runner import StreamSource, append_new_keys, read_stream, run

_OUTCOMES_SCHEMA = "request_id bigint, email_key string, outcome string"
_POSTS_SCHEMA = (
    "user_id bigint, post_id bigint, ts timestamp_ntz, recommendations string"
)
_SCORED_PROFILES_SCHEMA = "fetch_id bigint, user_id bigint, result map<bigint, double>"


def stream_signups(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Create accounts as signups arrive, and record each request in ``signup_outcomes``.

    Emails are assigned in arrival order, and outcomes are immutable. The outcome is ``repeat``
    if this stream already registered the email, and ``taken`` if any other account uses it.
    """
    table_store = Store(spark, tables, store)
    arrival_order = ["request_id"]
    outcome = col("outcome")

    def process_batch(requests: DataFrame) -> dict[str, Change]:
        signups = accounts.get_requests_by_kind(requests, "signup")
        signups = append_new_keys(
            table_store, "signup_outcomes", signups, "request_id"
        ).rows
        users = table_store.read_or_empty("app_users")
        classified = accounts.classify_signups(signups, users, arrival_order)
        if table_store.has("signup_outcomes"):
            taken_emails = (
                classified.filter(outcome == "taken").select("email_key").distinct()
            )
            prior_signups = table_store.read("signup_outcomes").filter(
                outcome == "created"
            )
            duplicates = lookup_join(
                prior_signups, taken_emails, ["email_key"], "left_semi"
            )
            duplicates = duplicates.select("email_key", lit("repeat").alias("instead"))
            classified = lookup_join(classified, duplicates, ["email_key"], "left")
            classified = classified.withColumn("outcome", coalesce("instead", outcome))
        new_accounts = accounts.build_new_accounts(
            classified, arrival_order, table_store.last_id("app_users")
        )
        return {
            "app_users": Append(new_accounts.select(users.columns)),
            "signup_outcomes": Append(
                classified.select("request_id", "email_key", "outcome")
            ),
        }

    run(
        table_store,
        "signups",
        read_stream(table_store, "account_requests", feed),
        process_batch,
        feed,
    )
    return table_store.read_or_empty("signup_outcomes", _OUTCOMES_SCHEMA)


def stream_posted_results(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Upsert stored results from incoming posts, and return the latest result for each user.

    ``latest_posts`` tracks the source post of each result, so a late-arriving older post
    cannot overwrite it. Rejected posts are written to ``refused_posts``.
    """
    table_store = Store(spark, tables, store)

    def process_batch(posts: DataFrame) -> dict[str, Change]:
        users = table_store.read("app_users", near=posts)
        validated = results.validate_posts(posts, users)
        updates = _filter_newer_rows(
            table_store,
            "latest_posts",
            results.get_latest_posts(validated),
            ["ts", "post_id"],
        )
        return {
            "app_users": Upsert(
                results.apply_posts(users, updates), updates.select("user_id")
            ),
            "latest_posts": Upsert(updates, updates.select("user_id")),
            "refused_posts": append_new_keys(
                table_store,
                "refused_posts",
                results.refused_posts(validated),
                "post_id",
            ),
        }

    run(
        table_store,
        "posted_results",
        read_stream(table_store, "result_posts", feed),
        process_batch,
        feed,
    )
    return (
        table_store.read_or_empty("latest_posts", _POSTS_SCHEMA)
        .withColumn("entries", results.parse_stored_entries(col("recommendations")))
        .select(
            "user_id",
            "post_id",
            col("entries.movie_id").alias("movie_ids"),
            col("entries.score").alias("scores"),
        )
    )


def stream_score_profiles(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    rating_file: str | None = None,
    feed: StreamSource = StreamSource(),
) -> DataFrame:
    """Score profiles as they arrive, upserting each user's latest result into ``scored_users``.

    The rating file is indexed once for all micro-batches. Profiles superseded by a later fetch
    for the same user are skipped. Invalid profiles are written to ``unreadable_profiles``.
    """
    table_store = Store(spark, tables, store)
    rater_index, _ = index_rating_file(table_store, rating_file)

    def process_batch(documents: DataFrame) -> dict[str, Change]:
        validated = profiles.validate_documents(documents)
        latest = last_per_key(
            profiles.filter_valid_profiles(validated), ["user_id"], ["fetch_id"]
        )
        updates = _filter_newer_rows(table_store, "scored_users", latest, ["fetch_id"])
        scored = results.with_result_map(
            updates.drop("pairs"),
            recommend_for_profiles(updates, rater_index),
            "fetch_id",
        )
        return {
            "scored_users": Upsert(scored, updates.select("user_id")),
            "unreadable_profiles": append_new_keys(
                table_store,
                "unreadable_profiles",
                profiles.filter_invalid_profiles(validated),
                "fetch_id",
            ),
        }

    run(
        table_store,
        "score_profiles",
        read_stream(table_store, "profile_docs", feed),
        process_batch,
        feed,
    )
    return (
        table_store.read_or_empty("scored_users", _SCORED_PROFILES_SCHEMA)
        .select(
            "user_id", "fetch_id", posexplode("result").alias("at", "movie_id", "score")
        )
        .select(
            "user_id",
            "movie_id",
            "fetch_id",
            "score",
            (col("at") + 1).alias("list_rank"),
        )
    )


def _filter_newer_rows(
    table_store: Store, table: str, rows: DataFrame, order: list[str]
) -> DataFrame:
    """Keep rows newer by ``order`` than the user's stored row, if any. Expects one row per user."""
    incoming = measure(rows)
    if not table_store.has(table):
        return incoming.rows
    existing = table_store.read(table, near=incoming.rows).select(
        "user_id", struct(*order).alias("held")
    )
    existing = lookup_join(
        existing, incoming.rows.select("user_id"), ["user_id"], "left_semi"
    )
    is_newer = isnull("held") | (struct(*order) > col("held"))
    return materialize(
        incoming.rows.join(existing, "user_id", "left").filter(is_newer)[rows.columns]
    )
