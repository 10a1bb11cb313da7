"""Process signups and logins. Emails are compared in lowercase and stored as entered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from starfold import rules
from starfold.functions.columns import first_match
from starfold.functions.text import is_blank
from starfold.operators.joins import anti_join_existing, lookup_join
from starfold.operators.ordering import first_per_key, number_rows
from starfold.sources.checkpoints import materialize


def with_email_key(df: DataFrame) -> DataFrame:
    """Add ``email_key``, the lowercased email used as the join key."""
    return df.withColumn("email_key", lower("email"))


def get_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated signup or login requests, with ``email_key`` added."""
    return with_email_key(requests.filter(col("kind") == kind).drop("kind").distinct())


def classify_signups(
    signups: DataFrame, users: DataFrame, order: list[str]
) -> DataFrame:
    """Add each signup's ``outcome``.

    The outcome is ``blank`` for a blank email, ``taken`` if an existing user has the email,
    ``repeat`` if a signup earlier in ``order`` has it, and ``created`` otherwise.
    """
    signups = materialize(signups)
    non_blank = signups.filter(~is_blank(col("email")))
    first_signups = first_per_key(non_blank, ["email_key"], order)
    first_signups = first_signups.select(
        "email_key", col("request_id").alias("creator")
    )
    new_emails = anti_join_existing(first_signups, with_email_key(users), ["email_key"])
    outcome = first_match(
        "created",
        blank=is_blank(col("email")),
        taken=isnull("creator"),
        repeat=col("request_id") != col("creator"),
    )
    joined = lookup_join(signups, new_emails, ["email_key"], "left")
    return joined.select(*signups.columns, outcome.alias("outcome"))


def build_new_accounts(
    signups: DataFrame, order: list[str], last_user_id: int
) -> DataFrame:
    """Build a user row with request_id per ``created`` signup, with ids after ``last_user_id``."""
    created = number_rows(
        signups.filter(col("outcome") == "created"), order, "user_id", last_user_id
    )
    null_recommendations = lit(None).cast("string").alias("recommendations")
    return created.select("user_id", "email", null_recommendations, "request_id")


def accounts_by_email(users: DataFrame) -> DataFrame:
    """Return the user_id and number of matching accounts for each ``email_key``.

    Accounts whose email is stored in lowercase take precedence, then the lowest user_id.
    """
    user_id = col("user_id")
    lowercase_match_id = when(col("email") == col("email_key"), user_id)
    return (
        with_email_key(users.filter(~is_blank(col("email"))))
        .groupBy("email_key")
        .agg(
            coalesce(F.min(lowercase_match_id), F.min(user_id)).alias("user_id"),
            count("*").alias("n_matches"),
        )
    )


def match_logins(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Return the user_id and number of matching accounts for each login."""
    accounts = accounts_by_email(users)
    matched = lookup_join(
        logins.select("request_id", "email_key"), accounts, ["email_key"], "left"
    )
    return matched.select("request_id", "user_id", "n_matches").fillna(0, ["n_matches"])


def with_next_step(
    users: DataFrame,
    user_ratings: DataFrame,
    min_ratings: int = rules.MIN_RATINGS_TO_SCORE,
) -> DataFrame:
    """Add n_ratings, n_ignored and each user's ``next_step``: serve, rate_more or score.

    Any non-null recommendations value is served, even if it is empty or malformed.
    """
    counts = user_ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"), count_if(col("rating") == 0).alias("n_ignored")
    )
    next_step = first_match(
        "score",
        serve=isnotnull("recommendations"),
        rate_more=col("n_ratings") < min_ratings,
    )
    with_counts = users.join(counts, "user_id", "left").fillna(
        0, ["n_ratings", "n_ignored"]
    )
    return with_counts.withColumn("next_step", next_step)


def select_users_to_score(
    users: DataFrame, user_ratings: DataFrame, force: bool = False
) -> DataFrame:
    """Return unscored users with enough ratings. ``force`` also includes already scored users."""
    needs_scoring = lit(force) | isnull("recommendations")
    with_counts = with_next_step(users.filter(needs_scoring), user_ratings)
    return with_counts.filter(col("n_ratings") >= rules.MIN_RATINGS_TO_SCORE).select(
        users.columns
    )
