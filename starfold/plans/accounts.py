"""Batch jobs for user accounts and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starfold.operators import accounts, profiles
from starfold.plans.inputs import load_user_ratings
from starfold.sources.checkpoints import materialize
from starfold.sources.lines import load_profile_documents
from starfold.sources.store import Append, Export, Replace, Store


def register_users(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Create an account for each signup with an unregistered email, and return all accounts.

    The earliest signup per email creates the account, and new ids are assigned in signup order.
    ``request_id`` identifies that signup for accounts created by this run. Rejected signups are
    written to ``refused_signups``.
    """
    data = Store(spark, tables, store)
    users = data.read_or_empty("app_users")
    order_cols = ["ts", "request_id"]
    signups = accounts.get_requests_by_kind(data.read("account_requests"), "signup")
    classified = accounts.classify_signups(signups, users, order_cols)
    new_accounts = accounts.build_new_accounts(
        classified, order_cols, data.last_id("app_users")
    )
    rejected = classified.filter(col("outcome") != "created").withColumnRenamed(
        "outcome", "reason"
    )
    data.commit(
        {
            "app_users": Append(new_accounts.select(users.columns)),
            "refused_signups": Replace(rejected),
        }
    )
    request_ids = new_accounts.select("user_id", "request_id")
    return (
        data.read("app_users")
        .select("user_id", "email")
        .join(request_ids, "user_id", "left")
    )


def resolve_logins(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Match each login request to an account by email, ignoring case."""
    data = Store(spark, tables, store)
    logins = accounts.get_requests_by_kind(data.read("account_requests"), "login")
    return accounts.match_logins(logins, data.read("app_users"))


def users_due(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Decide for each user whether to serve a stored result, ask for ratings, or score them."""
    data = Store(spark, tables, store)
    next_steps = accounts.with_next_step(
        data.read("app_users"), load_user_ratings(data)
    )
    return next_steps.select("user_id", "n_ratings", "n_ignored", "next_step")


def export_user_profiles(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write ``user_profiles``: a JSON line per user with email, rating pairs and stored result.

    These files are the input to ``score_profiles``.
    """
    data = Store(spark, tables, store)
    user_profiles = materialize(
        profiles.build_profiles(data.read("app_users"), data.read("user_ratings"))
    )
    data.commit(
        {
            "user_profiles": Export(
                profiles.select_document_columns(user_profiles),
                "json",
                profiles.KEEP_NULLS_OPTIONS,
            )
        }
    )
    return user_profiles


def read_profiles(
    spark: SparkSession,
    tables: str | None,
    store: str | None = None,
    *,
    file: str | None = None
) -> DataFrame:
    """Parse JSON profiles into one typed row per valid (movie, rating) pair.

    Invalid records are written to ``unreadable_profiles`` and ``unusable_pairs``.
    """
    data = Store(spark, tables, store)
    validated = profiles.validate_documents(load_profile_documents(data, file))
    pairs = profiles.validate_pairs(profiles.filter_valid_profiles(validated))
    data.commit(
        {
            "unreadable_profiles": Replace(profiles.filter_invalid_profiles(validated)),
            "unusable_pairs": Replace(profiles.filter_invalid_pairs(pairs)),
        }
    )
    return profiles.filter_valid_pairs(pairs)
