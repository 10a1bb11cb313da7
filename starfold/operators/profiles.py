"""Build and parse the JSON profiles that pass user ratings from the application to the scorer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnull,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from starfold import schemas
from starfold.functions.columns import first_match
from starfold.functions.json_text import (
    decode_string,
    mark_strings,
    marked_string,
    parse_json,
)
from starfold.functions.numbers import parse_decimal, parse_integer, format_decimal
from starfold.operators.ordering import first_per_key
from starfold.operators.ratings import filter_complete_ratings
from starfold.sources.checkpoints import materialize

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def build_profiles(users: DataFrame, stored_ratings: DataFrame) -> DataFrame:
    """Build one profile per user, as columns and as a single-line JSON ``document``.

    Ratings are not deduplicated, so a profile grows with the user's row count.
    Values stay numeric through the shuffle and become strings only in the final profile.
    """
    sorted_ratings = sort_array(collect_list(struct("rating_id", "movie_id", "rating")))
    ratings_by_user = (
        filter_complete_ratings(stored_ratings, "user_id")
        .groupBy("user_id")
        .agg(sorted_ratings.alias("rows"))
    )
    pairs = transform(
        coalesce("rows", array()),
        lambda row: array(
            row["movie_id"].cast("string"), format_decimal(row["rating"])
        ),
    )
    stored_result = col("recommendations")
    profiles = users.join(ratings_by_user, "user_id", "left").select(
        "user_id",
        "email",
        pairs.alias("ratings"),
        coalesce(decode_string(stored_result), stored_result).alias("recommendations"),
    )
    return profiles.withColumn(
        "document", to_json(struct(*_document_fields()), KEEP_NULLS_OPTIONS)
    )


def select_document_columns(profiles: DataFrame) -> DataFrame:
    """Select the document fields from ``build_profiles`` output for a JSON writer."""
    return profiles.select(_document_fields())


def _document_fields() -> list[Column]:
    return [
        col("user_id").alias("id"),
        *map(col, ["email", "ratings", "recommendations"]),
    ]


def validate_documents(documents: DataFrame) -> DataFrame:
    """Parse profiles into fetch_id, user_id and pairs, with reason and body set if invalid."""
    profile = col("profile")
    reason = first_match(
        not_a_json_object=profile.isNull(), no_integer_id=profile["_id"].isNull()
    )
    marked_body = mark_strings(col("body"))
    parsed = documents.withColumn(
        "profile", parse_json(marked_body, schemas.PROFILE_DOCUMENT)
    )
    marked_pairs = transform(
        profile["_ratings"], lambda pair: from_json(pair, "array<string>")
    )
    pairs = transform(marked_pairs, lambda pair: transform(pair, marked_string))
    return materialize(
        parsed.select(
            "fetch_id",
            profile["_id"].alias("user_id"),
            pairs.alias("pairs"),
            reason.alias("reason"),
            when(reason.isNotNull(), col("body")).alias("body"),
        )
    )


def filter_valid_profiles(validated: DataFrame) -> DataFrame:
    """Return the profiles that passed ``validate_documents``."""
    return validated.filter(col("reason").isNull()).select(
        "fetch_id", "user_id", "pairs"
    )


def filter_invalid_profiles(validated: DataFrame) -> DataFrame:
    """Return the profiles that failed ``validate_documents``, with their rejection reasons."""
    return validated.filter(col("reason").isNotNull()).select(
        "fetch_id", "reason", "body"
    )


def validate_pairs(profiles: DataFrame) -> DataFrame:
    """Explode valid profiles into typed (movie, rating) pairs, with a ``reason`` if invalid."""
    reason = first_match(
        not_a_pair=~array_size("pair").eqNullSafe(2),
        bad_movie=isnull("movie_id"),
        bad_rating=isnull("rating"),
    )
    return (
        profiles.select("fetch_id", "user_id", posexplode("pairs").alias("at", "pair"))
        .select(
            "fetch_id",
            (col("at") + 1).alias("pair_no"),
            "user_id",
            parse_integer(get("pair", 0)).alias("movie_id"),
            parse_decimal(get("pair", 1)).alias("rating"),
            "pair",
        )
        .withColumn("reason", reason)
    )


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that passed ``validate_pairs``."""
    return pairs.filter(col("reason").isNull()).drop("pair", "reason")


def filter_invalid_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that failed ``validate_pairs``, with their rejection reasons."""
    return pairs.filter(col("reason").isNotNull()).select(
        "fetch_id", "pair_no", "reason", "pair"
    )


def extract_profile_ratings(profiles: DataFrame) -> DataFrame:
    """Return the first valid rating per profile and movie in ``filter_valid_profiles`` output."""
    return first_per_key(
        filter_valid_pairs(validate_pairs(profiles)),
        ["fetch_id", "movie_id"],
        ["pair_no"],
    )
