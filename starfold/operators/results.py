"""Parse, serialize and update stored recommendation results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    sort_array,
    struct,
    to_json,
)

from starfold.functions import json_text
from starfold.functions.columns import first_match
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import last_per_key
from starfold.sources.checkpoints import materialize


def parse_stored_entries(recommendations: Column) -> Column:
    """Parse a serialized result into an array of entries, best first."""
    return json_text.parse_result_entries(json_text.decode_string(recommendations))


def explode_ranked_entries(users: DataFrame, *columns: str) -> DataFrame:
    """Return one row per user and stored entry, with movie_id, score, list_rank and ``columns``."""
    entry = posexplode(parse_stored_entries(col("recommendations"))).alias(
        "at", "entry"
    )
    rank = (col("at") + 1).alias("list_rank")
    exploded = users.filter(col("recommendations").isNotNull()).select(
        "user_id", *columns, entry
    )
    return exploded.select("user_id", "entry.*", rank, *columns)


def with_result_map(
    df: DataFrame, recommendations: DataFrame, join_key: str
) -> DataFrame:
    """Add ``result``, a map of movie_id to score in rank order, empty if there are no entries."""
    sorted_entries = sort_array(collect_list(struct("list_rank", "movie_id", "score")))
    entries = coalesce("entries", array())
    return (
        df.join(
            recommendations.groupBy(join_key).agg(sorted_entries.alias("entries")),
            join_key,
            "left",
        )
        .withColumn("result", map_from_arrays(entries["movie_id"], entries["score"]))
        .drop("entries")
    )


def apply_recommendations(users: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return ``users`` with their stored results replaced by the serialized ``recommendations``."""
    serialized = json_text.encode_string(to_json("result"))
    users_with_results = with_result_map(users, recommendations, "user_id")
    return users_with_results.withColumn("recommendations", serialized).select(
        users.columns
    )


def validate_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each post, null if the post is valid."""
    known_users = users.select("user_id", lit(True).alias("is_known"))
    json_keys = map_keys(json_text.parse_json(col("body"), "map<string, string>"))
    reason = first_match(
        unknown_user=isnull("is_known"),
        not_a_json_object=isnull("keys"),
        no_recommendations=~array_contains("keys", "recommendations"),
    )
    joined = lookup_join(posts, known_users, ["user_id"], "left").withColumn(
        "keys", json_keys
    )
    return materialize(joined.select(*posts.columns, reason.alias("reason")))


def refused_posts(validated: DataFrame) -> DataFrame:
    """Return the distinct posts that failed ``validate_posts``."""
    return validated.filter(col("reason").isNotNull()).distinct()


def get_latest_posts(validated: DataFrame) -> DataFrame:
    """Return the id, timestamp and serialized result of each user's latest valid post."""
    valid_posts = validated.filter(col("reason").isNull())
    result = json_text.encode_string(
        json_text.extract_member_json(col("body"), "recommendations")
    )
    return last_per_key(valid_posts, ["user_id"], ["ts", "post_id"]).select(
        "user_id", "post_id", "ts", result.alias("recommendations")
    )


def apply_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the users with a post in ``get_latest_posts`` output, updated with its result."""
    return users.drop("recommendations").join(posts, "user_id").select(users.columns)
