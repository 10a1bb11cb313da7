"""Build the recommendation pages and rating queues that the application serves to users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from starfold import rules
from starfold.functions.columns import deterministic_uniform
from starfold.functions.text import build_imdb_link
from starfold.operators.catalog import get_catalog_entries
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import running_sum
from starfold.operators.ranking import ranking_order, top_n_unseen, top_per_group


def build_recommendation_pages(
    entries: DataFrame,
    seen: DataFrame,
    movies: DataFrame,
    page_size: int = rules.PAGE_SIZE,
    site: str = "",
) -> DataFrame:
    """Return each user's top unseen entries that are in the catalog, with movie name and link."""
    unseen = entries.join(seen, ["user_id", "movie_id"], "left_anti")
    enriched = lookup_join(
        unseen, get_catalog_entries(movies, "movie_name", "imdb_id"), ["movie_id"]
    )
    link = build_imdb_link(col("imdb_id"), site).alias("link_path")
    top_entries = top_per_group(enriched, "user_id", ranking_order(), page_size, "slot")
    return top_entries.select(
        "user_id", "movie_id", "slot", "score", "movie_name", link
    )


def build_stride_lists(movies: DataFrame) -> DataFrame:
    """For each stride, list the movies whose catalog position is a multiple of it.

    Only catalog positions below the catalog's row count are included.
    Output columns: movie_id, stride and a 1-based position.
    """
    catalog_pos = col("catalog_pos")
    eligible = movies.filter(
        isnotnull("movie_id") & (catalog_pos >= 0) & (catalog_pos < movies.count())
    )
    stride = explode(sequence(lit(1), lit(rules.MAX_STRIDE))).alias("stride")
    sampled = eligible.select(catalog_pos, "movie_id", stride).filter(
        catalog_pos % col("stride") == 0
    )
    numbered = running_sum(sampled, ["stride"], ["catalog_pos"], lit(1), "position")
    return numbered.drop("catalog_pos")


def build_rating_queues(
    users: DataFrame,
    seen: DataFrame,
    movies: DataFrame,
    seed: int,
    queue_size: int = rules.PAGE_SIZE,
) -> DataFrame:
    """Assign each user a seeded stride and return its first unseen movies in random order."""
    stride = (deterministic_uniform("stride", seed, "user_id") * rules.MAX_STRIDE).cast(
        "int"
    ) + 1
    user_strides = users.select("user_id", stride.alias("stride"))
    entry = struct(
        deterministic_uniform("shuffle", seed, "user_id", "position"), "movie_id"
    )
    queues = (
        top_n_unseen(
            user_strides, build_stride_lists(movies), seen, queue_size, ["stride"]
        )
        .groupBy("user_id")
        .agg(sort_array(collect_list(entry))["movie_id"].alias("movie_ids"))
    )
    return (
        user_strides.join(queues, "user_id", "left")
        .withColumn("movie_ids", coalesce("movie_ids", array()))
        .withColumn("n_movies", size("movie_ids"))
    )
