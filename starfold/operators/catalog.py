"""Deduplicated views of the catalog and genre tables that are safe to join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starfold.operators.ordering import first_per_key


def get_catalog_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct non-null movie ids in the catalog."""
    return movies.select("movie_id").dropna().distinct()


def get_catalog_entries(movies: DataFrame, *columns: str) -> DataFrame:
    """Return each movie's id and ``columns``, deduplicated to the first row by ``catalog_pos``."""
    valid_movies = movies.filter(col("movie_id").isNotNull())
    return first_per_key(valid_movies, ["movie_id"], ["catalog_pos"]).select(
        "movie_id", *columns
    )


def get_distinct_genres(movie_genres: DataFrame) -> DataFrame:
    """Return the (movie_id, genre) pairs with a non-empty genre, deduplicated by exact match."""
    is_valid = col("movie_id").isNotNull() & (col("genre") != "")
    return movie_genres.filter(is_valid).select("movie_id", "genre").distinct()
