"""Compute inserts and updates for the stored tables from a file's accepted lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, struct

from starfold.functions.numbers import finite_or_null
from starfold.functions.text import parse_genres
from starfold.operators.catalog import get_catalog_entries
from starfold.operators.joins import anti_join_existing, lookup_join
from starfold.operators.ordering import first_per_key, number_rows

_RATER_MOVIE_KEY = ["rater_id", "movie_id"]


def build_new_movies(lines: DataFrame, movies: DataFrame, last_pos: int) -> DataFrame:
    """Return the first line of each new movie, with catalog positions after ``last_pos``."""
    deduped = first_per_key(lines, ["movie_id"], ["line_no"])
    new_movies = number_rows(
        anti_join_existing(deduped, movies, ["movie_id"]),
        ["line_no"],
        "catalog_pos",
        last_pos,
    )
    return new_movies.withColumns(
        {name: lit(None).cast("string") for name in ("imdb_id", "tmdb_id")}
    )


def build_new_genres(new_movies: DataFrame, last_id: int) -> DataFrame:
    """Explode ``build_new_movies`` output into one row per genre, with ids after ``last_id``."""
    genres = posexplode(parse_genres(col("genres"))).alias("genre_no", "genre")
    exploded = new_movies.select("catalog_pos", "movie_id", genres)
    numbered = number_rows(
        exploded, ["catalog_pos", "genre_no"], "genre_row_id", last_id
    )
    return numbered.select("genre_row_id", "movie_id", "genre")


def apply_movie_links(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each linked movie's first catalog row, with both external ids from ``links``."""
    entries = get_catalog_entries(movies, "catalog_pos", "movie_name", "release_year")
    return entries.join(links, "movie_id").select(movies.columns)


def build_new_ratings(lines: DataFrame, corpus: DataFrame, last_id: int) -> DataFrame:
    """Return the first line of each new (rater, movie) pair, with ids after ``last_id``."""
    incoming = lines.select(*_RATER_MOVIE_KEY, "rating", "epoch_seconds", "line_no")
    new_ratings = anti_join_existing(
        first_per_key(incoming, _RATER_MOVIE_KEY, ["line_no"]), corpus, _RATER_MOVIE_KEY
    )
    return number_rows(new_ratings, ["line_no"], "rating_id", last_id)


def find_conflicting_ratings(lines: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return lines whose rating differs from the one the import keeps for that rater and movie."""

    def get_first_ratings(df: DataFrame, from_file: bool, order_col: str) -> DataFrame:
        return first_per_key(
            df.dropna(subset=_RATER_MOVIE_KEY), _RATER_MOVIE_KEY, [order_col]
        ).select(
            *_RATER_MOVIE_KEY,
            struct(
                finite_or_null(col("rating")).alias("rating"),
                "epoch_seconds",
                lit("file" if from_file else "stored").alias("source"),
            ).alias("filed" if from_file else "stored"),
        )

    retained_ratings = (
        get_first_ratings(lines, True, "line_no")
        .join(get_first_ratings(corpus, False, "rating_id"), _RATER_MOVIE_KEY, "left")
        .select(*_RATER_MOVIE_KEY, coalesce("stored", "filed").alias("kept"))
        .select(
            *_RATER_MOVIE_KEY,
            col("kept.rating").alias("kept_rating"),
            col("kept.epoch_seconds").alias("kept_seconds"),
            col("kept.source").alias("kept_from"),
        )
    )
    return (
        lookup_join(lines, retained_ratings, _RATER_MOVIE_KEY)
        .filter(~col("rating").eqNullSafe(col("kept_rating")))
        .select(
            "line_no",
            *_RATER_MOVIE_KEY,
            col("rating").alias("dropped_rating"),
            "kept_rating",
            "kept_from",
            (col("epoch_seconds") > col("kept_seconds")).alias("is_newer"),
        )
    )
