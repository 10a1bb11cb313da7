"""Validate and import the movie, link and rating files of a dataset release.

Each job reads CSV files if it is given a path, and otherwise the table of numbered lines
in the input directory. Imports skip invalid lines, record their rejection reasons, and are
idempotent: rerunning one never duplicates existing rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from starfold.functions.numbers import finite_or_null
from starfold.operators import merging, validation
from starfold.operators.catalog import (
    get_catalog_entries,
    get_catalog_ids,
    get_distinct_genres,
)
from starfold.operators.ordering import first_per_key
from starfold.operators.ratings import count_ratings
from starfold.operators.validation import get_accepted_lines, get_rejected_lines
from starfold.plans.inputs import load_corpus, load_user_ratings
from starfold.session import run_concurrently
from starfold.sources import files
from starfold.sources.checkpoints import measure
from starfold.sources.lines import load_lines
from starfold.sources.store import Append, Upsert, Replace, Store

FILE_KINDS = ("movies", "links", "ratings")


def validate_movie_file(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Parse each line of a movie file into id, name, year and genres, or a rejection reason.

    Writes ``accepted_movie_lines`` and ``rejected_movie_lines``.
    """
    data = Store(spark, tables, store)
    validated = validation.validate_movie_lines(load_lines(data, "movie_lines", file))
    return _write_validation_results(data, "movie_lines", validated)


def validate_rating_file(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Parse each line of a rating file into ids, rating and timestamp, or a rejection reason.

    Writes ``accepted_rating_lines`` and ``rejected_rating_lines``.
    """
    data = Store(spark, tables, store)
    validated = validation.validate_rating_lines(load_lines(data, "rating_lines", file))
    return _write_validation_results(data, "rating_lines", validated)


def validate_link_file(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Validate each line of a link file against the catalog and report any rejection reason.

    Writes ``accepted_link_lines`` and ``rejected_link_lines``.
    """
    data = Store(spark, tables, store)
    validated = validation.validate_link_lines(
        load_lines(data, "link_lines", file), data.read("movies")
    )
    return _write_validation_results(data, "link_lines", validated)


def titles_without_year(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """List the titles in a movie file that don't end in a parenthesized year, for correction."""
    return validation.find_titles_without_year(
        load_lines(Store(spark, tables, store), "movie_lines", file)
    )


def import_movies(
    spark: SparkSession,
    tables: str | None,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Append a movie file's new movies and their genres, and return the full catalog.

    The first accepted line per movie is used. ``is_new`` marks the rows added by this run.
    """
    data = Store(spark, tables, store)
    last_catalog_pos, _ = _import_movies(data, file)
    return data.read("movies").withColumn(
        "is_new", col("catalog_pos") > last_catalog_pos
    )


def import_genres(
    spark: SparkSession,
    tables: str | None,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Import a movie file, and count the existing and added rows per movie and genre.

    Genres are added only for movies new to the catalog, in the same commit as those movies.
    """
    data = Store(spark, tables, store)
    _, last_genre_row_id = _import_movies(data, file)
    is_new = col("genre_row_id") > last_genre_row_id
    return (
        data.read("movie_genres")
        .filter(col("movie_id").isNotNull() & (col("genre") != ""))
        .groupBy("movie_id", "genre")
        .agg(count_if(~is_new).alias("n_stored"), count_if(is_new).alias("n_added"))
    )


def import_links(
    spark: SparkSession,
    tables: str | None,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Update the catalog's IMDb and TMDb ids from a link file, and return the full catalog.

    The last line per movie is used, even with empty ids. Links to unknown movies are dropped.
    """
    data = Store(spark, tables, store)
    updated_positions = _import_links(data, file).withColumn("link_applied", lit(True))
    return (
        data.read("movies")
        .join(updated_positions, "catalog_pos", "left")
        .fillna({"link_applied": False})
    )


def import_ratings(
    spark: SparkSession,
    tables: str | None,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """Append a rating file's new (rater, movie) pairs, and return all pairs in the corpus.

    The first accepted line per pair is used, regardless of timestamp. Existing rows never change.
    """
    data = Store(spark, tables, store)
    last_rating_id = _import_ratings(data, file)
    key_cols = ["rater_id", "movie_id"]
    merged = data.read("corpus_ratings").dropna(subset=key_cols)
    return first_per_key(merged, key_cols, ["rating_id"]).select(
        *key_cols,
        finite_or_null(col("rating")).alias("rating"),
        "epoch_seconds",
        (col("rating_id") > last_rating_id).alias("is_new"),
    )


def import_conflicts(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """List the conflicting ratings that importing a rating file would silently drop."""
    data = Store(spark, tables, store)
    validated = validation.validate_rating_lines(load_lines(data, "rating_lines", file))
    return merging.find_conflicting_ratings(
        get_accepted_lines(validated), data.read("corpus_ratings")
    )


def catalog_gaps(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    file: str | None = None,
) -> DataFrame:
    """List the rated movies missing from the catalog, and whether a movie file would add them.

    Ratings aren't validated against the catalog, so these movies occupy slots in stored results
    but are never displayed. ``line_no`` is the line that would add the movie, if there is one.
    """
    data = Store(spark, tables, store)
    rater_counts = count_ratings(load_corpus(data), "movie_id").toDF(
        "movie_id", "n_raters"
    )
    user_counts = count_ratings(load_user_ratings(data), "movie_id").toDF(
        "movie_id", "n_users"
    )
    accepted_lines = get_accepted_lines(
        validation.validate_movie_lines(load_lines(data, "movie_lines", file))
    )
    return (
        rater_counts.join(user_counts, "movie_id", "full")
        .fillna(0, ["n_raters", "n_users"])
        .join(get_catalog_ids(data.read("movies")), "movie_id", "left_anti")
        .join(
            accepted_lines.groupBy("movie_id").agg(F.min("line_no").alias("line_no")),
            "movie_id",
            "left",
        )
    )


def load_dataset(
    spark: SparkSession,
    tables: str | None,
    store: str | None = None,
    *,
    release: str | None = None,
    only: Sequence[str] = FILE_KINDS,
) -> DataFrame:
    """Load a full release, and return each catalog movie with its genre and rater counts.

    ``release`` is a directory with movies.csv, links.csv and ratings.csv; ``only`` selects which
    to load. Links load after movies so that new movies are linked too. Ratings don't depend on
    the catalog and load concurrently. Each file is one commit, so a restart gives the same result.
    """
    if unknown_kinds := set(only) - set(FILE_KINDS):
        raise ValueError(
            f"a release has no {sorted(unknown_kinds)}; choose from {FILE_KINDS}"
        )
    data = Store(spark, tables, store)
    paths = {kind: release and files.join(release, f"{kind}.csv") for kind in only}

    def load_catalog() -> int:
        if "movies" in paths:
            last_catalog_pos, _ = _import_movies(data, paths["movies"])
        else:
            last_catalog_pos = data.last_id("movies")
        if "links" in paths:
            _import_links(data, paths["links"])
        return last_catalog_pos

    def load_ratings() -> int:
        if "ratings" in paths:
            return _import_ratings(data, paths["ratings"])
        return data.last_id("corpus_ratings")

    last_ids = run_concurrently(
        spark, lambda load: load(), [load_catalog, load_ratings]
    )
    return _summarize_loaded_movies(data, *last_ids)


def _summarize_loaded_movies(
    data: Store, last_catalog_pos: int, last_rating_id: int
) -> DataFrame:
    """Return the catalog with genre and rater counts. Rows above the high-water marks are new."""
    genre_counts = (
        get_distinct_genres(data.read_or_empty("movie_genres"))
        .groupBy("movie_id")
        .agg(count("*").alias("n_genres"))
    )
    rater_counts = (
        data.read_or_empty("corpus_ratings")
        .groupBy("movie_id")
        .agg(
            count_distinct("rater_id").alias("n_raters"),
            count_if(col("rating_id") > last_rating_id).alias("n_added"),
        )
    )
    detail_cols = ["catalog_pos", "movie_name", "release_year", "imdb_id", "tmdb_id"]
    return (
        get_catalog_entries(data.read_or_empty("movies"), *detail_cols)
        .withColumn("is_new", col("catalog_pos") > last_catalog_pos)
        .join(genre_counts, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
        .fillna(0, ["n_genres", "n_raters", "n_added"])
    )


def _write_validation_results(
    data: Store, table_name: str, validated: DataFrame
) -> DataFrame:
    accepted = Replace(get_accepted_lines(validated))
    rejected = Replace(get_rejected_lines(validated))
    data.commit(
        {f"accepted_{table_name}": accepted, f"rejected_{table_name}": rejected}
    )
    return validated.drop("raw_line")


def _import_movies(data: Store, file: str | None) -> tuple[int, int]:
    """Commit new movies and genres; return the last pre-import position and genre row id."""
    movies = data.read_or_empty("movies")
    last_catalog_pos = data.last_id("movies")
    last_genre_row_id = data.last_id("movie_genres")
    validated = validation.validate_movie_lines(load_lines(data, "movie_lines", file))
    new_movies = merging.build_new_movies(
        get_accepted_lines(validated), movies, last_catalog_pos
    )
    data.commit(
        {
            "movies": Append(new_movies.select(movies.columns)),
            "movie_genres": Append(
                merging.build_new_genres(new_movies, last_genre_row_id)
            ),
            "rejected_movie_lines": Replace(get_rejected_lines(validated)),
        }
    )
    return last_catalog_pos, last_genre_row_id


def _import_links(data: Store, file: str | None) -> DataFrame:
    """Upsert the linked catalog rows and return their positions."""
    movies = data.read_or_empty("movies")
    validated = validation.validate_link_lines(
        load_lines(data, "link_lines", file), movies
    )
    linked_movies = measure(
        merging.apply_movie_links(get_accepted_lines(validated), movies)
    )
    positions = linked_movies.only("catalog_pos")
    data.commit(
        {
            "movies": Upsert(linked_movies.rows, positions),
            "rejected_link_lines": Replace(get_rejected_lines(validated)),
        }
    )
    return positions.rows


def _import_ratings(data: Store, file: str | None) -> int:
    """Commit new ratings and return the last pre-import rating id."""
    corpus = data.read_or_empty("corpus_ratings")
    last_rating_id = data.last_id("corpus_ratings")
    validated = validation.validate_rating_lines(load_lines(data, "rating_lines", file))
    new_ratings = merging.build_new_ratings(
        get_accepted_lines(validated), corpus, last_rating_id
    )
    data.commit(
        {
            "corpus_ratings": Append(new_ratings.select(corpus.columns)),
            "rejected_rating_lines": Replace(get_rejected_lines(validated)),
        }
    )
    return last_rating_id
