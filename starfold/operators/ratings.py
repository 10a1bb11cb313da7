"""Filter and deduplicate stored ratings, and build aggregates, vectors and splits from them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when

from starfold import rules
from starfold.functions.columns import deterministic_uniform, first_match
from starfold.functions.numbers import is_finite
from starfold.operators.grouping import map_groups
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import first_per_key
from starfold.sources.checkpoints import materialize


def filter_complete_ratings(ratings: DataFrame, person_col: str) -> DataFrame:
    """Return rows with a person id, a movie id and a finite rating, including duplicates."""
    has_keys = col(person_col).isNotNull() & col("movie_id").isNotNull()
    return ratings.filter(has_keys & is_finite(col("rating")))


def deduplicate_ratings(ratings: DataFrame, person_col: str) -> DataFrame:
    """Keep the first complete rating stored for each person and movie.

    After deduplication, the row count per person is bounded by the number of movies.
    The row count per movie remains unbounded.
    """
    return first_per_key(
        filter_complete_ratings(ratings, person_col),
        [person_col, "movie_id"],
        ["rating_id"],
    )


def get_seen_movies(user_ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, movie) pairs, regardless of rating value."""
    return user_ratings.select("user_id", "movie_id").dropna().distinct()


def count_ratings(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Count ratings grouped by ``group_cols``."""
    return ratings.groupBy(*group_cols).agg(count("*").alias("n_ratings"))


def build_rating_vectors(
    ratings: DataFrame, person_col: str, threshold: int = 0
) -> DataFrame:
    """Build a sparse vector, sorted by movie id, for each person with over ``threshold`` ratings.

    Output columns: ``person_col``, n_ratings, movie_ids, ratings and norm (Euclidean).
    """
    df = ratings.select(person_col, "movie_id", "rating")
    person_type, movie_type, rating_type = (dtype for _, dtype in df.dtypes)
    column_types = {
        person_col: person_type,
        "n_ratings": "bigint",
        "movie_ids": f"array<{movie_type}>",
        "ratings": f"array<{rating_type}>",
        "norm": "double",
    }

    def build_vectors(batch: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
        sort_keys = [(name, "ascending") for name in batch.column_names]
        is_eligible = sizes > threshold
        batch = batch.filter(is_eligible.repeat(sizes)).sort_by(
            sort_keys, null_placement="at_start"
        )
        sizes, offsets = sizes[is_eligible], np.concatenate(
            [[0], np.cumsum(sizes[is_eligible])]
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, batch[name])
            for name in ("movie_id", "rating")
        ]
        squares = np.square(batch["rating"].fill_null(0).to_numpy(), dtype=float)
        person_ids = batch[person_col].take(offsets[:-1])
        sum_squares = np.add.reduceat(squares, offsets[:-1])
        return pa.record_batch(
            [person_ids, sizes, *list_arrays, np.sqrt(sum_squares)], list(column_types)
        )

    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    return map_groups(df, person_col, build_vectors, schema)


def get_active_rater_ratings(
    corpus: DataFrame, threshold: int = rules.ACTIVE_RATER_THRESHOLD
) -> DataFrame:
    """Return the ratings of raters with over ``threshold`` ratings, adding each rater's count."""
    corpus = materialize(corpus.select("rater_id", "movie_id", "rating"))
    active_raters = count_ratings(corpus, "rater_id").filter(
        col("n_ratings") > threshold
    )
    return lookup_join(corpus, active_raters, ["rater_id"])


def compute_movie_means(corpus: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating of each movie."""
    return corpus.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )


def filter_popular_movies(
    movie_means: DataFrame, threshold: int = rules.POPULAR_MOVIE_THRESHOLD
) -> DataFrame:
    """Filter ``compute_movie_means`` output to movies with over ``threshold`` ratings."""
    return movie_means.filter(col("n_ratings") > threshold)


def mean_rating_order() -> list[Column]:
    """Return ascending sort keys that put the highest mean first, with ties broken by lowest id."""
    return [-F.round("mean_rating", rules.DECIMALS), col("movie_id")]


def with_split(
    corpus: DataFrame, seed: int = 0, weights: tuple = (6, 2, 2)
) -> DataFrame:
    """Add a seeded ``split_name`` (train, validation or test) in proportion to ``weights``."""
    train_weight, validation_weight, _ = weights
    sample = deterministic_uniform("split", seed, "rater_id", "movie_id") * sum(weights)
    split_name = first_match(
        "test",
        train=sample < train_weight,
        validation=sample < train_weight + validation_weight,
    )
    return corpus.withColumn("split_name", split_name)


def with_holdout(
    corpus: DataFrame, threshold: int = rules.ACTIVE_RATER_THRESHOLD
) -> DataFrame:
    """Flag the latest rating of each rater with over ``threshold`` ratings as ``held_out``."""
    corpus = materialize(corpus)
    latest_id = F.max(struct("epoch_seconds", "rating_id"))["rating_id"]
    holdout_ids = corpus.groupBy("rater_id").agg(
        when(count("*") > threshold, latest_id).alias("latest")
    )
    held_out = col("rating_id").eqNullSafe(col("latest")).alias("held_out")
    joined = lookup_join(corpus, holdout_ids.dropna(), ["rater_id"], "left")
    return joined.select("rater_id", "movie_id", "rating", held_out)


def as_members(df: DataFrame, side: str, *columns: str) -> DataFrame:
    """Project rater, user or movie rows to (side, member_id, ...) so they can be unioned."""
    return df.select(
        lit(side).alias("side"), col(f"{side}_id").alias("member_id"), *columns
    )
