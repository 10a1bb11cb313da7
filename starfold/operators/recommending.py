"""Neighbourhood-based recommenders that rank unseen movies for any number of users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline

from starfold import rules
from starfold.operators.joins import lookup_join
from starfold.operators.ranking import ranking_order, top_per_group
from starfold.operators.ratings import build_rating_vectors
from starfold.operators.similarity.kernels import SearchSpec
from starfold.operators.similarity.search import (
    RaterIndex,
    PartitionSizes,
    materialize_vectors,
)
from starfold.sources.checkpoints import materialize


def index_raters(
    corpus: DataFrame,
    above: int = rules.ACTIVE_RATER_THRESHOLD,
    sizes: PartitionSizes = PartitionSizes(),
) -> RaterIndex:
    """Build a similarity search index of the raters with more than ``above`` ratings."""
    return RaterIndex(build_rating_vectors(corpus, "rater_id", above), sizes)


def recommend_by_max_product(
    ratings: DataFrame,
    rater_index: RaterIndex,
    weighting: str = "distance",
    k: int = rules.MAX_RECOMMENDATIONS,
    person: str = "user_id",
) -> DataFrame:
    """Rank each person's unrated movies by the largest nonzero product of weight and rating.

    With ``distance`` (the service default), a rater's weight is 1 minus their cosine similarity
    to the person, so dissimilar raters count most. With ``similarity`` it is the cosine itself.
    Alongside movie_id, score and list_rank, the output has the rater_id, rating and weight that
    produced the score, and n_shared, the number of co-rated movies.
    """
    spec = SearchSpec("movies", weighting, k)
    matches = rater_index.search(
        materialize_vectors(build_rating_vectors(ratings, person)), spec
    )
    return matches.select(
        col("query_id").alias(person),
        col("item_id").alias("movie_id"),
        "score",
        "list_rank",
        "rater_id",
        "rating",
        spec.weight(col("cosine")).alias("weight"),
        "n_shared",
    )


def rank_raters(
    user_ratings: DataFrame, rater_index: RaterIndex, weighting: str, k: int
) -> DataFrame:
    """Rank raters by weight for each user. ``similarity`` weighting requires a positive cosine."""
    queries = materialize_vectors(build_rating_vectors(user_ratings, "user_id"))
    return rater_index.search(queries, SearchSpec("raters", weighting, k)).select(
        col("query_id").alias("user_id"),
        "rater_id",
        "n_shared",
        (col("score") if weighting == "similarity" else _round_score("cosine")).alias(
            "cosine"
        ),
        col("score").alias("weight"),
        "list_rank",
    )


def recommend_user_based(
    user_ratings: DataFrame,
    rater_index: RaterIndex,
    n_neighbors: int,
    k: int,
    min_votes: int = 2,
) -> DataFrame:
    """Rank movies rated by at least ``min_votes`` nearest neighbours by cosine-weighted mean."""
    neighbors = materialize(
        rank_raters(user_ratings, rater_index, "similarity", n_neighbors)
    )
    vectors = rater_index.vectors.select("rater_id", "movie_ids", "ratings")
    neighbor_rating = inline(arrays_zip("movie_ids", "ratings")).alias(
        "movie_id", "rating"
    )
    weighted_mean = F.sum(col("cosine") * col("rating")) / F.sum("cosine")
    scores = (
        lookup_join(
            neighbors.select("user_id", "rater_id", "cosine"), vectors, ["rater_id"]
        )
        .repartition("user_id")
        .select("user_id", "cosine", neighbor_rating)
        .groupBy("user_id", "movie_id")
        .agg(weighted_mean.alias("score"), count("*").alias("n_neighbors"))
        .filter(col("n_neighbors") >= min_votes)
    )
    return _top_k_unseen(
        scores.withColumn("score", _round_score("score")), user_ratings, k
    )


def recommend_item_based(
    user_ratings: DataFrame, similar_movies: DataFrame, k: int
) -> DataFrame:
    """Rank movies similar to those a user rated by the sum of rating times cosine similarity."""
    nonzero_ratings = user_ratings.filter(col("rating") != 0).select(
        "user_id", "movie_id", "rating"
    )
    similarities = similar_movies.select("movie_id", "similar_movie_id", "cosine")
    # Half-star ratings add one decimal place, so this rounding removes only floating-point noise.
    score = F.round(F.sum(col("rating") * col("cosine")), rules.DECIMALS + 1)
    scores = (
        lookup_join(nonzero_ratings, similarities, ["movie_id"])
        .groupBy("user_id", col("similar_movie_id").alias("movie_id"))
        .agg(score.alias("score"), count("*").alias("n_sources"))
    )
    return _top_k_unseen(scores, user_ratings, k)


def _round_score(column: str) -> Column:
    return F.round(column, rules.DECIMALS)


def _top_k_unseen(scores: DataFrame, user_ratings: DataFrame, k: int) -> DataFrame:
    unseen = scores.join(user_ratings, ["user_id", "movie_id"], "left_anti")
    return top_per_group(unseen, "user_id", ranking_order(), k)
