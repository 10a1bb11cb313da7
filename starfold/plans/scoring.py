"""Score users against the corpus of raters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from starfold import rules, schemas
from starfold.operators import profiles, recommending, results, validation
from starfold.operators.accounts import select_users_to_score
from starfold.operators.ordering import first_per_key
from starfold.operators.ratings import get_active_rater_ratings, filter_complete_ratings
from starfold.operators.recommending import (
    recommend_by_max_product,
    rank_raters,
    index_raters,
)
from starfold.operators.similarity import movies
from starfold.operators.similarity.search import RaterIndex
from starfold.operators.similarity.tolerant import ApproximateRaterIndex
from starfold.plans.inputs import (
    VECTORS_SOURCE_KEY,
    load_corpus,
    load_rater_index,
    load_user_ratings,
    load_rater_vectors,
)
from starfold.sources.checkpoints import materialize, measure
from starfold.sources.lines import load_profile_documents, load_lines
from starfold.sources.store import Export, Upsert, Replace, Store, empty_table

_RECOMMENDATION_COLUMNS = ["user_id", "movie_id", "score", "list_rank"]


def recommend_top_movies(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    rating_file: str | None = None,
    user_ids: Sequence[int] | None = None,
    weighting: str = "distance",
    k: int = rules.MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Write the top ``k`` unseen movies for all users, or ``user_ids``, to ``recommendations``.

    A movie's score is the maximum product of a rating and its rater's weight. The default
    weight is the cosine distance from the user, so dissimilar raters have the most influence.
    Raters are loaded from ``rating_file`` if given, otherwise from the stored corpus.
    """
    data = Store(spark, tables, store)
    ratings = load_user_ratings(data)
    if user_ids is not None:
        ratings = ratings.filter(col("user_id").isin(list(user_ids)))
    rater_index = _get_rater_index(data, rating_file)
    return data.put(
        "recommendations",
        recommend_by_max_product(ratings, rater_index, weighting, k).select(
            _RECOMMENDATION_COLUMNS
        ),
    )


def recommend_by_similarity(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Rank each user's unseen movies, weighting raters by their cosine similarity to the user."""
    data = Store(spark, tables, store)
    return recommend_by_max_product(
        load_user_ratings(data), load_rater_index(data), "similarity", k
    ).select(_RECOMMENDATION_COLUMNS)


def approx_top_movies(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.MAX_RECOMMENDATIONS,
    tolerance: float = 0.0199,
) -> DataFrame:
    """Approximate the top ``k`` distance-weighted movies by pruning low-impact raters.

    Every score is within ``tolerance`` of the exact score at the same rank.
    """
    data = Store(spark, tables, store)
    rater_index = ApproximateRaterIndex(load_rater_vectors(data), tolerance)
    recommendations = recommend_by_max_product(
        load_user_ratings(data), rater_index, k=k
    )
    return recommendations.select("user_id", "list_rank", "movie_id", "score")


def refresh_recommendations(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    rating_file: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Compute and store recommendations for users with enough ratings and no stored result.

    Users with no recommendations get an empty result, so later runs skip them. With ``force``,
    users who already have a result are also rescored. Raters are loaded from ``rating_file``
    if given, otherwise from the stored corpus. Returns the new recommendations.
    """
    data = Store(spark, tables, store)
    _, recommendations = score_and_store(
        data, data.read("app_users"), force, rating_file
    )
    return recommendations


def explain_recommendations(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.PAGE_SIZE,
) -> DataFrame:
    """Return top movies for users pending scoring, with each score's rater, rating and weight."""
    data = Store(spark, tables, store)
    ratings = load_user_ratings(data)
    pending_user_ratings = ratings.join(
        select_users_to_score(data.read("app_users"), ratings), "user_id", "left_semi"
    )
    return recommend_by_max_product(
        pending_user_ratings, load_rater_index(data), k=k
    ).select(
        "user_id",
        "movie_id",
        "list_rank",
        "score",
        "rater_id",
        "rating",
        "weight",
        "n_shared",
    )


def score_profiles(
    spark: SparkSession,
    tables: str | None,
    store: str | None = None,
    *,
    rating_file: str | None = None,
    profile_file: str | None = None,
) -> DataFrame:
    """Score JSON profiles against a rating file, without using the stored tables.

    Writes one JSON line per valid profile to ``profile_results``. Malformed input is written
    to ``unreadable_rating_lines`` and ``unreadable_profiles``.
    """
    data = Store(spark, tables, store)
    rater_index, rejected_lines = index_rating_file(data, rating_file)
    validated_documents = profiles.validate_documents(
        load_profile_documents(data, profile_file)
    )
    valid_profiles = profiles.filter_valid_profiles(validated_documents)
    recommendations = materialize(recommend_for_profiles(valid_profiles, rater_index))
    profile_results = results.with_result_map(
        valid_profiles.drop("pairs"), recommendations, "fetch_id"
    )
    profile_results = profile_results.withColumnRenamed("result", "recommendations")
    data.commit(
        {
            "profile_results": Export(profile_results, "json"),
            "unreadable_rating_lines": Replace(rejected_lines),
            "unreadable_profiles": Replace(
                profiles.filter_invalid_profiles(validated_documents)
            ),
        }
    )
    return recommendations


def top_weighted_raters(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's ``k`` highest-weighted (least similar) active raters."""
    data = Store(spark, tables, store)
    return rank_raters(load_user_ratings(data), load_rater_index(data), "distance", k)


def nearest_raters(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.NUM_NEIGHBORS,
) -> DataFrame:
    """Return each user's ``k`` nearest active raters by cosine similarity."""
    data = Store(spark, tables, store)
    return rank_raters(
        load_user_ratings(data), load_rater_index(data), "similarity", k
    ).drop("weight")


def approx_nearest_raters(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.NUM_NEIGHBORS,
    tolerance: float = 0.1,
) -> DataFrame:
    """Approximate the ``k`` nearest raters, pruning those who can be only marginally closer.

    Every cosine similarity is within ``tolerance`` of the exact value at the same rank.
    """
    data = Store(spark, tables, store)
    rater_index = ApproximateRaterIndex(load_rater_vectors(data), tolerance)
    nearest = rank_raters(load_user_ratings(data), rater_index, "similarity", k)
    return nearest.select("user_id", "list_rank", "rater_id", "cosine")


def recommend_neighbor_mean(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    neighbors: int = rules.NUM_NEIGHBORS,
    k: int = rules.MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Rank unseen movies by the nearest raters' weighted mean, so no single rater sets a score."""
    data = Store(spark, tables, store)
    return recommending.recommend_user_based(
        load_user_ratings(data), load_rater_index(data), neighbors, k
    )


def rater_vectors(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Write each active rater's sparse vector, indexed by movie ID, to ``rater_vectors``.

    Scoring jobs on this store reuse these vectors until the corpus changes.
    """
    data = Store(spark, tables, store)
    vector_size = filter_complete_ratings(data.read("corpus_ratings"), "rater_id").agg(
        F.max("movie_id") + 1
    )
    vectors = Replace(
        load_rater_vectors(data).withColumn("vector_size", vector_size.scalar())
    )
    data.commit(
        {"rater_vectors": vectors},
        {VECTORS_SOURCE_KEY: data.version_of("corpus_ratings")},
    )
    return data.read("rater_vectors")


def similar_movies(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.NUM_NEIGHBORS,
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbors by cosine similarity of active raters' ratings."""
    normalized_ratings = movies.unit_ratings(
        get_active_rater_ratings(load_corpus(Store(spark, tables, store)))
    )
    return movies.movie_neighbors(normalized_ratings, k)


def approx_similar_movies(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    min_cosine: float = 0.25,
    min_raters: int = 10,
    error: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Find nearly all pairs of highly similar movies from a sample of their ratings.

    ``error`` bounds the standard error of each estimated cosine similarity.
    """
    corpus = get_active_rater_ratings(load_corpus(Store(spark, tables, store)))
    sample = movies.thinned(movies.unit_ratings(corpus, min_raters), error, seed)
    return (
        movies.movie_neighbors(sample, None, min_cosine)
        .filter(col("movie_id") < col("similar_movie_id"))
        .select(
            "movie_id", "similar_movie_id", least("cosine", lit(1.0)).alias("cosine")
        )
    )


def recommend_from_similar_movies(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    neighbors: int = rules.NUM_NEIGHBORS,
    k: int = rules.MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend movies by item-based collaborative filtering, without comparing users to raters."""
    movie_neighbors = similar_movies(spark, tables, store, k=neighbors)
    return recommending.recommend_item_based(
        load_user_ratings(Store(spark, tables, store)), movie_neighbors, k
    )


def score_and_store(
    data: Store, users: DataFrame, force: bool, rating_file: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Score eligible users, commit the results, and return those users and their recommendations."""
    ratings = load_user_ratings(data)
    pending_users = measure(select_users_to_score(users, ratings, force))
    # Scheduled runs often have no users to score; skip reading the corpus in that case.
    empty_ratings = empty_table(data.spark, schemas.SCORING_FILE)
    rater_index = (
        _get_rater_index(data, rating_file)
        if pending_users.count
        else index_raters(empty_ratings)
    )
    pending_user_ratings = ratings.join(pending_users.rows, "user_id", "left_semi")
    recommendations = materialize(
        recommend_by_max_product(pending_user_ratings, rater_index).select(
            _RECOMMENDATION_COLUMNS
        )
    )
    scored_users = results.apply_recommendations(pending_users.rows, recommendations)
    data.commit({"app_users": Upsert(scored_users, pending_users.only("user_id"))})
    return pending_users.rows, recommendations


def index_rating_file(data: Store, path: str | None) -> tuple[RaterIndex, DataFrame]:
    """Return a file's rater index and rejected lines, keeping the first of duplicate ratings."""
    validated_lines = validation.validate_scoring_lines(
        load_lines(data, "rating_lines", path)
    )
    ratings = first_per_key(
        validation.get_accepted_lines(validated_lines),
        ["rater_id", "movie_id"],
        ["line_no"],
    )
    return index_raters(ratings), validation.get_rejected_lines(validated_lines)


def recommend_for_profiles(
    valid_profiles: DataFrame, rater_index: RaterIndex
) -> DataFrame:
    """Return distance-weighted recommendations for each profile."""
    recommendations = recommend_by_max_product(
        profiles.extract_profile_ratings(valid_profiles), rater_index, person="fetch_id"
    )
    return recommendations.join(valid_profiles.drop("pairs"), "fetch_id").select(
        "fetch_id", *_RECOMMENDATION_COLUMNS
    )


def _get_rater_index(data: Store, rating_file: str | None) -> RaterIndex:
    return (
        index_rating_file(data, rating_file)[0]
        if rating_file
        else load_rater_index(data)
    )
