"""Read-only reports on the ratings corpus and the performance of stored recommendations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    when,
)

from starfold import rules
from starfold.functions.numbers import root_mean_square
from starfold.functions.times import from_epoch_seconds
from starfold.operators import feedback
from starfold.operators.catalog import (
    get_catalog_entries,
    get_catalog_ids,
    get_distinct_genres,
)
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import first_per_key
from starfold.operators.ranking import top_overall, top_per_group
from starfold.operators.ratings import (
    mean_rating_order,
    filter_complete_ratings,
    compute_movie_means,
    count_ratings,
    filter_popular_movies,
)
from starfold.operators.results import explode_ranked_entries
from starfold.plans.inputs import load_corpus, load_user_ratings
from starfold.sources.checkpoints import materialize, measure
from starfold.sources.store import Store

# HyperLogLog sketches with 2 ** 13 registers have a standard error of about 1.2%.
_SKETCH_BITS = 13
# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000


def movie_stats(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Return each movie's corpus rating count and mean, with its name if it is in the catalog."""
    data = Store(spark, tables, store)
    catalog = get_catalog_entries(data.read("movies"), "movie_name", "catalog_pos")
    in_catalog = isnotnull("catalog_pos").alias("in_catalog")
    stats = compute_movie_means(load_corpus(data)).join(catalog, "movie_id", "left")
    return stats.select(
        "movie_id", "movie_name", in_catalog, "n_ratings", "mean_rating"
    )


def top_rated_movies(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.TOP_RATED_LIMIT,
    above: int = rules.POPULAR_MOVIE_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` catalog movies by mean rating with more than ``above`` ratings."""
    return top_overall(
        _contenders(Store(spark, tables, store), above),
        mean_rating_order(),
        k,
        "list_rank",
    )


def top_rated_per_genre(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    k: int = rules.TOP_RATED_LIMIT,
    above: int = rules.POPULAR_MOVIE_THRESHOLD,
) -> DataFrame:
    """Return each genre's top ``k`` movies by mean rating with more than ``above`` ratings."""
    data = Store(spark, tables, store)
    candidates = _contenders(data, above)
    by_genre = candidates.join(
        get_distinct_genres(data.read("movie_genres")), "movie_id"
    )
    return top_per_group(
        by_genre.select("genre", *candidates.columns), "genre", mean_rating_order(), k
    )


def genre_rating_trends(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Compute rating count, distinct raters, mean rating and rating share by genre and year."""
    data = Store(spark, tables, store)
    year = F.year(from_epoch_seconds(col("epoch_seconds"))).alias("rating_year")
    ratings_with_year = (
        load_corpus(data).select("rater_id", "movie_id", "rating", year).dropna()
    )
    # Flag each movie's first genre so that yearly totals don't double-count multi-genre movies.
    is_first = row_number().over(Window.partitionBy("movie_id").orderBy("genre")) == 1
    genres = get_distinct_genres(data.read("movie_genres")).withColumn(
        "is_first", is_first
    )
    yearly_total = F.sum("n_first").over(Window.partitionBy("rating_year"))
    return (
        lookup_join(ratings_with_year, genres, ["movie_id"], "left")
        .fillna({"genre": rules.NO_GENRES, "is_first": True})
        .groupBy("genre", "rating_year")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("rater_id").alias("n_raters"),
            avg("rating").alias("mean_rating"),
            count_if("is_first").alias("n_first"),
        )
        .withColumn("year_share", col("n_ratings") / yearly_total)
        .drop("n_first")
    )


def user_genre_profile(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Aggregate each user's ratings by genre, alongside the corpus mean for that genre."""
    data = Store(spark, tables, store)
    genres = measure(get_distinct_genres(data.read("movie_genres")))
    rating_sum = F.sum(col("mean_rating") * col("n_ratings"))
    corpus_means = (
        lookup_join(compute_movie_means(load_corpus(data)), genres, ["movie_id"])
        .groupBy("genre")
        .agg((rating_sum / F.sum("n_ratings")).alias("corpus_mean"))
    )
    is_rated = col("rating") != 0
    user_stats = (
        lookup_join(load_user_ratings(data), genres, ["movie_id"])
        .groupBy("user_id", "genre")
        .agg(
            count_if(is_rated).alias("n_rated"),
            count_if(~is_rated).alias("n_ignored"),
            avg(when(is_rated, col("rating"))).alias("mean_rating"),
        )
    )
    return lookup_join(user_stats, corpus_means, ["genre"], "left").select(
        *user_stats.columns, "corpus_mean"
    )


def approx_audience_sizes(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct rater counts per movie, per genre and for the whole corpus.

    A single scan builds a HyperLogLog sketch per movie. Genre and corpus counts merge them.
    """
    data = Store(spark, tables, store)
    movie_sketches = materialize(
        filter_complete_ratings(data.read("corpus_ratings"), "rater_id")
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("rater_id", _SKETCH_BITS).alias("raters"),
        )
    )
    merge_aggs = F.sum("n_rows").alias("n_rows"), hll_union_agg("raters").alias(
        "raters"
    )
    by_genre = movie_sketches.join(
        get_distinct_genres(data.read("movie_genres")), "movie_id"
    )
    sketches_by_level = {
        "movie": movie_sketches,
        "genre": by_genre.groupBy("genre").agg(*merge_aggs),
        "all": movie_sketches.groupBy(lit("all")).agg(*merge_aggs),
    }
    estimates = [
        sketches.select(
            lit(level).alias("group_kind"),
            sketches[0].cast("string").alias("group_name"),
            "n_rows",
            hll_sketch_estimate("raters").alias("n_raters"),
        )
        for level, sketches in sketches_by_level.items()
    ]
    return reduce(DataFrame.union, estimates)


def approx_activity_quantiles(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of rating counts per rater and per movie, for setting thresholds."""

    def build_entity_struct(entity: str) -> Column:
        return struct(lit(entity).alias("side"), col(f"{entity}_id").alias("member_id"))

    entities = load_corpus(Store(spark, tables, store)).select(
        inline(array(build_entity_struct("rater"), build_entity_struct("movie")))
    )
    probabilities = [percent / 100 for percent in percents]
    estimates = percentile_approx("n_ratings", probabilities, _PERCENTILE_ACCURACY)
    return (
        count_ratings(entities, "side", "member_id")
        .groupBy("side")
        .agg(count("*").alias("n_members"), estimates.alias("estimates"))
        .select("side", "n_members", posexplode("estimates").alias("at", "n_ratings"))
        .select(
            "side",
            lit(list(percents))[col("at")].alias("pct"),
            "n_members",
            "n_ratings",
        )
    )


def recommendation_exposure(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Report each catalog movie's recommendation frequency and best rank, with its rater count."""
    data = Store(spark, tables, store)
    exposure = measure(
        explode_ranked_entries(data.read("app_users"))
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_lists"),
            count_if(col("list_rank") == 1).alias("n_led"),
            F.min("list_rank").alias("best_rank"),
            avg("score").alias("mean_score"),
        ),
        lists=F.sum("n_led"),
    )
    rater_counts = count_ratings(load_corpus(data), "movie_id").toDF(
        "movie_id", "n_raters"
    )
    list_share = (col("n_lists") / lit(exposure.totals["lists"])).alias("list_share")
    return (
        get_catalog_ids(data.read("movies"))
        .join(exposure.rows, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
        .fillna(0, ["n_lists", "n_raters"])
        .select(
            "movie_id", "n_lists", list_share, "best_rank", "mean_score", "n_raters"
        )
    )


def recommendation_uptake(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Report how often users rated or ignored a stored recommendation, by rank."""
    data = Store(spark, tables, store)
    actions = feedback.events_to_steps(data.read("feedback_events")).filter(
        col("action") != "clear"
    )
    first_actions = first_per_key(
        actions, feedback.USER_MOVIE_KEY, feedback.EVENT_TIME_ORDER
    )
    is_rated = col("action") == "set"
    return (
        explode_ranked_entries(data.read("app_users"))
        .join(first_actions, feedback.USER_MOVIE_KEY, "left")
        .groupBy("list_rank")
        .agg(
            count("*").alias("n_entries"),
            count_if(is_rated).alias("n_rated"),
            count_if(col("action") == "ignore").alias("n_ignored"),
            avg(when(is_rated, col("rating"))).alias("mean_rating"),
        )
    )


def stored_score_rmse(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Compute the RMSE between stored recommendation scores and the users' actual ratings."""
    data = Store(spark, tables, store)
    actual_ratings = load_user_ratings(data).filter(col("rating") != 0)
    matches = explode_ranked_entries(data.read("app_users")).join(
        actual_ratings, feedback.USER_MOVIE_KEY
    )
    return matches.agg(
        count("*").alias("n_pairs"),
        count_distinct("user_id").alias("n_users"),
        root_mean_square(col("score") - col("rating")).alias("rmse"),
    )


def _contenders(data: Store, above: int) -> DataFrame:
    popular_movies = filter_popular_movies(
        compute_movie_means(load_corpus(data)), above
    )
    candidates = popular_movies.join(
        get_catalog_entries(data.read("movies"), "movie_name"), "movie_id"
    )
    return candidates.select("movie_id", "movie_name", "mean_rating", "n_ratings")
