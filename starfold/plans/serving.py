"""Maintain stored recommendation results and build the application's serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline_outer,
    isnotnull,
    isnull,
    lit,
)

from starfold import rules
from starfold.operators import results, serving
from starfold.operators.accounts import with_next_step
from starfold.operators.catalog import get_catalog_ids
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import number_rows
from starfold.operators.ranking import top_n_unseen
from starfold.operators.ratings import (
    mean_rating_order,
    compute_movie_means,
    get_seen_movies,
    filter_popular_movies,
)
from starfold.plans.feedback import build_feedback_changes
from starfold.plans.inputs import load_corpus, load_user_ratings
from starfold.plans.scoring import score_and_store
from starfold.sources.checkpoints import materialize
from starfold.sources.store import Upsert, Replace, Store


def store_posted_results(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Replace each known user's result with their latest valid post, and return all entries.

    ``post_id`` is null for results that were not replaced. Rejected posts are written to
    ``refused_posts``.
    """
    data = Store(spark, tables, store)
    users = data.read("app_users")
    validated_posts = results.validate_posts(data.read("result_posts"), users)
    latest_posts = materialize(results.get_latest_posts(validated_posts))
    data.commit(
        {
            "app_users": Upsert(
                results.apply_posts(users, latest_posts), latest_posts.select("user_id")
            ),
            "refused_posts": Replace(results.refused_posts(validated_posts)),
        }
    )
    stored_users = data.read("app_users").join(
        latest_posts.select("user_id", "post_id"), "user_id", "left"
    )
    return results.explode_ranked_entries(stored_users, "post_id")


def decode_stored_results(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Parse the users' double-encoded results into ranked rows, without a shuffle."""
    return results.explode_ranked_entries(Store(spark, tables, store).read("app_users"))


def recommendation_page(
    spark: SparkSession, tables: str, store: str | None = None, *, site: str = ""
) -> DataFrame:
    """Write each user's top unseen stored recommendations to ``recommendation_pages``.

    Movies missing from the catalog are skipped. ``site`` is prepended to each IMDb path.
    """
    data = Store(spark, tables, store)
    return _write_pages(data, get_seen_movies(data.read("user_ratings")), site)


def feedback_to_pages(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    rating_file: str | None = None
) -> DataFrame:
    """Run the full pipeline: apply feedback, score pending users, and build all users' pages.

    Each of the three steps is a single idempotent commit, so an interrupted job can safely be
    rerun. ``is_fresh`` flags the users scored in this run. Raters are loaded from
    ``rating_file`` if given, otherwise from the stored corpus.
    """
    data = Store(spark, tables, store)
    data.commit(build_feedback_changes(data, data.read("feedback_events")))
    scored_users, _ = score_and_store(
        data, data.read("app_users"), force=False, rating_file=rating_file
    )
    fresh_flags = scored_users.select("user_id", lit(True).alias("is_fresh"))
    pages = _write_pages(data, load_user_ratings(data)).drop("link_path")
    return pages.join(fresh_flags, "user_id", "left").fillna({"is_fresh": False})


def rating_queue(
    spark: SparkSession, tables: str, store: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Write unseen movies for each user to rate to ``rating_queues``, using a random stride."""
    data = Store(spark, tables, store)
    seen_movies = get_seen_movies(data.read("user_ratings"))
    queues = serving.build_rating_queues(
        data.read("app_users"), seen_movies, data.read("movies"), seed
    )
    return data.put("rating_queues", queues)


def cold_start_fallback(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Return a page of top-rated unseen movies for users with too few ratings to be scored."""
    data = Store(spark, tables, store)
    ratings = load_user_ratings(data)
    next_steps = with_next_step(data.read("app_users"), ratings)
    cold_start_users = next_steps.filter(col("next_step") == "rate_more").select(
        "user_id"
    )
    popular_movies = filter_popular_movies(compute_movie_means(load_corpus(data)))
    candidates = popular_movies.join(get_catalog_ids(data.read("movies")), "movie_id")
    ranked_movies = number_rows(candidates, mean_rating_order(), "position")
    pages = top_n_unseen(
        cold_start_users,
        ranked_movies,
        ratings[["user_id", "movie_id"]],
        rules.PAGE_SIZE,
        [],
    )
    return pages.select("user_id", "movie_id", "slot", "mean_rating")


def exhausted_lists(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Count each user's remaining recommendations, and flag users with too few to fill a page."""
    data = Store(spark, tables, store)
    users = data.read("app_users").filter(isnotnull("recommendations"))
    entries = users.select(
        "user_id", inline_outer(results.parse_stored_entries(col("recommendations")))
    )
    seen_movies = get_seen_movies(data.read("user_ratings")).withColumn(
        "seen", lit(True)
    )
    catalog_ids = get_catalog_ids(data.read("movies")).withColumn("known", lit(True))
    with_catalog_flag = lookup_join(entries, catalog_ids, ["movie_id"], "left")
    flagged_entries = with_catalog_flag.join(
        seen_movies, ["user_id", "movie_id"], "left"
    )
    is_unseen = isnotnull("movie_id") & isnull("seen")
    counts = flagged_entries.groupBy("user_id").agg(
        count("movie_id").alias("n_entries"),
        count("seen").alias("n_seen"),
        count_if(is_unseen & isnull("known")).alias("n_unknown"),
        count_if(is_unseen & isnotnull("known")).alias("n_showable"),
    )
    return counts.withColumn("needs_rescore", col("n_showable") < rules.PAGE_SIZE)


def rescore_exhausted_lists(
    spark: SparkSession, tables: str, store: str | None = None
) -> DataFrame:
    """Rescore users whose stored result no longer fills a page, and return the new entries.

    A regular refresh skips users with a stored result, so without this job pages only shrink.
    """
    data = Store(spark, tables, store)
    users_to_rescore = exhausted_lists(spark, tables, store).filter("needs_rescore")
    users = data.read("app_users").join(users_to_rescore, "user_id", "left_semi")
    _, recommendations = score_and_store(data, users, force=True)
    return recommendations


def _write_pages(data: Store, seen_movies: DataFrame, site: str = "") -> DataFrame:
    entries = results.explode_ranked_entries(data.read("app_users"))
    pages = serving.build_recommendation_pages(
        entries, seen_movies, data.read("movies"), site=site
    )
    return data.put("recommendation_pages", pages)
