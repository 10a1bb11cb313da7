"""Streaming jobs that ingest and aggregate corpus ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starfold import rules
from starfold.operators import merging, validation
from starfold.operators.ranking import top_overall
from starfold.operators.ratings import (
    mean_rating_order,
    filter_complete_ratings,
    filter_popular_movies,
)
from starfold.sources.store import Append, Change, Upsert, Replace, Store
from starfold.streaming.runner import StreamSource, deduplicate_stream, read_stream, run
from starfold.streaming.totals import accumulate_totals

_IMPORTED_RATINGS_SCHEMA = "rater_id bigint, movie_id bigint, rating double, epoch_seconds bigint, line_no bigint"
_MOVIE_TOTALS_SCHEMA = (
    "movie_id bigint, n_ratings bigint, rating_sum double, mean_rating double"
)
_TOP_RATED_SCHEMA = "movie_id bigint, top_rank int"


def stream_import_ratings(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource()
) -> DataFrame:
    """Import rating lines as they arrive, and return the ratings that the stream has added.

    Each micro-batch appends new (rater_id, movie_id) pairs to the corpus and, with their line
    numbers, to ``imported_ratings``. Invalid lines are written to ``rejected_streamed_lines``.
    """
    table_store = Store(spark, tables, store)

    def process_batch(lines: DataFrame) -> dict[str, Change]:
        if table_store.note("rating header") is None:
            table_store.commit({}, {"rating header": validation.read_header(lines)})
        validated = validation.validate_rating_lines(
            lines, table_store.note("rating header")
        )
        accepted = validation.get_accepted_lines(validated)
        corpus = table_store.read_or_empty("corpus_ratings", near=accepted)
        new_ratings = merging.build_new_ratings(
            accepted, corpus, table_store.last_id("corpus_ratings")
        )
        return {
            "corpus_ratings": Append(new_ratings.select(corpus.columns), by="rater_id"),
            "imported_ratings": Append(new_ratings.drop("rating_id")),
            "rejected_streamed_lines": Append(validation.get_rejected_lines(validated)),
        }

    run(
        table_store,
        "import_ratings",
        read_stream(table_store, "rating_lines", feed),
        process_batch,
        feed,
    )
    return table_store.read_or_empty("imported_ratings", _IMPORTED_RATINGS_SCHEMA)


def stream_movie_stats(
    spark: SparkSession,
    tables: str,
    store: str | None = None,
    *,
    feed: StreamSource = StreamSource()
) -> DataFrame:
    """Maintain rating counts and means in ``movie_totals``, and the top three in ``movie_chart``.

    Stateful deduplication on (rater_id, movie_id) ensures that each pair is counted only once.
    """
    table_store = Store(spark, tables, store)

    def process_batch(ratings: DataFrame) -> dict[str, Change]:
        deltas = ratings.groupBy("movie_id").agg(
            count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
        )
        updated = accumulate_totals(table_store, "movie_totals", deltas, ["movie_id"])
        updated = updated.withColumn(
            "mean_rating", col("rating_sum") / col("n_ratings")
        )
        unchanged = table_store.read_or_empty(
            "movie_totals", _MOVIE_TOTALS_SCHEMA
        ).join(updated, "movie_id", "left_anti")
        candidates = filter_popular_movies(unchanged.unionByName(updated))
        top_rated = top_overall(
            candidates, mean_rating_order(), rules.TOP_RATED_LIMIT, "top_rank"
        )
        return {
            "movie_totals": Upsert(updated, updated.select("movie_id")),
            "movie_chart": Replace(top_rated.select("movie_id", "top_rank")),
        }

    complete_ratings = filter_complete_ratings(
        read_stream(table_store, "corpus_ratings", feed), "rater_id"
    )
    ratings = deduplicate_stream(
        complete_ratings.drop("epoch_seconds"), ["rater_id", "movie_id"], "rating_id"
    )
    run(table_store, "movie_stats", ratings, process_batch, feed)
    totals = table_store.read_or_empty("movie_totals", _MOVIE_TOTALS_SCHEMA).drop(
        "rating_sum"
    )
    return totals.join(
        table_store.read_or_empty("movie_chart", _TOP_RATED_SCHEMA), "movie_id", "left"
    )
