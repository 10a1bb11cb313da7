"""Cluster raters into taste segments by the genre distribution of their ratings."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from starfold.functions.numbers import squared_norm
from starfold.operators.joins import lookup_join
from starfold.operators.ordering import number_rows
from starfold.sources.checkpoints import materialize, measure

_PROFILES_PER_TASK = 50_000
_MIN_TASKS = 8
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-3


def compute_genre_shares(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each rater's n_ratings and ``shares``, one fraction per genre in alphabetical order."""
    genre_index = measure(
        number_rows(genres.select("genre").distinct(), ["genre"], "genre_no")
    )
    indexed_genres = lookup_join(genres, genre_index, ["genre"]).drop("genre")
    rater_cols = ["rater_id", "n_ratings"]
    count_entry = when(isnotnull("genre_no"), struct("genre_no", "count"))
    shares = transform(
        sequence(lit(1).cast("bigint"), lit(max(1, genre_index.count))),
        lambda genre_no: coalesce(col("counts")[genre_no], lit(0)) / col("n_ratings"),
    )
    return (
        lookup_join(
            ratings.select(*rater_cols, "movie_id"),
            indexed_genres,
            ["movie_id"],
            "left",
        )
        .groupBy(*rater_cols, "genre_no")
        .count()
        .groupBy(rater_cols)
        .agg(map_from_entries(collect_list(count_entry)).alias("counts"))
        .select(*rater_cols, shares.alias("shares"))
    )


def cluster_profiles(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Replace ``shares`` with a k-means cluster_id and the distance to that cluster's centroid."""
    measured = measure(profiles)
    if not measured.count:
        return profiles.drop("shares").withColumns(
            {"cluster_id": lit(0), "distance": lit(0.0)}
        )
    # K-means initialization samples per partition, so partition deterministically for reproducibility.
    n_partitions = max(_MIN_TASKS, ceil(measured.count / _PROFILES_PER_TASK))
    points = materialize(
        measured.rows.repartition(n_partitions, "rater_id")
        .sortWithinPartitions("rater_id")
        .withColumn("features", array_to_vector("shares"))
    )
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="cluster_id",
    )
    assignments = kmeans.fit(points).transform(points)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    distance = sqrt(
        squared_norm(zip_with("shares", "mean", lambda share, mean: share - mean))
    )
    centroids = assignments.groupBy("cluster_id").agg(centroid)
    with_centroid = lookup_join(assignments.drop("features"), centroids, ["cluster_id"])
    return with_centroid.select(
        "rater_id", "n_ratings", "cluster_id", distance.alias("distance")
    )
