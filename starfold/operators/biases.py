"""Estimate movie and rater biases to separate movie quality from rater leniency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from starfold.operators.joins import adaptive_lookup_join
from starfold.sources.checkpoints import Measured, measure


def fit_biases(
    ratings: DataFrame, n_iterations: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Fit rating = mean + movie bias + rater bias by alternating damped means.

    Returns movie and rater DataFrames, each with n_ratings and bias. Each half-iteration is a
    lookup join and an aggregation, so the fit tolerates arbitrary skew by movie or rater.
    """
    if n_iterations < 1:
        raise ValueError("at least one sweep is needed")
    measured = measure(
        ratings.select("rater_id", "movie_id", "rating"), mean=avg("rating")
    )
    residual = col("rating") - (measured.totals["mean"] or 0.0)
    bias = (F.sum(residual - col("bias")) / (count("*") + damping)).alias("bias")

    def compute_biases(with_other_bias: DataFrame, key: str) -> Measured:
        return measure(
            with_other_bias.groupBy(key).agg(count("*").alias("n_ratings"), bias)
        )

    with_rater_bias = measured.rows.withColumn("bias", lit(0.0))
    for _ in range(n_iterations):
        movies = compute_biases(with_rater_bias, "movie_id")
        raters = compute_biases(
            adaptive_lookup_join(measured.rows, movies, ["movie_id"]), "rater_id"
        )
        with_rater_bias = adaptive_lookup_join(measured.rows, raters, ["rater_id"])
    return movies.rows, raters.rows
