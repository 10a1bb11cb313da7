"""Partition raters into sections and compute per-section score bounds for pruning.

For two L2-normalized vectors, a few features of each bound their cosine similarity:

    cosine <= min(mass(u) * peak(v), peak(u) * mass(v))
    cosine >= pivot(u) * pivot(v) - negative(u) * peak(v) - peak(u) * negative(v)

``peak`` is the largest absolute entry, ``mass`` the L1 norm, ``negative`` the L1 norm of the
negative entries, and ``pivot`` the positive part of the entry for the most rated movie. The
hot key that would make a join on movies explode is therefore what enables pruning here.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    when,
)

from starfold.functions.columns import typed_literal
from starfold.operators.similarity.kernels import SearchSpec

# Per-section aggregate of each feature, chosen so the bounds hold for every rater in the section.
_FEATURE_AGGREGATES = {
    "pivot": min,
    "peak": max,
    "mass": max,
    "negative": max,
    "top": max,
    "bottom": min,
}
_SECTION_STATS_SCHEMA = f"struct<section: int, {', '.join(name + ': double' for name in _FEATURE_AGGREGATES)}>"

# Features are binned on a log scale, giving at most 2 * _NUM_BINS ** 2 grid cells.
_NUM_BINS = 64
_BINS_PER_DOUBLING = 6


def vector_features(pivot_movie: int) -> dict[str, Column]:
    """Return a rating vector's features, including its max (``top``) and min (``bottom``) rating."""
    ratings, norm = col("ratings"), col("norm")
    max_rating = array_max(ratings)
    min_rating = array_min(ratings)
    pivot_rating = get(
        ratings, (array_position("movie_ids", lit(pivot_movie)) - 1).cast("int")
    )
    negative_mass = aggregate(
        ratings, lit(0.0), lambda acc, r: acc - least(r, lit(0.0))
    )
    return {
        "pivot": greatest(pivot_rating, lit(0.0)) / norm,
        "peak": greatest(max_rating, -min_rating) / norm,
        "mass": aggregate(ratings, lit(0.0), lambda acc, r: acc + F.abs(r)) / norm,
        "negative": when(min_rating < 0, negative_mass / norm).otherwise(0.0),
        "top": max_rating,
        "bottom": min_rating,
    }


@dataclass(frozen=True)
class RaterSections:
    """Raters with a ``section`` column, plus each section's rating count and feature statistics."""

    raters: DataFrame
    sizes: list[int]
    summaries: Column
    first_id: int | None


def partition_raters(
    raters: DataFrame, spec: SearchSpec, pivot_movie: int, section_size: int
) -> RaterSections:
    """Group raters with similar features into sections, merging adjacent small grid cells."""
    features = vector_features(pivot_movie)
    pruning_feature = features["pivot" if spec.weighting == "distance" else "peak"]
    rating_bin = _log_scale_bin(features["top"] / _NUM_BINS) * 2 + (
        features["bottom"] < 0
    ).cast("int")
    cell_id = rating_bin * _NUM_BINS + _log_scale_bin(pruning_feature)
    feature_aggs = [
        (F.min if agg_func is min else F.max)(features[name]).alias(name)
        for name, agg_func in _FEATURE_AGGREGATES.items()
    ]
    cell_aggs = F.sum("n_ratings").alias("size"), F.min("rater_id").alias("first_id")
    cell_stats = sorted(
        raters.groupBy(cell_id.alias("cell")).agg(*cell_aggs, *feature_aggs).collect()
    )

    sizes = []
    summaries = []
    cell_to_section = [0] * (2 * _NUM_BINS**2)
    for row in cell_stats:
        if not sizes or sizes[-1] + row["size"] > section_size:
            summaries.append(
                {"section": len(sizes)}
                | {name: row[name] for name in _FEATURE_AGGREGATES}
            )
            sizes.append(0)
        for name, agg_func in _FEATURE_AGGREGATES.items():
            summaries[-1][name] = agg_func(summaries[-1][name], row[name])
        sizes[-1] += row["size"]
        cell_to_section[row["cell"]] = len(sizes) - 1

    assigned_raters = raters.withColumn(
        "section", typed_literal(cell_to_section, "array<int>")[cell_id]
    )
    first_id = min((row["first_id"] for row in cell_stats), default=None)
    return RaterSections(
        assigned_raters,
        sizes,
        typed_literal(summaries, f"array<{_SECTION_STATS_SCHEMA}>"),
        first_id,
    )


def is_outlier_rater(
    raters: DataFrame, pivot_movie: int, quantile: float, max_ratings: float
) -> Column:
    """Flag raters with a pivot below ``quantile``, among those with at most ``max_ratings`` ratings."""
    pivot = vector_features(pivot_movie)["pivot"]
    is_eligible = col("n_ratings") <= max_ratings
    threshold = (
        raters.filter(is_eligible).agg(percentile_approx(pivot, quantile)).first()[0]
    )
    return is_eligible & (pivot < threshold)


def weight_bounds(
    spec: SearchSpec, user: Column, section: Column
) -> tuple[Column, Column]:
    """Return lower and upper bounds on the weight between a user and any rater in a section."""
    max_cosine = least(
        user["mass"] * section["peak"], user["peak"] * section["mass"], lit(1.0)
    )
    negative_term = (
        user["negative"] * section["peak"] + user["peak"] * section["negative"]
    )
    min_cosine = greatest(user["pivot"] * section["pivot"] - negative_term, lit(-1.0))
    weights = spec.weight(min_cosine), spec.weight(max_cosine)
    return weights if spec.weighting == "similarity" else weights[::-1]


def reach(spec: SearchSpec, user: Column, section: Column) -> Column:
    """Return an upper bound on the score that any rater in a section can produce for a user."""
    weights = weight_bounds(spec, user, section)
    if spec.items == "raters":
        return weights[1]
    return greatest(
        *[weight * section[field] for weight in weights for field in ("top", "bottom")]
    )


def _log_scale_bin(fraction: Column) -> Column:
    """Return the log-scale bin: 0 near 1, higher for smaller values, and the last bin if <= 0."""
    raw_bin = coalesce(-log2(fraction) * _BINS_PER_DOUBLING, lit(_NUM_BINS))
    return greatest(least(raw_bin, lit(_NUM_BINS - 1)), lit(0)).cast("int")
