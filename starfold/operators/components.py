"""Connected components of the bipartite rater-movie graph, whose edges are ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from starfold.operators.joins import adaptive_lookup_join
from starfold.sources.checkpoints import Measured, materialize, measure


def find_rating_components(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label raters and movies with ``component_id``, the smallest movie id in their component.

    Each rater is replaced by edges from each of their movies to their smallest movie id. The
    resulting movie-only graph is far smaller than the ratings and has the same components.
    """
    ratings = materialize(ratings.select("rater_id", col("movie_id").alias("high")))
    raters = measure(ratings.groupBy("rater_id").agg(F.min("high").alias("low")))
    edges = adaptive_lookup_join(ratings, raters, ["rater_id"]).drop("rater_id")
    edges = materialize(edges.distinct())
    roots = find_connected_components(edges)
    movies = edges.select(col("high").alias("movie_id")).distinct()
    return (
        _replace_with_roots(
            raters.renamed(low="component_id").rows, "component_id", roots
        ),
        _replace_with_roots(
            movies.withColumn("component_id", col("movie_id")), "component_id", roots
        ),
    )


def find_connected_components(edges: DataFrame) -> Measured:
    """Map each non-root ``node`` of the (high, low) edges to ``root``, its component's minimum.

    Each node is hooked to its smallest neighbour, the resulting trees are contracted to their
    roots, and the algorithm recurses on the contracted graph. Every two levels at least halve the
    node count, and pointer jumping halves tree depth, so even a long path converges quickly.
    """
    edges = edges.filter(col("high") != col("low"))
    parents = edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))
    forest = _checkpoint_with_checksum(parents)
    if not forest.count:
        return forest
    while True:
        compressed = _checkpoint_with_checksum(
            _replace_with_roots(forest.rows, "root", forest)
        )
        if compressed.totals == forest.totals:
            break
        forest = compressed

    root_edges = _replace_with_roots(
        _replace_with_roots(edges, "high", forest), "low", forest
    )
    contracted = root_edges.select(greatest("high", "low"), least("high", "low")).toDF(
        "high", "low"
    )
    contracted = measure(contracted.filter(col("high") != col("low")).distinct())
    if not contracted.count:
        return forest
    final_roots = find_connected_components(contracted.rows)
    return measure(
        _replace_with_roots(forest.rows, "root", final_roots).unionByName(
            final_roots.rows
        )
    )


def _checkpoint_with_checksum(pointers: DataFrame) -> Measured:
    """Checkpoint ``pointers`` and sum their roots to detect convergence.

    Roots never increase, so an unchanged sum means that no pointer changed.
    """
    return measure(pointers, sum=F.sum(col("root").cast("decimal(28, 0)")))


def _replace_with_roots(df: DataFrame, column: str, roots: Measured) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    if not roots.count:
        return df
    root_lookup = roots.renamed(node=column, root="moved_to")
    joined = adaptive_lookup_join(df, root_lookup, [column], "left")
    return joined.withColumn(column, coalesce("moved_to", column)).select(df.columns)
