"""Batched top-k search over raters.

Every rater is a candidate for every user, even if they have no movie in common. To avoid a
cross join, raters are processed in waves of ascending id, each many times larger than all
previous ones. The first wave is small regardless of the dataset size. After each wave, a
user's k-th best score becomes their threshold (``floor``), and the user is routed only to
sections of the next wave whose upper bound exceeds it. This is the threshold algorithm (Fagin,
Lotem and Naor, 2001) applied to blocks. Bounds only prune work, so results are exact on any data.

The least similar raters are largely the same few outliers for all users. When searching for
them, they are moved into the first wave so that thresholds are nearly final from the start.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from starfold.functions.columns import typed_literal
from starfold.operators.ranking import ranking_order, top_per_group
from starfold.operators.similarity import bounds
from starfold.operators.similarity.arrays import SCORE_STEP
from starfold.operators.similarity.bounds import RaterSections
from starfold.operators.similarity.kernels import (
    SEARCH_RESULT_SCHEMA,
    SearchSpec,
    search_tile,
)
from starfold.operators.similarity.tiles import SectionShape, meet
from starfold.sources.checkpoints import Measured, materialize, measure

# Number of lowest-id movies that are checked individually, since they win all ties.
_FRONT_LENGTH = 512
# Raters with over this multiple of the mean rating count share movies with nearly every user.
_LONGEST_OUTLIER = 4
# Relative margin added to bounds to cover floating-point error.
_BOUND_EPSILON = 1e-12
# A value must exceed a score by half a step to round above it, and be within half a step to
# round to it. Both margins are conservative, so borderline sections are still searched.
_TO_BEAT = 0.4 * SCORE_STEP
_TO_TIE = -0.6 * SCORE_STEP
_INFINITY = float("inf")


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. They affect the cost of a search, never its result."""

    block: int = 1 << 22
    """Number of rater-side ratings per tile."""
    section: int = 1 << 19
    """Small groups of similar raters are merged into sections of up to this many ratings."""
    batch: int = 1 << 20
    """Number of user-side ratings per tile, plus those users' result rows."""
    growth: int = 12
    """Factor by which each wave increases the number of raters searched."""
    first_wave: int = 1 << 19
    """Number of ratings in the first wave, which is searched for every user. Capped at ``block``."""


def materialize_vectors(vectors: DataFrame) -> Measured:
    """Materialize rating vectors for searching, dropping zero vectors as their cosine is undefined."""
    total_ratings = coalesce(F.sum("n_ratings"), lit(0))
    return measure(vectors.filter(col("norm") > 0), ratings=total_ratings)


class RaterIndex:
    """An index of rater vectors split into waves, reusable across searches.

    ``sizes`` sets the tile sizes, and also the wave and section sizes unless ``layout`` is given.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sizes: PartitionSizes = PartitionSizes(),
        layout: PartitionSizes | None = None,
    ):
        self.sizes, self._layout = sizes, layout or sizes
        self._first_wave = materialize_vectors(vectors)
        self.vectors, self.n_raters = self._first_wave.rows, self._first_wave.count
        self._n_ratings = self._first_wave.totals["ratings"]
        self._later_waves: list[DataFrame] = []
        self._waves: dict[tuple, tuple[Measured, list[RaterSections]]] = {}
        self._cut_waves()
        if self._later_waves:
            self._pivot_movie, self._front = self._telling_movies()

    def search(self, queries: Measured, spec: SearchSpec) -> DataFrame:
        """Return the top ``spec.k`` items per query, with schema ``SEARCH_RESULT_SCHEMA``.

        ``queries`` is the output of ``materialize_vectors``. Ties go to the smaller item id,
        and ``rater_id`` is the smallest id among the raters that produce the score.
        """
        users = queries.rows.withColumnRenamed(queries.rows.columns[0], "query_id")
        query_load = queries.totals["ratings"] + queries.count * spec.k
        first_wave, later_waves = self._waves_for(spec)
        shape = self._shape(first_wave.totals["ratings"], query_load)
        initial_queries = users.withColumns(
            {"section": lit(0), "floor": lit(spec.lowest_score)}
        )
        initial_raters = first_wave.rows.withColumn("section", lit(0))
        results = _search_tiles(spec, initial_queries, initial_raters, [shape])
        if shape.blocks > 1:
            results = merge_search_results(results, spec)

        for wave in later_waves:
            results = materialize(results)
            routed_queries = self._route(users, results, wave, spec)
            load_per_section = routed_queries.groupBy("section").agg(
                F.sum(col("n_ratings") + spec.k)
            )
            query_loads = dict(load_per_section.collect())
            shapes = [
                self._shape(size, query_loads.get(i, 0))
                for i, size in enumerate(wave.sizes)
            ]
            if query_loads:
                wave_results = _search_tiles(spec, routed_queries, wave.raters, shapes)
                results = merge_search_results(results.unionByName(wave_results), spec)
        return results

    def _cut_waves(self) -> None:
        """Repeatedly split off the highest rater ids as a wave until the first wave is small enough."""
        limit = min(self._layout.first_wave, self._layout.block)
        while (size := self._first_wave.totals["ratings"]) > limit:
            raters = self._first_wave.rows
            quantile = min(0.5, max(1 / self._layout.growth, 0.8 * limit / size))
            split_id = raters.agg(percentile_approx("rater_id", quantile)).first()[0]
            remaining = materialize_vectors(raters.filter(col("rater_id") <= split_id))
            if remaining.count == self._first_wave.count:
                return
            self._first_wave = remaining
            self._later_waves.insert(0, raters.filter(col("rater_id") > split_id))

    def _telling_movies(self) -> tuple[int, list[dict]]:
        """Return the most rated movie, and the lowest-id movies with their maximum ratings."""
        movie_stats = materialize(
            self.vectors.select(inline(arrays_zip("movie_ids", "ratings")))
            .groupBy(col("movie_ids").alias("movie_id"))
            .agg(count("*").alias("n"), F.max("ratings").alias("top"))
        )
        pivot_movie = movie_stats.orderBy(ranking_order("n")).first()["movie_id"]
        lowest_id_movies = (
            movie_stats.orderBy("movie_id")
            .limit(_FRONT_LENGTH)
            .select("movie_id", "top")
        )
        return pivot_movie, [movie.asDict() for movie in lowest_id_movies.collect()]

    def _waves_for(self, spec: SearchSpec) -> tuple[Measured, list[RaterSections]]:
        """Return the first wave, and the later waves partitioned into sections."""
        promote_outliers = (spec.items, spec.weighting) == ("raters", "distance")
        if (cache_key := (spec.weighting, promote_outliers)) not in self._waves:
            first_wave, later_waves, section_size = (
                self._first_wave,
                self._later_waves,
                self._layout.section,
            )
            if promote_outliers and later_waves:
                first_wave, later_waves = self._outliers_first()
            sections = [
                bounds.partition_raters(wave, spec, self._pivot_movie, section_size)
                for wave in later_waves
            ]
            self._waves[cache_key] = first_wave, sections
        return self._waves[cache_key]

    def _outliers_first(self) -> tuple[Measured, list[DataFrame]]:
        """Return the waves with up to about one block of outlier raters moved into the first."""
        quantile = min(
            1 / self._layout.growth, 0.5 * self._layout.block / self._n_ratings
        )
        max_ratings = _LONGEST_OUTLIER * self._n_ratings / self.n_raters
        is_outlier = bounds.is_outlier_rater(
            self.vectors, self._pivot_movie, quantile, max_ratings
        )
        first_wave = self._first_wave.rows
        for wave in self._later_waves:
            first_wave = first_wave.union(wave.filter(is_outlier))
        return materialize_vectors(first_wave), [
            wave.filter(~is_outlier) for wave in self._later_waves
        ]

    def _shape(self, rater_load: int, query_load: int) -> SectionShape:
        return SectionShape(
            rater_load / self.sizes.block, query_load / self.sizes.batch
        )

    def _route(
        self,
        users: DataFrame,
        results: DataFrame,
        wave: RaterSections,
        spec: SearchSpec,
    ) -> DataFrame:
        """Return one row per user and section that could change their top k, with their ``floor``."""
        is_kth = col("list_rank") == spec.k
        current_top_k = results.groupBy("query_id").agg(
            F.max(when(is_kth, col("score"))).alias("floor"),
            F.max(when(is_kth, col("item_id"))).alias("last_item"),
            collect_list("item_id").alias("listed"),
        )
        user_features = [
            expr.alias(name)
            for name, expr in bounds.vector_features(self._pivot_movie).items()
        ]
        candidate_sections = F.filter(
            wave.summaries, lambda section: self._is_needed(section, spec, col("floor"))
        )
        tie_rating = self._tie_rating(spec, wave)
        routed = materialize(
            users.join(current_top_k, "query_id", "left")
            .withColumn("floor", coalesce("floor", lit(spec.lowest_score)))
            .withColumns({"traits": struct(*user_features), "tie_rating": tie_rating})
            .select(
                *users.columns, "floor", candidate_sections["section"].alias("sections")
            )
        )
        return routed.withColumn("section", explode("sections")).drop("sections")

    def _is_needed(self, section: Column, spec: SearchSpec, floor: Column) -> Column:
        user_features = col("traits")
        upper_bound = bounds.reach(spec, user_features, section)
        upper_bound += F.abs(upper_bound) * _BOUND_EPSILON
        _, max_weight = bounds.weight_bounds(spec, user_features, section)
        tie_upper_bound = least(
            upper_bound, col("tie_rating") * max_weight * (1 + _BOUND_EPSILON)
        )
        return (upper_bound >= floor + _TO_BEAT) | (tie_upper_bound >= floor + _TO_TIE)

    def _tie_rating(self, spec: SearchSpec, wave: RaterSections) -> Column:
        """Return the maximum rating of any item that could enter a user's top k on a tie-break.

        On large datasets most results are ties at the top of the rating scale, so this bound is
        what finalizes them. It is infinity if unknown, and -infinity if there is no such item.
        """
        if spec.weighting == "similarity":
            return lit(_INFINITY)
        if spec.items == "raters":
            wave_loses_ties = col("last_item") < lit(wave.first_id)
            return when(wave_loses_ties, -_INFINITY).otherwise(_INFINITY)

        def can_win_tie(movie: Column) -> Column:
            excluded = [
                array_contains(ids, movie["movie_id"])
                for ids in ("listed", "movie_ids")
            ]
            return (movie["movie_id"] < col("last_item")) & ~excluded[0] & ~excluded[1]

        lowest_id_movies = typed_literal(
            self._front, "array<struct<movie_id: bigint, top: double>>"
        )
        max_rating = coalesce(
            array_max(F.filter(lowest_id_movies, can_win_tie)["top"]), lit(-_INFINITY)
        )
        is_bound_valid = (col("last_item") <= self._front[-1]["movie_id"]) & (
            col("floor") > 0
        )
        return when(is_bound_valid, max_rating).otherwise(_INFINITY)


def _search_tiles(
    spec: SearchSpec, queries: DataFrame, raters: DataFrame, shapes: list[SectionShape]
) -> DataFrame:
    def kernel(batch, block):
        return search_tile(spec, batch, block)

    return meet(queries, raters, shapes, kernel, SEARCH_RESULT_SCHEMA)


def merge_search_results(results: DataFrame, spec: SearchSpec) -> DataFrame:
    """Merge per-block results into one top-k list per query, using a single shuffle."""
    candidates = results.repartition("query_id")
    # Only movies need deduplication: each rater is in one block, but a movie can be in several.
    if spec.items == "movies":
        key_cols = ["query_id", "item_id"]
        detail_cols = [
            name
            for name in results.columns
            if name not in (*key_cols, "score", "list_rank")
        ]
        best_row = min_by(struct(*detail_cols), struct(-col("score"), "rater_id"))
        # Spark prunes unused detail columns, and can then aggregate the scores without a sort.
        detail_aggs = (best_row[name].alias(name) for name in detail_cols)
        candidates = candidates.groupBy(key_cols).agg(
            F.max("score").alias("score"), *detail_aggs
        )
    return top_per_group(candidates, "query_id", ranking_order(tie="item_id"), spec.k)[
        results.columns
    ]
