"""Top-k search kernel for a single tile: a batch of users against a block of raters.

User-rater pairs exist only as NumPy array entries. The task outputs just the top-k results
for each user.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfold.operators.similarity import arrays
from starfold.operators.similarity.arrays import (
    SCORE_STEP,
    SparseRows,
    flatten_column,
    parent_row_indices,
    round_scores,
)

# Number of raters probed first, to establish a score threshold before scanning the rest.
_PROBE = 32
# Relative cost of scanning tied ratings by movie versus by rater. Tuned by benchmarking both.
_SCAN_COST = 8
# Movies rated by more than this fraction of a block's raters are stored in a dense matrix.
_MIN_DENSITY = 0.008
# Size limits for that matrix, in bytes and in rows.
_MAX_DENSE_BYTES = 3 << 24
_DENSE_ROWS = 1024
# Maximum number of user-rater pairs and of users ranked in one batch.
_GROUP_ENTRIES = 1 << 22
_USER_BATCH_SIZE = 64
# Upper bound on the number of floating-point roundings when prefiltering a pair.
_ROUNDINGS = 32
# Users with more candidate raters or candidate ratings than this are searched individually.
_FEW_RATERS = 512
_SMALL_RATING_COUNT = 1 << 14

SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "list_rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "rater_id": pa.int64(),
        "rating": pa.float64(),
        "cosine": pa.float64(),
        "n_shared": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchSpec:
    """Parameters of a per-user top-k search.

    ``items`` is either ``movies``, scored by the largest nonzero product of a rater's weight and
    rating, or ``raters``, scored by their weight. The weight is the cosine when ``weighting``
    is ``similarity``, and 1 minus the cosine when it is ``distance``.
    """

    items: str
    weighting: str
    k: int

    def __post_init__(self):
        if self.weighting not in ("distance", "similarity"):
            raise ValueError(
                f"weighting must be distance or similarity, not {self.weighting!r}"
            )
        if self.k < 1:
            raise ValueError("a list needs room for at least one entry")

    @property
    def lowest_score(self) -> float:
        """Minimum accepted score: positive for nearest neighbours, otherwise unbounded."""
        return (
            SCORE_STEP
            if (self.items, self.weighting) == ("raters", "similarity")
            else -np.inf
        )

    def weight(self, cosine):
        """Convert a cosine similarity, given as an array or a Column, to a weight."""
        return 1 - cosine if self.weighting == "distance" else cosine


class _RaterBlock:
    """Sparse ratings of a block of raters, indexed by rater and by movie, both in id order."""

    def __init__(self, raters: pa.Table, kind: type):
        order = pc.sort_indices(raters["rater_id"]).to_numpy()
        self.rater_ids = raters["rater_id"].to_numpy()[order]
        self.norms = raters["norm"].to_numpy()[order]
        self.inverse_norms = (1 / self.norms).astype(kind)
        self.movie_ids, self.by_rater = arrays.build_rating_matrix(raters, order, kind)
        ratings = self.by_rater.values
        starts = self.by_rater.starts[:-1]
        self.highest = np.maximum.reduceat(ratings, starts)
        self.lowest = np.minimum.reduceat(ratings, starts)
        self.peak = float(max(self.highest.max(), -self.lowest.min()))
        is_max_rating = ratings == self.highest.repeat(self.by_rater.lengths)
        self.favorites = self.by_rater.only(is_max_rating)
        # Upper bound on each rater's ratings, excluding their top-rated movies.
        self.second = np.maximum.reduceat(np.where(is_max_rating, 0, ratings), starts)
        self.by_movie = self.by_rater.transposed()
        # Reusable scratch buffer, so the per-user cost doesn't grow with the number of movies.
        self.per_movie = np.empty(len(self.movie_ids))

    def reach(self, weights: np.ndarray) -> np.ndarray:
        """Return each rater's maximum weighted rating."""
        max_scores = weights * self.highest
        return (
            np.maximum(max_scores, weights * self.lowest)
            if weights.min() < 0
            else max_scores
        )


class _TopMovieSelector:
    """Selects one user's top-k unseen movies in a block, using bounds to skip most ratings."""

    def __init__(
        self, block: _RaterBlock, weights: np.ndarray, is_seen: np.ndarray, k: int
    ):
        self.block = block
        self.weights = weights
        self.is_seen = is_seen
        self.k = k
        self.reach = block.reach(weights)

    def best(self, floor: float) -> tuple:
        """Return (movies, scores, source raters, ratings) for the top k scoring at least ``floor``."""
        floor = self._raised(floor)
        by_rater = self.block.by_rater
        raters = np.flatnonzero(self.reach >= floor - SCORE_STEP)
        raters = raters[self.weights[raters] != 0]
        can_only_tie = round_scores(self.reach[raters]) <= floor
        # The more ratings the tied raters have, the sooner a scan by movie finds k results.
        n_tied = by_rater.lengths[raters[can_only_tie]].sum()
        n_total = by_rater.starts[-1]
        if n_tied * n_tied > _SCAN_COST * self.k * n_total:
            return self._with_ties(floor, raters[~can_only_tie], raters[can_only_tie])
        return self._read(floor, by_rater, raters)

    def _raised(self, floor: float) -> float:
        """Tighten ``floor`` to a score that ``k`` movies reach, probing the best raters' top movies."""
        n_raters = _PROBE
        while (cutoff := arrays.kth_largest(self.reach, n_raters)) > floor:
            above = np.flatnonzero(self.reach > cutoff)
            tied = np.flatnonzero(self.reach == cutoff)
            raters = np.concatenate([above, tied])[:n_raters]
            _, scores, *_ = self._read(floor, self.block.favorites, raters)
            if len(scores) == self.k:
                return scores[-1]
            n_raters *= 4
        return floor

    def _with_ties(self, floor: float, above: np.ndarray, tied: np.ndarray) -> tuple:
        """Scan the tied raters' ratings in movie order, stopping early since smaller ids win ties."""
        by_movie = self.block.by_movie
        top_k = self._read(floor, self.block.by_rater, above)
        is_tied = np.zeros(by_movie.width, bool)
        n_movies = 0
        is_tied[tied] = True
        while True:
            start = by_movie.starts[n_movies]
            chunk_end = np.searchsorted(by_movie.starts, start + arrays.SLICE)
            n_movies = min(3 * max(n_movies, self.k), chunk_end, len(self.is_seen))
            raters = by_movie.columns[start : by_movie.starts[n_movies]]
            indices = start + np.flatnonzero(is_tied.take(raters))
            movie = np.searchsorted(by_movie.starts, indices, "right") - 1
            tied_ratings = by_movie.columns[indices], movie, by_movie.values[indices]
            movie, score, *_ = top_k = self._extended(floor, top_k, tied_ratings)
            n_final = np.count_nonzero((score > floor) | (movie < n_movies))
            if n_final == self.k or n_movies == len(self.is_seen):
                return top_k

    def _read(self, floor: float, rows: SparseRows, raters: np.ndarray) -> tuple:
        """Scan the given raters' rows in chunks and return the top-k movies."""
        lengths, chunks = rows.lengths[raters], [raters]
        if lengths.sum() > arrays.SLICE:
            chunks = [raters[indices] for indices in arrays.batch_row_indices(lengths)]
        top_k = self._ranked(floor, *rows.take(chunks[0], chunks[0]))
        for chunk in chunks[1:]:
            top_k = self._extended(floor, top_k, rows.take(chunk, chunk))
        return top_k

    def _extended(self, floor: float, top_k: tuple, ratings: tuple) -> tuple:
        """Merge additional ratings into an existing top-k result."""
        movie, _, rater, rating = top_k
        return self._ranked(
            floor, *map(np.concatenate, zip((rater, movie, rating), ratings))
        )

    def _ranked(
        self, floor: float, rater: np.ndarray, movie: np.ndarray, rating: np.ndarray
    ):
        """Score the given ratings and return the top-k distinct unseen movies."""
        candidates = np.flatnonzero(self.weights[rater] * rating >= floor - SCORE_STEP)
        rater = rater[candidates]
        movie = movie[candidates]
        rating = rating[candidates]
        score = round_scores(self.weights[rater] * rating)
        max_scores = self.block.per_movie
        max_scores[movie] = floor
        eligible = np.flatnonzero((score != 0) & ~self.is_seen[movie])
        np.maximum.at(max_scores, movie[eligible], score[eligible])
        best_idx = eligible[score[eligible] == max_scores[movie[eligible]]]
        sorted_idx = best_idx[
            np.lexsort((rater[best_idx], movie[best_idx], -score[best_idx]))
        ]
        top = sorted_idx[np.diff(movie[sorted_idx], prepend=-1) != 0][: self.k]
        return movie[top], score[top], rater[top], rating[top]


class _UserBatch:
    """A batch of users, indexed from 0, and their dot products with every rater in a block.

    Once a user has a score threshold, few raters can still meet it. These candidates are ranked
    for all users in one vectorized pass.
    """

    def __init__(
        self,
        spec: SearchSpec,
        block: _RaterBlock,
        dots: np.ndarray,
        norms: np.ndarray,
        seen: tuple,
    ):
        self.goal = spec
        self.block = block
        self.dots = dots
        self.norms = norms
        self.is_seen = np.zeros((len(dots), len(block.movie_ids)), bool)
        self.is_seen[seen] = True

    def lists(self, floors: np.ndarray) -> Iterator[tuple]:
        """Yield the ``SEARCH_RESULT_SCHEMA`` columns, with user indices in place of query ids."""
        user, rater, heavy_users = self._contenders(floors)
        if len(user):
            yield self._described(*self._together(user, rater, floors[user]))
        if len(heavy_users):
            results = [self._alone(user, floors[user]) for user in heavy_users]
            yield self._described(*map(np.concatenate, zip(*results)))

    def _contenders(self, floors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the candidate user-rater pairs and, separately, users with too many candidates."""
        candidates = [
            raters[: _FEW_RATERS + 1].copy() for raters in self._screened(floors)
        ]
        counts = np.array(list(map(len, candidates)))
        user = np.arange(len(candidates)).repeat(counts)
        rater = np.concatenate(candidates)
        is_heavy = counts > _FEW_RATERS
        if self.goal.items == "movies":
            n_ratings = np.bincount(
                user, self.block.by_rater.lengths[rater], len(candidates)
            )
            is_heavy |= n_ratings > _SMALL_RATING_COUNT
        is_batched = ~is_heavy[user]
        return user[is_batched], rater[is_batched], np.flatnonzero(is_heavy)

    def _screened(self, floors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each user's candidate raters. Scores stay scaled by the user's norm to save a pass."""
        block = self.block
        dtype = self.dots.dtype
        k = self.goal.k
        rating_bounds, max_error = [1], _ROUNDINGS * float(np.finfo(dtype).eps)
        if self.goal.items == "movies":
            # A negative weight can only meet a positive threshold with a negative rating.
            rating_bounds = (
                [block.highest, block.lowest]
                if block.lowest.min() < 0
                else [block.highest]
            )
            max_error *= block.peak
            floors = np.where(floors > 0, floors, -np.inf)
        is_distance = self.goal.weighting == "distance"
        margin = SCORE_STEP + max_error
        scales = (
            rating_bounds
            if is_distance
            else [bound * block.inverse_norms for bound in rating_bounds]
        )
        for dots, norm, floor in zip(self.dots, self.norms.tolist(), floors.tolist()):
            weights = norm - dots * block.inverse_norms if is_distance else dots
            max_scores = reduce(np.maximum, (weights * scale for scale in scales))
            candidates = np.flatnonzero(max_scores >= (floor - margin) * norm)
            if self.goal.items == "raters" and len(candidates) > k:
                scores = max_scores[candidates]
                candidates = candidates[
                    scores >= np.partition(scores, -k)[-k] - 2 * margin * norm
                ]
            yield candidates

    def _together(
        self, user: np.ndarray, rater: np.ndarray, floors: np.ndarray
    ) -> tuple:
        """Rank the given pairs and return each user's top k as (user, item, score, rater, rating)."""
        weights = self.goal.weight(self._cosines(user, rater))
        by_rater = self.block.by_rater
        if self.goal.items == "raters":
            pair, item, rating = np.arange(len(user)), rater, np.ones(len(user))
        else:
            pair, item, rating = self._offers(user, rater, weights, floors - SCORE_STEP)
        user, score = user[pair], round_scores(weights[pair] * rating)
        top = np.flatnonzero(score >= floors[pair])
        # Downcast to enable radix sort. The sort is stable, so the smallest rater id wins ties.
        item_key, user_key = (_downcast(column[top]) for column in (item, user))
        top = top[np.lexsort((item_key, -score[top], user_key))]
        if self.goal.items == "movies":
            top = top[score[top] != 0]
            _, first_idx = np.unique(
                user[top] * by_rater.width + item[top], return_index=True
            )
            top = top[np.sort(first_idx)]
        top = top[arrays.rank_within_groups(user[top]) <= self.goal.k]
        return user[top], item[top], score[top], rater[pair[top]], rating[top]

    def _offers(self, user, rater, weights, min_scores) -> tuple:
        """Return (pair, movie, rating) for unseen movies that meet ``min_scores``, sorted by pair."""
        block, results = self.block, []
        needs_full_scan = (weights < 0) | (weights * block.second[rater] >= min_scores)
        for rows, mask in [
            (block.by_rater, needs_full_scan),
            (block.favorites, ~needs_full_scan),
        ]:
            pairs = np.flatnonzero(mask)
            for chunk in arrays.batch_row_indices(rows.lengths[rater[pairs]]):
                pair, movie, rating = rows.take(rater[pairs[chunk]], pairs[chunk])
                candidates = np.flatnonzero(weights[pair] * rating >= min_scores[pair])
                candidates = candidates[
                    ~self.is_seen[user[pair[candidates]], movie[candidates]]
                ]
                results.append(
                    (pair[candidates], movie[candidates], rating[candidates])
                )
        pair, movie, rating = map(np.concatenate, zip(*results))
        order = np.argsort(pair, kind="stable")
        return pair[order], movie[order], rating[order]

    def _alone(self, user: int, floor: float) -> tuple:
        """Search all raters for a single user, returning the same columns as ``_together``."""
        weights = self.goal.weight(self._cosines(user, slice(None)))
        k = self.goal.k
        if self.goal.items == "movies":
            top_k = _TopMovieSelector(self.block, weights, self.is_seen[user], k).best(
                floor
            )
        else:
            rater = arrays.top_k_indices(weights, k, floor)
            top_k = rater, round_scores(weights[rater]), rater, np.ones(len(rater))
        return np.full(len(top_k[0]), user), *top_k

    def _described(self, user, item, score, rater, rating) -> tuple:
        block = self.block
        item_ids = block.movie_ids if self.goal.items == "movies" else block.rater_ids
        ranking_cols = user, arrays.rank_within_groups(user), item_ids[item], score
        rater_cols = (
            block.rater_ids[rater],
            rating.astype(float),
            self._cosines(user, rater),
        )
        return *ranking_cols, *rater_cols, self._n_shared(user, rater)

    def _cosines(self, user: np.ndarray | int, rater: np.ndarray | slice) -> np.ndarray:
        return self.dots[user, rater] / (self.norms[user] * self.block.norms[rater])

    def _n_shared(self, user: np.ndarray, rater: np.ndarray) -> np.ndarray:
        """Count the co-rated movies of each user-rater pair."""
        by_rater = self.block.by_rater
        n_raters = self.dots.shape[1]
        unique_pairs, inverse = np.unique(user * n_raters + rater, return_inverse=True)
        (user, rater), counts = np.divmod(unique_pairs, n_raters), np.zeros_like(
            unique_pairs
        )
        lengths = by_rater.lengths[rater]
        for pairs in arrays.batch_row_indices(lengths):
            row_offset, movie, _ = by_rater.take(
                rater[pairs], user[pairs] * by_rater.width
            )
            starts = np.cumsum(lengths[pairs]) - lengths[pairs]
            counts[pairs] = np.add.reduceat(
                self.is_seen.take(row_offset + movie), starts, dtype=np.int32
            )
        return counts[inverse]


class _PopularMovieMatrix:
    """Dense movie-by-rater matrix for the frequently rated movies among ``query_movies``.

    A user's dot products read only the rows of movies they rated. Half-star ratings are doubled
    and stored as int8, and rows that the user rated equally are summed before multiplying.
    """

    def __init__(self, block: _RaterBlock, query_movies: np.ndarray):
        by_movie, self.peak = block.by_movie, block.peak
        self.kind = by_movie.values.dtype.type
        n_raters = by_movie.width
        # Up to ``self.run`` rows can be summed without overflowing int8.
        storage_dtype = self.kind
        self.scale = 1
        self.run = _DENSE_ROWS
        if self.kind is np.float32 and (
            rows_per_sum := int(np.iinfo(np.int8).max // (2 * self.peak))
        ):
            storage_dtype = np.int8
            self.scale = 2
            self.run = rows_per_sum
        n_rows = min(
            _MAX_DENSE_BYTES // (n_raters * np.dtype(storage_dtype).itemsize),
            _DENSE_ROWS,
        )
        popular = query_movies[
            np.argsort(-by_movie.lengths[query_movies], kind="stable")[:n_rows]
        ]
        self.movies = popular[by_movie.lengths[popular] > _MIN_DENSITY * n_raters]
        self.rows = dict(
            zip(
                self.movies.tolist(),
                np.zeros((len(self.movies), n_raters), storage_dtype),
            )
        )
        for movie, row in self.rows.items():
            raters, ratings = by_movie.row(movie)
            row[raters] = self.scale * ratings

    def write_dots(
        self, movies: np.ndarray, ratings: np.ndarray, out: np.ndarray
    ) -> None:
        """Write a user's dot products with every rater, over popular movies only, to ``out``."""
        rows_by_rating = defaultdict(list)
        max_abs_dot = 0.0
        for movie, rating in zip(movies.tolist(), (self.scale * ratings).tolist()):
            rows_by_rating[rating].append(self.rows[movie])
            max_abs_dot += abs(rating) * self.scale * self.peak
        acc_dtype = np.int16 if self.scale > 1 and max_abs_dot < 1 << 15 else self.kind
        dots = np.zeros(len(out), acc_dtype)
        for rating, rows in rows_by_rating.items():
            for start in range(0, len(rows), self.run):
                products = reduce(np.add, rows[start : start + self.run]).astype(
                    acc_dtype
                )
                products *= acc_dtype(rating)
                dots += products
        out[:] = dots
        out *= self.scale**-2


def _dot_products(
    users: SparseRows, block: _RaterBlock
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of user indices and their dot products with every rater.

    Popular movies are accumulated as dense rows, and the rest as sparse entries.
    """
    users = users.only(users.values != 0)
    by_movie = block.by_movie
    n_users = len(users.lengths)
    n_raters = by_movie.width
    popular = _PopularMovieMatrix(block, np.unique(users.columns))
    is_popular = np.isin(users.columns, popular.movies)
    popular_ratings = users.only(is_popular)
    rare_ratings = users.only(~is_popular)

    batch_size = np.clip(
        _GROUP_ENTRIES // max(n_raters, users.width), 1, _USER_BATCH_SIZE
    )
    buffer = np.empty((min(batch_size, n_users), n_raters), popular.kind)
    for start in range(0, n_users, batch_size):
        batch = np.arange(start, min(start + batch_size, n_users))
        dots = buffer[: len(batch)]
        for user, user_dots in zip(batch, dots):
            popular.write_dots(*popular_ratings.row(user), user_dots)
        row_offset, movie, rating = rare_ratings.take(
            batch, np.arange(len(batch)) * n_raters
        )
        lengths = by_movie.lengths[movie]
        for chunk in arrays.batch_row_indices(lengths):
            flat_idx, rater, products = by_movie.take(movie[chunk], row_offset[chunk])
            flat_idx += rater
            products *= rating[chunk].repeat(lengths[chunk])
            np.add.at(dots.reshape(-1), flat_idx, products)
        yield batch, dots


def _lossless_float_dtype(queries: pa.Table, raters: pa.Table) -> type:
    """Return float32 if it represents every dot product exactly (half-star ratings), else float64."""
    rating_cols = (pc.list_flatten(table["ratings"]) for table in (queries, raters))
    ratings = (chunk.to_numpy() for column in rating_cols for chunk in column.chunks)
    all_half_stars = all(
        np.array_equal(np.rint(2 * chunk), 2 * chunk) for chunk in ratings
    )
    max_scaled_dot = (
        4 * pc.max(queries["norm"]).as_py() * pc.max(raters["norm"]).as_py()
    )
    return (
        np.float32
        if all_half_stars and max_scaled_dot < 2 ** np.finfo(np.float32).nmant
        else np.float64
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def search_tile(spec: SearchSpec, queries: pa.Table, raters: pa.Table) -> pa.Table:
    """Return each query's top-k results from these raters, excluding scores below its ``floor``."""
    if not queries.num_rows or not raters.num_rows:
        return SEARCH_RESULT_SCHEMA.empty_table()
    return arrays.concat_to_table(
        list(_iter_tile_results(spec, queries, raters)), SEARCH_RESULT_SCHEMA
    )


def _iter_tile_results(
    spec: SearchSpec, queries: pa.Table, raters: pa.Table
) -> Iterator[tuple]:
    dtype = _lossless_float_dtype(queries, raters)
    block = _RaterBlock(raters, dtype)
    matched, movie = arrays.find_in_sorted(
        block.movie_ids, flatten_column(queries, "movie_ids")
    )
    lengths = np.bincount(
        parent_row_indices(queries, "ratings")[matched], minlength=queries.num_rows
    )
    ratings = flatten_column(queries, "ratings")[matched].astype(dtype)
    users = SparseRows(lengths, movie, ratings, len(block.movie_ids))
    query_ids, norms, floors = (
        queries[name].to_numpy() for name in ("query_id", "norm", "floor")
    )
    for rows, dots in _dot_products(users, block):
        batch = _UserBatch(
            spec, block, dots, norms[rows], users.take(rows, rows - rows[0])[:2]
        )
        for user, *columns in batch.lists(floors[rows]):
            yield query_ids[rows[user]], *columns
