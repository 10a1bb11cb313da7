"""DuckDB reference queries for the scoring jobs, using brute-force pairwise comparison."""

from starfold.plans.accounts_sql import PROFILE_PAIRS_CTE
from starfold.plans.common_sql import (
    ACTIVE_RATERS_CTE,
    CORPUS_CTE,
    USER_RATINGS_CTE,
    USER_COUNTS_CTE,
    row_number,
)
from starfold.plans.imports_sql import RATING_LINES_CTE


def cosines_cte(ratings_table: str) -> str:
    """Build the ``cosines`` CTE, comparing each user in ``ratings_table`` to each active rater."""
    return f"""{ACTIVE_RATERS_CTE},
user_norms AS (
    SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM {ratings_table} GROUP BY 1 HAVING norm > 0),
rater_norms AS (
    SELECT rater_id, sqrt(sum(rating * rating)) AS norm FROM active GROUP BY 1 HAVING norm > 0),
dots AS (
    SELECT user_id, rater_id, sum(u.rating * a.rating) AS dot, count(*) AS n_shared
    FROM {ratings_table} u JOIN active a USING (movie_id) GROUP BY 1, 2),
cosines AS (
    SELECT user_id, rater_id, coalesce(n_shared, 0) AS n_shared,
        coalesce(dot, 0) / (u.norm * r.norm) AS cosine
    FROM user_norms u CROSS JOIN rater_norms r LEFT JOIN dots USING (user_id, rater_id))"""


def lists(ratings_table: str, weight_expr: str = "1 - cosine", k: int = 100) -> str:
    """Build a query for the top ``k`` unseen movies by weighted rating. Requires ``cosines``."""
    return f"""
SELECT user_id, movie_id, score, {row_number("user_id", "score DESC, movie_id")} AS list_rank
FROM (
    SELECT user_id, movie_id, max(nullif(round(({weight_expr}) * rating, 9), 0)) AS score
    FROM cosines JOIN active USING (rater_id) GROUP BY 1, 2)
ANTI JOIN {ratings_table} USING (user_id, movie_id)
WHERE score IS NOT NULL QUALIFY list_rank <= {k}"""


DUE_USERS_CTE = f"""{USER_COUNTS_CTE},
due AS (SELECT user_id FROM user_counts WHERE NOT has_result AND n_ratings >= 10),
asking AS (SELECT * FROM own SEMI JOIN due USING (user_id))"""

_ALL_USER_COSINES_CTE = f"{CORPUS_CTE}, {USER_RATINGS_CTE}, {cosines_cte('own')}"
_DUE_USER_COSINES_CTE = (
    f"{CORPUS_CTE}, {USER_RATINGS_CTE}, {DUE_USERS_CTE}, {cosines_cte('asking')}"
)

DISTANCE_RECOMMENDATIONS = f"WITH {_ALL_USER_COSINES_CTE} {lists('own')}"

SIMILARITY_RECOMMENDATIONS = f"WITH {_ALL_USER_COSINES_CTE} {lists('own', 'cosine')}"

DUE_USER_RECOMMENDATIONS = f"WITH {_DUE_USER_COSINES_CTE} {lists('asking')}"

EXPLAINED_RECOMMENDATIONS = f"""
WITH {_DUE_USER_COSINES_CTE}, best AS ({lists("asking", k=25)})
SELECT user_id, movie_id, list_rank, score, rater_id, rating, 1 - cosine AS weight, n_shared
FROM best JOIN active USING (movie_id) JOIN cosines USING (user_id, rater_id)
WHERE round((1 - cosine) * rating, 9) = score
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rater_id) = 1"""

PROFILE_RECOMMENDATIONS = f"""
WITH {RATING_LINES_CTE}, {PROFILE_PAIRS_CTE},
corpus AS (
    SELECT * FROM rating_statuses
    WHERE status <> 'header'
        AND rater_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rater_id, movie_id ORDER BY line_no) = 1),
asking AS (
    SELECT fetch_id AS user_id, movie_id, arg_min(rating, pair_no) AS rating
    FROM profile_pairs GROUP BY 1, 2),
{cosines_cte("asking")}, best AS ({lists("asking")})
SELECT fetch_id, p.user_id, movie_id, score, list_rank
FROM best JOIN profiles p ON p.fetch_id = best.user_id"""

TOP_WEIGHTED_RATERS = f"""
WITH {_ALL_USER_COSINES_CTE}
SELECT user_id, rater_id, n_shared, round(c.cosine, 9) AS cosine,
    round(1 - c.cosine, 9) AS weight, {row_number("user_id", "weight DESC, rater_id")} AS list_rank
FROM cosines c QUALIFY list_rank <= 100"""

NEAREST_RATERS = f"""
WITH {_ALL_USER_COSINES_CTE}
SELECT *, {row_number("user_id", "cosine DESC, rater_id")} AS list_rank
FROM (SELECT * REPLACE (round(cosine, 9) AS cosine) FROM cosines)
WHERE cosine > 0 QUALIFY list_rank <= 20"""

NEIGHBOR_MEAN_RECOMMENDATIONS = f"""
WITH {CORPUS_CTE}, {USER_RATINGS_CTE}, neighbors AS ({NEAREST_RATERS}),
scores AS (
    SELECT user_id, movie_id, round(sum(cosine * rating) / sum(cosine), 9) AS score,
        count(*) AS n_neighbors
    FROM neighbors JOIN corpus USING (rater_id) GROUP BY 1, 2 HAVING n_neighbors >= 2)
SELECT *, {row_number("user_id", "score DESC, movie_id")} AS list_rank
FROM scores ANTI JOIN own USING (user_id, movie_id) QUALIFY list_rank <= 100"""

RATER_VECTORS = f"""
WITH {CORPUS_CTE}
SELECT rater_id, count(*) AS n_ratings, list(movie_id ORDER BY movie_id) AS movie_ids,
    list(rating ORDER BY movie_id) AS ratings, sqrt(sum(rating * rating)) AS norm,
    (SELECT max(movie_id) + 1 FROM corpus) AS vector_size
FROM corpus GROUP BY 1 HAVING n_ratings > 25"""

MOVIE_COSINES = f"""
WITH {CORPUS_CTE}, {ACTIVE_RATERS_CTE},
norms AS (
    SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM active GROUP BY 1 HAVING norm > 0),
dots AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.rating * b.rating) AS dot,
        count(*) AS n_shared
    FROM active a JOIN active b ON a.rater_id = b.rater_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2)
SELECT d.movie_id, similar_movie_id, round(dot / (a.norm * b.norm), 9) AS cosine, n_shared
FROM dots d JOIN norms a ON a.movie_id = d.movie_id JOIN norms b ON b.movie_id = similar_movie_id"""

SIMILAR_MOVIES = f"""
SELECT *, {row_number("movie_id", "cosine DESC, similar_movie_id")} AS list_rank
FROM ({MOVIE_COSINES}) WHERE cosine > 0 QUALIFY list_rank <= 20"""

SIMILAR_MOVIE_RECOMMENDATIONS = f"""
WITH {USER_RATINGS_CTE}, alike AS ({SIMILAR_MOVIES}),
scores AS (
    SELECT user_id, similar_movie_id AS movie_id, round(sum(rating * cosine), 10) AS score,
        count(*) AS n_sources
    FROM own JOIN alike USING (movie_id) WHERE rating <> 0 GROUP BY 1, 2)
SELECT *, {row_number("user_id", "score DESC, movie_id")} AS list_rank
FROM scores ANTI JOIN own USING (user_id, movie_id) QUALIFY list_rank <= 100"""
