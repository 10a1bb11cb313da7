"""DuckDB reference queries for the reports."""

from starfold.plans.common_sql import (
    CATALOG_CTE,
    CORPUS_CTE,
    COUNTED_EVENTS_CTE,
    GENRES_CTE,
    MOVIE_MEANS_CTE,
    USER_RATINGS_CTE,
    STORED_ENTRIES_CTE,
    row_number,
)

MEAN_RATING_ORDER = "round(mean_rating, 9) DESC, movie_id"

MOVIE_STATS = f"""
WITH {CORPUS_CTE}, {MOVIE_MEANS_CTE}, {CATALOG_CTE}
SELECT movie_id, movie_name, catalog_pos IS NOT NULL AS in_catalog, n_ratings, mean_rating
FROM means LEFT JOIN titles USING (movie_id)"""

TOP_RATED_MOVIES = f"""
WITH {CORPUS_CTE}, {MOVIE_MEANS_CTE}, {CATALOG_CTE}
SELECT movie_id, movie_name, mean_rating, n_ratings, {row_number("", MEAN_RATING_ORDER)} AS list_rank
FROM means JOIN titles USING (movie_id) WHERE n_ratings > 150 QUALIFY list_rank <= 3"""

TOP_RATED_PER_GENRE = f"""
WITH {CORPUS_CTE}, {MOVIE_MEANS_CTE}, {CATALOG_CTE}, {GENRES_CTE}
SELECT genre, movie_id, movie_name, mean_rating, n_ratings, {row_number("genre", MEAN_RATING_ORDER)} AS list_rank
FROM means JOIN titles USING (movie_id) JOIN genres USING (movie_id)
WHERE n_ratings > 150 QUALIFY list_rank <= 3"""

GENRE_TRENDS = f"""
WITH {CORPUS_CTE}, {GENRES_CTE},
dated AS (
    SELECT *, CAST(year(make_timestamp(epoch_seconds * 1000000)) AS INTEGER) AS rating_year
    FROM corpus WHERE epoch_seconds >= 0 AND epoch_seconds < epoch(TIMESTAMP '2100-01-01')),
yearly AS (SELECT rating_year, count(*) AS in_year FROM dated GROUP BY 1)
SELECT coalesce(genre, '(no genres listed)') AS genre, rating_year, count(*) AS n_ratings,
    count(DISTINCT rater_id) AS n_raters, avg(rating) AS mean_rating,
    count(*) / any_value(in_year) AS year_share
FROM dated JOIN yearly USING (rating_year) LEFT JOIN genres USING (movie_id) GROUP BY 1, 2"""

USER_GENRE_TASTES = f"""
WITH {CORPUS_CTE}, {USER_RATINGS_CTE}, {GENRES_CTE},
usual AS (
    SELECT genre, avg(rating) AS corpus_mean FROM corpus JOIN genres USING (movie_id) GROUP BY 1)
SELECT user_id, genre, count(*) FILTER (rating <> 0) AS n_rated,
    count(*) FILTER (rating = 0) AS n_ignored, avg(nullif(rating, 0)) AS mean_rating,
    any_value(corpus_mean) AS corpus_mean
FROM own JOIN genres USING (movie_id) LEFT JOIN usual USING (genre) GROUP BY 1, 2"""

RECOMMENDATION_EXPOSURE = f"""
WITH {STORED_ENTRIES_CTE}, {CATALOG_CTE}, {CORPUS_CTE}, {MOVIE_MEANS_CTE}
SELECT movie_id, count(user_id) AS n_lists,
    count(user_id) / (SELECT nullif(count(DISTINCT user_id), 0) FROM entries) AS list_share,
    min(list_rank) AS best_rank, avg(score) AS mean_score,
    coalesce(any_value(n_ratings), 0) AS n_raters
FROM titles LEFT JOIN entries USING (movie_id) LEFT JOIN means USING (movie_id) GROUP BY 1"""

RECOMMENDATION_UPTAKE = f"""
WITH {STORED_ENTRIES_CTE}, {COUNTED_EVENTS_CTE},
responses AS (
    SELECT * FROM counted WHERE act <> 'clear'
    QUALIFY {row_number("user_id, movie_id", "ts, event_id")} = 1)
SELECT list_rank, count(*) AS n_entries, count(*) FILTER (act = 'set') AS n_rated,
    count(*) FILTER (act = 'ignore') AS n_ignored, avg(rating) FILTER (act = 'set') AS mean_rating
FROM entries LEFT JOIN responses USING (user_id, movie_id) GROUP BY 1"""

STORED_SCORE_ERROR = f"""
WITH {STORED_ENTRIES_CTE}, {USER_RATINGS_CTE}
SELECT count(*) AS n_pairs, count(DISTINCT user_id) AS n_users,
    sqrt(avg((score - rating) ^ 2)) AS rmse
FROM entries JOIN own USING (user_id, movie_id) WHERE rating <> 0"""
