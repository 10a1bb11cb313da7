"""DuckDB reference queries for the validation and import jobs."""

from starfold.plans.common_sql import (
    CORPUS_CTE,
    USER_RATINGS_CTE,
    decimal,
    integer,
    split_lines_cte,
    stripped,
)

_MOVIE_LINES_CTE = f"""{split_lines_cte("movie_lines")},
movie_titles AS (
    SELECT *, {integer("f[1]")} AS id, {stripped("f[2]")} AS title,
        CASE WHEN title LIKE '"%' THEN title[2:-2] ELSE title END AS bare
    FROM movie_lines_split),
movie_statuses AS (
    SELECT *, left(bare, -7) AS name, {integer("right(left(bare, -1), 4)")} AS yr,
        CASE WHEN is_header THEN 'header' WHEN len(f) < 3 THEN 'bad_fields'
            WHEN id IS NULL THEN 'bad_id' WHEN yr IS NULL THEN 'bad_year' ELSE 'ok' END AS status
    FROM movie_titles),
good_movies AS (
    SELECT line_no, id AS movie_id, name AS movie_name, CAST(yr AS INTEGER) AS release_year,
        nullif(f[3], '') AS genres
    FROM movie_statuses WHERE status = 'ok')"""

_MERGED_MOVIES_CTE = f"""{_MOVIE_LINES_CTE},
new_movies AS (
    SELECT * FROM good_movies ANTI JOIN movies USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1),
merged_movies AS (
    SELECT *, false AS is_new FROM movies
    UNION ALL
    SELECT row_number() OVER (ORDER BY line_no)
        + (SELECT coalesce(max(catalog_pos), 0) FROM movies),
        movie_id, movie_name, release_year, NULL, NULL, true
    FROM new_movies),
merged_genres AS (
    SELECT movie_id, genre, count(*) FILTER (NOT is_new) AS n_stored,
        count(*) FILTER (is_new) AS n_added
    FROM (
        SELECT movie_id, genre, false AS is_new FROM movie_genres
        UNION ALL
        SELECT movie_id, unnest(string_split(genres, '|')), true FROM new_movies
        WHERE split_part(genres, '|', 1) <> '(no genres listed)')
    WHERE movie_id IS NOT NULL AND genre <> '' GROUP BY movie_id, genre)"""

RATING_LINES_CTE = f"""{split_lines_cte("rating_lines")},
rating_statuses AS (
    SELECT line_no, {integer("f[1]")} AS rater_id, {integer("f[2]")} AS movie_id,
        {decimal("f[3]")} AS rating, {integer("f[4]")} AS epoch_seconds,
        CASE WHEN is_header THEN 'header' WHEN len(f) < 4 THEN 'bad_fields'
            WHEN rater_id IS NULL OR movie_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL THEN 'bad_rating' WHEN epoch_seconds IS NULL THEN 'bad_time'
            ELSE 'ok' END AS status
    FROM rating_lines_split),
good_ratings AS (SELECT * EXCLUDE (status) FROM rating_statuses WHERE status = 'ok'),
new_ratings AS (
    SELECT rater_id, movie_id, rating, epoch_seconds, line_no
    FROM good_ratings ANTI JOIN corpus_ratings USING (rater_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY rater_id, movie_id ORDER BY line_no) = 1),
merged_ratings AS (
    SELECT rater_id, movie_id, CASE WHEN isfinite(rating) THEN rating END AS rating,
        epoch_seconds, false AS is_new
    FROM corpus_ratings WHERE rater_id IS NOT NULL AND movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rater_id, movie_id ORDER BY rating_id) = 1
    UNION ALL
    SELECT rater_id, movie_id, rating, epoch_seconds, true FROM new_ratings)"""


def _links_cte(catalog: str) -> str:
    return f"""{split_lines_cte("link_lines")},
link_statuses AS (
    SELECT *, {integer("f[1]")} AS id,
        CASE WHEN is_header THEN 'header' WHEN len(f) <> 3 THEN 'bad_fields'
            WHEN id IS NULL THEN 'bad_id' END AS fault
    FROM link_lines_split),
links AS (
    SELECT line_no, id AS movie_id, nullif(f[2], '') AS imdb_id, nullif(f[3], '') AS tmdb_id,
        CASE WHEN NOT EXISTS (SELECT 1 FROM {catalog} m WHERE m.movie_id = id) THEN 'unknown_movie'
            WHEN line_no < max(line_no) OVER (PARTITION BY id) THEN 'superseded'
            ELSE 'ok' END AS status
    FROM link_statuses WHERE fault IS NULL),
linked AS (
    SELECT m.* REPLACE (
            CASE WHEN status = 'ok' THEN l.imdb_id ELSE m.imdb_id END AS imdb_id,
            CASE WHEN status = 'ok' THEN l.tmdb_id ELSE m.tmdb_id END AS tmdb_id),
        status IS NOT NULL AS link_applied
    FROM (
        SELECT *, catalog_pos = min(catalog_pos) OVER (PARTITION BY movie_id) AS is_first
        FROM {catalog}) m
    LEFT JOIN links l ON l.movie_id = m.movie_id AND is_first AND status = 'ok')"""


CHECKED_MOVIE_LINES = f"""
WITH {_MOVIE_LINES_CTE}
SELECT line_no, status, movie_id, movie_name, release_year, genres
FROM movie_statuses LEFT JOIN good_movies USING (line_no)"""

CHECKED_RATING_LINES = f"""
WITH {RATING_LINES_CTE}
SELECT line_no, status, g.* EXCLUDE (line_no),
    CASE WHEN g.epoch_seconds >= 0 AND g.epoch_seconds < epoch(TIMESTAMP '2100-01-01')
        THEN make_timestamp(g.epoch_seconds * 1000000) END AS rated_at
FROM rating_statuses LEFT JOIN good_ratings g USING (line_no)"""

CHECKED_LINK_LINES = f"""
WITH {_links_cte("movies")}
SELECT line_no, coalesce(fault, status) AS status, movie_id, imdb_id, tmdb_id
FROM link_statuses LEFT JOIN links USING (line_no)"""

TITLES_WITHOUT_YEAR = f"""
WITH {_MOVIE_LINES_CTE}
SELECT line_no, id AS movie_id, title FROM movie_titles
WHERE NOT is_header AND len(f) >= 2 AND title NOT LIKE '%)'"""

MERGED_CATALOG = f"WITH {_MERGED_MOVIES_CTE} SELECT * FROM merged_movies"

MERGED_GENRES = f"WITH {_MERGED_MOVIES_CTE} SELECT * FROM merged_genres"

LINKED_CATALOG = f"WITH {_links_cte('movies')} SELECT * EXCLUDE (is_first) FROM linked"

MERGED_RATINGS = f"WITH {RATING_LINES_CTE} SELECT * FROM merged_ratings"

DROPPED_RATINGS = f"""
WITH {RATING_LINES_CTE}
SELECT line_no, rater_id, movie_id, g.rating AS dropped_rating, k.rating AS kept_rating,
    CASE WHEN is_new THEN 'file' ELSE 'stored' END AS kept_from,
    g.epoch_seconds > k.epoch_seconds AS is_newer
FROM good_ratings g JOIN merged_ratings k USING (rater_id, movie_id)
WHERE g.rating IS DISTINCT FROM k.rating"""

CATALOG_GAPS = f"""
WITH {_MERGED_MOVIES_CTE}, {CORPUS_CTE}, {USER_RATINGS_CTE}
SELECT movie_id, count(rater_id) AS n_raters, count(user_id) AS n_users, min(line_no) AS line_no
FROM (FROM corpus UNION ALL BY NAME FROM own)
ANTI JOIN movies USING (movie_id) LEFT JOIN new_movies USING (movie_id) GROUP BY 1"""

LOADED_RELEASE = f"""
WITH {_MERGED_MOVIES_CTE}, {_links_cte("merged_movies")}, {RATING_LINES_CTE}
SELECT movie_id, catalog_pos, movie_name, release_year, imdb_id, tmdb_id, is_new,
    (SELECT count(*) FROM merged_genres g WHERE g.movie_id = m.movie_id) AS n_genres,
    (SELECT count(*) FROM merged_ratings r WHERE r.movie_id = m.movie_id) AS n_raters,
    (SELECT count(*) FROM new_ratings r WHERE r.movie_id = m.movie_id) AS n_added
FROM linked m WHERE is_first AND movie_id IS NOT NULL"""
