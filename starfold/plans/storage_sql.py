"""DuckDB SQL equivalents of the audit, snapshot and publishing job outputs."""

from starfold import schemas

INTEGRITY_VIOLATIONS = """
WITH natural_keys AS (
    SELECT 'movies' AS table_name, count(*) AS n, count(k) AS filled, count(DISTINCT k) AS keys
    FROM (SELECT movie_id AS k FROM movies)
    UNION ALL SELECT 'movie_genres', count(*), count(k), count(DISTINCT k)
    FROM (SELECT movie_id || ' ' || genre AS k FROM movie_genres)
    UNION ALL SELECT 'app_users', count(*), count(k), count(DISTINCT k)
    FROM (SELECT lower(email) AS k FROM app_users)
    UNION ALL SELECT 'corpus_ratings', count(*), count(k), count(DISTINCT k)
    FROM (SELECT rater_id || ' ' || movie_id AS k FROM corpus_ratings)
    UNION ALL SELECT 'user_ratings', count(*), count(k), count(DISTINCT k)
    FROM (SELECT user_id || ' ' || movie_id AS k FROM user_ratings)),
faults AS (
    SELECT table_name, 'null_key' AS check_name, n - filled AS n_failed FROM natural_keys
    UNION ALL SELECT table_name, 'repeated_key', filled - keys FROM natural_keys
    UNION ALL SELECT 'movie_genres', 'unknown_movie', count(movie_id)
    FROM movie_genres ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'corpus_ratings', 'unknown_movie', count(movie_id)
    FROM corpus_ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'user_ratings', 'unknown_movie', count(movie_id)
    FROM user_ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'user_ratings', 'unknown_user', count(user_id)
    FROM user_ratings ANTI JOIN app_users USING (user_id))
SELECT faults.*, n AS n_rows FROM faults JOIN natural_keys USING (table_name)"""

COLUMN_PROFILES = "\nUNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
    count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct
FROM {table}"""
    for table, schema in schemas.STORED_TABLES.items()
    for column in schema.names
)

PUBLISHED_SIZES = """
SELECT unnest(['small', 'full']) AS variant, 'movies' AS file_kind, count(*) AS n_records,
    CAST(coalesce(sum(strlen(raw_line)), 0) AS BIGINT) AS n_bytes
FROM movie_lines
UNION ALL
SELECT unnest(['small', 'full']), 'links', count(*),
    CAST(coalesce(sum(strlen(raw_line)), 0) AS BIGINT)
FROM link_lines
UNION ALL
SELECT 'small', 'ratings', count(*), CAST(coalesce(sum(strlen(raw_line)), 0) AS BIGINT)
FROM rating_lines
UNION ALL
SELECT 'full', 'ratings', count(*), NULL FROM corpus_ratings"""


def _build_repair_query(
    table: str,
    source: str,
    id_col: str,
    key: str,
    is_complete: str,
    has_parent: str = "true",
) -> str:
    return f"""
    SELECT '{table}' AS table_name, {id_col} AS row_id,
        coalesce(fault, CASE WHEN {id_col} > earliest THEN 'repeat' END) AS action,
        CASE WHEN fault IS NULL THEN earliest END AS kept_id
    FROM (
        SELECT *, min({id_col}) OVER (PARTITION BY fault, {key}) AS earliest
        FROM (
            SELECT *, CASE WHEN NOT coalesce(movie_id IS NOT NULL AND {is_complete}, false)
                THEN 'incomplete' WHEN NOT coalesce({has_parent}, false) THEN 'orphan' END AS fault
            FROM {source}))"""


_ROW_RULES = [
    ("movies", "movies", "catalog_pos", "movie_id", "true"),
    (
        "movie_genres",
        "movie_genres",
        "genre_row_id",
        "movie_id, genre",
        "genre <> ''",
        "movie_id IN (SELECT movie_id FROM movies)",
    ),
    (
        "corpus_ratings",
        "corpus_ratings",
        "rating_id",
        "rater_id, movie_id",
        "rater_id IS NOT NULL AND isfinite(rating)",
    ),
    (
        "user_ratings",
        "user_ratings LEFT JOIN owners USING (user_id)",
        "rating_id",
        "survivor, movie_id",
        "user_id IS NOT NULL AND isfinite(rating)",
        "survivor IS NOT NULL",
    ),
]

REPAIRED_ROWS = f"""
WITH owners AS (
    SELECT user_id, CASE WHEN regexp_matches(email, '[^[:space:]]') THEN first_value(user_id) OVER (
        PARTITION BY lower(email) ORDER BY email <> lower(email), user_id) ELSE user_id END survivor
    FROM app_users),
removed AS (
    FROM ({" UNION ALL ".join(_build_repair_query(*rule) for rule in _ROW_RULES)}) WHERE action IS NOT NULL)
FROM removed
UNION ALL
SELECT 'app_users', user_id, 'merged', survivor FROM owners WHERE survivor <> user_id
UNION ALL
SELECT 'user_ratings', rating_id, 'moved', survivor FROM user_ratings JOIN owners USING (user_id)
WHERE survivor <> user_id
    AND rating_id NOT IN (SELECT row_id FROM removed WHERE table_name = 'user_ratings')"""
