"""Shared DuckDB SQL expressions and CTEs for the reference queries."""


def integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 64-bit integer, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
        f" THEN TRY_CAST(trim({expr}) AS BIGINT) END"
    )


def decimal(expr: str) -> str:
    """Return SQL that parses ``expr`` as a plain decimal number, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)? *')"
        f" THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


def stripped(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[[:space:]]+|[[:space:]]+$', '', 'g')"


def row_number(partition_by: str, order: str) -> str:
    """Return SQL for the 1-based row number within each window partition."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"CAST(row_number() OVER ({partition_clause} ORDER BY {order}) AS INTEGER)"


def split_lines_cte(table: str) -> str:
    """Build the ``<table>_split`` CTE: ``is_header`` and CSV fields ``f``, empty if misquoted."""
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'
    return f"""
{table}_split AS (
    SELECT line_no,
        raw_line = (SELECT arg_min(raw_line, line_no) FROM {table}) AS is_header,
        CASE WHEN regexp_full_match(raw_line || ',', '(?:{field_pattern},)+') THEN [
            CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(raw_line || ',', '{field_pattern},', 1)
        ] ELSE [] END AS f
    FROM {table})"""


def _deduplicated_ratings_cte(cte_name: str, table: str, id_col: str) -> str:
    return f"""
{cte_name} AS (
    SELECT * FROM {table}
    WHERE {id_col} IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
    QUALIFY row_number() OVER (PARTITION BY {id_col}, movie_id ORDER BY rating_id) = 1)"""


def entries_cte(results_table: str) -> str:
    """Build the ranked ``entries`` CTE from a table of user_id and single-encoded JSON result."""
    return f"""
members AS (
    SELECT user_id, {integer("m.key")} AS movie_id, TRY_CAST(m.value AS DOUBLE) AS score
    FROM (
        SELECT user_id,
            CASE WHEN json_valid(result) AND regexp_matches(result, '^[[:space:]]*[{{]')
                THEN result ELSE '{{}}' END AS result
        FROM {results_table}) r, json_each(r.result) m
    WHERE m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')),
entries AS (
    SELECT user_id, movie_id, max(score) AS score,
        {row_number("user_id", "max(score) DESC, movie_id")} AS list_rank
    FROM members WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id)"""


CORPUS_CTE = _deduplicated_ratings_cte("corpus", "corpus_ratings", "rater_id")
USER_RATINGS_CTE = _deduplicated_ratings_cte("own", "user_ratings", "user_id")

ACTIVE_RATERS_CTE = """
active AS (SELECT * FROM corpus QUALIFY count(*) OVER (PARTITION BY rater_id) > 25)"""

MOVIE_MEANS_CTE = """
means AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM corpus GROUP BY 1)"""

CATALOG_CTE = """
titles AS (
    SELECT * FROM movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY catalog_pos) = 1)"""

GENRES_CTE = """
genres AS (
    SELECT DISTINCT movie_id, genre FROM movie_genres WHERE movie_id IS NOT NULL AND genre <> '')"""

DECODED_RESULTS_CTE = """
decoded AS (
    SELECT user_id,
        CASE WHEN json_valid(recommendations) AND regexp_matches(recommendations, '^[[:space:]]*"')
            THEN json_extract_string(recommendations, '$') END AS result
    FROM app_users)"""

STORED_ENTRIES_CTE = f"{DECODED_RESULTS_CTE}, {entries_cte('decoded')}"

COUNTED_EVENTS_CTE = """
counted AS (
    SELECT DISTINCT event_id, ts, user_id, movie_id,
        CASE WHEN kind = 'ignore' THEN 'ignore' WHEN rating = 0 THEN 'clear' ELSE 'set' END AS act,
        CASE WHEN kind = 'ignore' THEN 0 ELSE rating END AS rating
    FROM feedback_events
    WHERE movie_id IS NOT NULL AND (kind = 'ignore' OR kind = 'rate' AND isfinite(rating)))"""

USER_COUNTS_CTE = """
user_counts AS (
    SELECT user_id, any_value(recommendations) IS NOT NULL AS has_result,
        count(movie_id) AS n_ratings, count(*) FILTER (rating = 0) AS n_ignored
    FROM app_users LEFT JOIN own USING (user_id) GROUP BY user_id)"""
