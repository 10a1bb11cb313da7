"""DuckDB reference queries for the serving jobs."""

from starfold.plans.common_sql import (
    CATALOG_CTE,
    CORPUS_CTE,
    DECODED_RESULTS_CTE,
    MOVIE_MEANS_CTE,
    USER_RATINGS_CTE,
    STORED_ENTRIES_CTE,
    USER_COUNTS_CTE,
    entries_cte,
    row_number,
)
from starfold.plans.feedback_sql import RATINGS_AFTER_FEEDBACK
from starfold.plans.scoring_sql import DUE_USERS_CTE, cosines_cte, lists

LATEST_POSTS_CTE = f"""
latest_posts AS (
    SELECT user_id, post_id, CAST(doc -> 'recommendations' AS VARCHAR) AS result
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM result_posts)
    SEMI JOIN app_users USING (user_id)
    WHERE list_contains(json_keys(doc), 'recommendations')
    QUALIFY {row_number("user_id", "ts DESC, post_id DESC")} = 1)"""

RESULTS_AFTER_POSTS = f"""
WITH {LATEST_POSTS_CTE}, {DECODED_RESULTS_CTE},
results AS (
    SELECT user_id, result FROM latest_posts
    UNION ALL SELECT user_id, result FROM decoded ANTI JOIN latest_posts USING (user_id)),
{entries_cte("results")}
SELECT entries.*, post_id FROM entries LEFT JOIN latest_posts USING (user_id)"""

DECODED_RESULTS = f"WITH {STORED_ENTRIES_CTE} SELECT * FROM entries"

RECOMMENDATION_PAGES = f"""
WITH {STORED_ENTRIES_CTE}, {CATALOG_CTE}
SELECT user_id, movie_id, {row_number("user_id", "list_rank")} AS slot, score, movie_name,
    '/title/tt' || imdb_id AS link_path
FROM entries JOIN titles USING (movie_id) ANTI JOIN user_ratings USING (user_id, movie_id)
QUALIFY slot <= 25"""

PAGES_AFTER_FEEDBACK = f"""
WITH own AS ({RATINGS_AFTER_FEEDBACK}), {CORPUS_CTE}, {DUE_USERS_CTE}, {cosines_cte("asking")},
{STORED_ENTRIES_CTE}, {CATALOG_CTE},
results AS (
    SELECT *, false AS is_fresh FROM entries UNION ALL SELECT *, true FROM ({lists("asking")}))
SELECT user_id, movie_id, {row_number("user_id", "list_rank")} AS slot, score, movie_name, is_fresh
FROM results JOIN titles USING (movie_id) ANTI JOIN own USING (user_id, movie_id)
QUALIFY slot <= 25"""

COLD_START_PAGES = f"""
WITH {CORPUS_CTE}, {USER_RATINGS_CTE}, {USER_COUNTS_CTE}, {MOVIE_MEANS_CTE}
SELECT user_id, movie_id, {row_number("user_id", "round(mean_rating, 9) DESC, movie_id")} AS slot,
    mean_rating
FROM user_counts u CROSS JOIN means m
SEMI JOIN movies USING (movie_id) ANTI JOIN own USING (user_id, movie_id)
WHERE NOT has_result AND u.n_ratings < 10 AND m.n_ratings > 150 QUALIFY slot <= 25"""

REMAINING_RECOMMENDATION_COUNTS = f"""
WITH {STORED_ENTRIES_CTE},
marked AS (
    SELECT user_id,
        CASE WHEN EXISTS (
                SELECT 1 FROM user_ratings r WHERE r.user_id = e.user_id AND r.movie_id = e.movie_id
            ) THEN 'seen'
            WHEN EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = e.movie_id) THEN 'showable'
            ELSE 'unknown' END AS fate
    FROM entries e)
SELECT user_id, count(fate) AS n_entries, count(*) FILTER (fate = 'seen') AS n_seen,
    count(*) FILTER (fate = 'unknown') AS n_unknown,
    count(*) FILTER (fate = 'showable') AS n_showable, n_showable < 25 AS needs_rescore
FROM app_users LEFT JOIN marked USING (user_id) WHERE recommendations IS NOT NULL GROUP BY 1"""

RESCORED_RECOMMENDATIONS = f"""
WITH {CORPUS_CTE}, {USER_RATINGS_CTE},
asking AS (
    SELECT * FROM own SEMI JOIN (FROM ({REMAINING_RECOMMENDATION_COUNTS}) WHERE needs_rescore) USING (user_id)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 10),
{cosines_cte("asking")} {lists("asking")}"""
