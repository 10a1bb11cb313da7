"""DuckDB SQL for the expected final state of the streaming jobs once all rows have arrived."""

from starfold.plans.accounts_sql import PROFILE_PAIRS_CTE
from starfold.plans.common_sql import (
    CORPUS_CTE,
    COUNTED_EVENTS_CTE,
    MOVIE_MEANS_CTE,
    USER_COUNTS_CTE,
    entries_cte,
    row_number,
    stripped,
)
from starfold.plans.feedback_sql import replay_events_cte
from starfold.plans.imports_sql import RATING_LINES_CTE
from starfold.plans.reports_sql import MEAN_RATING_ORDER
from starfold.plans.scoring_sql import PROFILE_RECOMMENDATIONS
from starfold.plans.serving_sql import LATEST_POSTS_CTE

DAILY_FEEDBACK = f"""
WITH {COUNTED_EVENTS_CTE}
SELECT CAST(ts AS DATE) AS event_day, movie_id, count(*) FILTER (act = 'set') AS n_rated,
    count(*) FILTER (act = 'clear') AS n_cleared, count(*) FILTER (act = 'ignore') AS n_ignored,
    avg(rating) FILTER (act = 'set') AS mean_rating
FROM counted GROUP BY 1, 2"""

RATING_SESSIONS = f"""
WITH {COUNTED_EVENTS_CTE},
pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS is_start
    FROM counted),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
    FROM pauses)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
    count(DISTINCT movie_id) AS n_movies, count(*) FILTER (act = 'ignore') AS n_ignored
FROM numbered GROUP BY user_id, sitting"""

SCORING_QUEUE = f"""
WITH RECURSIVE {replay_events_cte("event_id")}, {USER_COUNTS_CTE},
held AS (
    SELECT user_id, event_id, ts, n_ratings AS n_start,
        n_ratings + sum(CASE change_kind WHEN 'insert' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_id) AS n_held
    FROM history JOIN user_counts USING (user_id) WHERE NOT has_result AND n_ratings < 10)
SELECT * EXCLUDE (n_held) FROM held WHERE n_held >= 10 QUALIFY {row_number("user_id", "event_id")} = 1"""

IMPORTED_RATINGS = f"WITH {RATING_LINES_CTE} SELECT * FROM new_ratings"

MOVIE_TOTALS = f"""
WITH {CORPUS_CTE}, {MOVIE_MEANS_CTE},
chart AS (
    SELECT movie_id, {row_number("", MEAN_RATING_ORDER)} AS top_rank FROM means
    WHERE n_ratings > 150 QUALIFY top_rank <= 3)
SELECT * FROM means LEFT JOIN chart USING (movie_id)"""

POSTED_RESULTS = f"""
WITH {LATEST_POSTS_CTE}, {entries_cte("latest_posts")},
listed AS (
    SELECT user_id, list(movie_id ORDER BY list_rank) AS movie_ids,
        list(score ORDER BY list_rank) AS scores
    FROM entries GROUP BY 1)
SELECT user_id, post_id, coalesce(movie_ids, []) AS movie_ids, coalesce(scores, []) AS scores
FROM latest_posts LEFT JOIN listed USING (user_id)"""

LATEST_PROFILE_RECOMMENDATIONS = f"""
WITH {PROFILE_PAIRS_CTE}
SELECT user_id, movie_id, fetch_id, score, list_rank FROM ({PROFILE_RECOMMENDATIONS})
WHERE fetch_id IN (SELECT max(fetch_id) FROM profiles GROUP BY user_id)"""

SIGNUP_OUTCOMES = f"""
SELECT request_id, lower(email) AS email_key,
    CASE WHEN coalesce({stripped("email")}, '') = '' THEN 'blank'
        WHEN EXISTS (SELECT 1 FROM app_users u WHERE lower(u.email) = lower(r.email)) THEN 'taken'
        WHEN request_id > min(request_id) OVER (PARTITION BY lower(email)) THEN 'repeat'
        ELSE 'created' END AS outcome
FROM (SELECT DISTINCT * FROM account_requests WHERE kind = 'signup') r"""
