"""DuckDB reference queries for the account and profile jobs."""

from starfold.plans.common_sql import (
    USER_RATINGS_CTE,
    USER_COUNTS_CTE,
    decimal,
    integer,
    stripped,
)

PROFILE_PAIRS_CTE = f"""
profiles AS (
    SELECT fetch_id, TRY_CAST(doc ->> 'id' AS BIGINT) AS user_id,
        json_extract(doc, '$.ratings[*]') AS pairs
    FROM (SELECT fetch_id, CASE WHEN json_valid(body) THEN body END AS doc FROM profile_docs)
    WHERE json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') AND user_id IS NOT NULL),
profile_pairs AS (
    SELECT fetch_id, CAST(pair_no AS INTEGER) AS pair_no, user_id,
        {integer("(pair ->> 0)")} AS movie_id, {decimal("(pair ->> 1)")} AS rating
    FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS pair_no FROM profiles)
    WHERE json_array_length(pair) = 2 AND movie_id IS NOT NULL AND rating IS NOT NULL
        AND json_type(pair, '$[0]') = 'VARCHAR' AND json_type(pair, '$[1]') = 'VARCHAR')"""

REGISTERED_USERS = f"""
WITH created AS (
    SELECT * FROM account_requests r
    WHERE kind = 'signup' AND {stripped("email")} <> ''
        AND NOT EXISTS (SELECT 1 FROM app_users u WHERE lower(u.email) = lower(r.email))
    QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY ts, request_id) = 1)
SELECT user_id, email, CAST(NULL AS BIGINT) AS request_id FROM app_users
UNION ALL
SELECT (SELECT coalesce(max(user_id), 0) FROM app_users)
    + row_number() OVER (ORDER BY ts, request_id), email, request_id
FROM created"""

RESOLVED_LOGINS = f"""
SELECT request_id,
    coalesce(min(user_id) FILTER (u.email = lower(u.email)), min(user_id)) AS user_id,
    count(user_id) AS n_matches
FROM (SELECT DISTINCT * FROM account_requests WHERE kind = 'login') r
LEFT JOIN app_users u ON lower(u.email) = lower(r.email) AND {stripped("u.email")} <> ''
GROUP BY request_id"""

NEXT_STEPS = f"""
WITH {USER_RATINGS_CTE}, {USER_COUNTS_CTE}
SELECT user_id, n_ratings, n_ignored,
    CASE WHEN has_result THEN 'serve' WHEN n_ratings < 10 THEN 'rate_more' ELSE 'score' END
        AS next_step
FROM user_counts"""

PROFILE_RATINGS = f"WITH {PROFILE_PAIRS_CTE} SELECT * FROM profile_pairs"
