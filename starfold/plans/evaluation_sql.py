"""DuckDB reference query for the evaluation of distance and similarity weighting."""

from starfold.plans.common_sql import CORPUS_CTE, USER_RATINGS_CTE, row_number
from starfold.plans.scoring_sql import cosines_cte, lists

WEIGHTING_TRIALS = f"""
WITH {CORPUS_CTE}, {USER_RATINGS_CTE},
hidden AS (
    SELECT user_id, movie_id
    FROM (SELECT * FROM own QUALIFY count(*) OVER (PARTITION BY user_id) >= 10)
    WHERE rating >= 4
    QUALIFY {row_number("user_id", "epoch_seconds DESC, rating_id DESC")} = 1),
asking AS (
    SELECT * FROM own
    SEMI JOIN hidden USING (user_id) ANTI JOIN hidden h USING (user_id, movie_id)),
{cosines_cte("asking")},
found AS (
    SELECT 'distance' AS weighting, * FROM ({lists("asking")})
    UNION ALL SELECT 'similarity', * FROM ({lists("asking", "cosine")})),
hits AS (SELECT * FROM found SEMI JOIN hidden USING (user_id, movie_id))
SELECT weighting, n_users, count(list_rank) AS n_hits,
    count(list_rank) / nullif(n_users, 0) AS hit_rate,
    coalesce(sum(1 / list_rank), 0) / nullif(n_users, 0) AS mean_reciprocal_rank
FROM (SELECT unnest(['distance', 'similarity']) AS weighting, count(*) AS n_users FROM hidden)
LEFT JOIN hits USING (weighting) GROUP BY 1, 2"""
