"""DuckDB reference queries for the feedback jobs, applying events sequentially."""

from starfold.plans.common_sql import COUNTED_EVENTS_CTE, USER_RATINGS_CTE


def replay_events_cte(order: str) -> str:
    """Build the per-event ``history`` and ``final_ratings`` CTEs. Requires ``WITH RECURSIVE``."""
    return f"""{USER_RATINGS_CTE}, {COUNTED_EVENTS_CTE},
turns AS MATERIALIZED (
    SELECT *, row_number() OVER pair AS turn, lead(ts) OVER pair AS valid_until,
        CAST(floor(epoch_us(ts) / 1e6) AS BIGINT) AS stamp
    FROM counted WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY {order})),
states AS (
    SELECT user_id, movie_id, CAST(0 AS BIGINT) AS turn, CAST(NULL AS DOUBLE) AS rating_before,
        rating AS rating_after, epoch_seconds
    FROM own FULL JOIN (SELECT DISTINCT user_id, movie_id FROM counted) USING (user_id, movie_id)
    UNION ALL
    SELECT t.user_id, t.movie_id, t.turn, s.rating_after,
        CASE WHEN act = 'clear' AND s.rating_after IS NOT NULL THEN NULL ELSE t.rating END,
        CASE WHEN act = 'set' OR s.rating_after IS NULL THEN stamp ELSE s.epoch_seconds END
    FROM states s
    JOIN turns t ON t.user_id = s.user_id AND t.movie_id = s.movie_id AND t.turn = s.turn + 1),
history AS (
    SELECT event_id, ts, user_id, movie_id,
        CASE WHEN rating_before IS NULL THEN 'insert' WHEN rating_after IS NULL THEN 'delete'
            ELSE 'update' END AS change_kind,
        rating_before, rating_after, valid_until
    FROM states JOIN turns USING (user_id, movie_id, turn)),
final_ratings AS (
    SELECT user_id, movie_id, rating_after AS rating, epoch_seconds FROM states
    QUALIFY turn = max(turn) OVER (PARTITION BY user_id, movie_id) AND rating_after IS NOT NULL)"""


RATINGS_AFTER_FEEDBACK = (
    f"WITH RECURSIVE {replay_events_cte('ts, event_id')} SELECT * FROM final_ratings"
)

RATING_HISTORY = (
    f"WITH RECURSIVE {replay_events_cte('ts, event_id')} SELECT * FROM history"
)
