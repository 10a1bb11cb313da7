"""DuckDB reference queries for the deterministic models."""

from starfold.plans.common_sql import CORPUS_CTE, row_number

HOLDOUT_CTE = f"""{CORPUS_CTE},
marked AS (
    SELECT *, count(*) OVER (PARTITION BY rater_id) > 25
        AND {row_number("rater_id", "epoch_seconds DESC NULLS LAST, rating_id DESC")} = 1 AS held_out
    FROM corpus),
training AS (SELECT * FROM marked WHERE NOT held_out),
tested AS (SELECT * FROM marked SEMI JOIN training USING (movie_id) WHERE held_out)"""

BASELINE_ERRORS = f"""
WITH {HOLDOUT_CTE}
SELECT 'overall_mean' AS predictor, count(*) AS n_pairs,
    sqrt(avg((rating - (SELECT avg(rating) FROM training)) ^ 2)) AS rmse
FROM tested
UNION ALL
SELECT 'movie_mean', count(*), sqrt(avg((rating - mean) ^ 2))
FROM tested JOIN (SELECT movie_id, avg(rating) AS mean FROM training GROUP BY 1) USING (movie_id)
UNION ALL
SELECT 'rater_mean', count(*), sqrt(avg((rating - mean) ^ 2))
FROM tested JOIN (SELECT rater_id, avg(rating) AS mean FROM training GROUP BY 1) USING (rater_id)"""

_BIAS_ITERATIONS_CTE = ",".join(f"""
movie_{n} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_ratings, sum(residual - bias) / (count(*) + 10) AS bias
    FROM residuals JOIN rater_{n - 1} USING (rater_id) GROUP BY 1),
rater_{n} AS MATERIALIZED (
    SELECT rater_id, count(*) AS n_ratings, sum(residual - bias) / (count(*) + 10) AS bias
    FROM residuals JOIN movie_{n} USING (movie_id) GROUP BY 1)""" for n in range(1, 6))

RATING_BIASES = f"""
WITH {CORPUS_CTE},
residuals AS (SELECT rater_id, movie_id, rating - avg(rating) OVER () AS residual FROM corpus),
rater_0 AS (SELECT DISTINCT rater_id, 0 AS bias FROM corpus), {_BIAS_ITERATIONS_CTE}
SELECT 'movie' AS side, movie_id AS member_id, n_ratings, bias FROM movie_5
UNION ALL SELECT 'rater', * FROM rater_5"""

GRAPH_COMPONENTS = f"""
WITH RECURSIVE {CORPUS_CTE},
firsts AS MATERIALIZED (SELECT rater_id, min(movie_id) AS first_movie FROM corpus GROUP BY 1),
ties AS MATERIALIZED (
    SELECT DISTINCT unnest([movie_id, first_movie]) AS a, unnest([first_movie, movie_id]) AS b
    FROM corpus JOIN firsts USING (rater_id)),
reach(movie_id, origin) AS (
    SELECT a, a FROM ties GROUP BY a HAVING min(b) = a
    UNION SELECT b, origin FROM reach JOIN ties ON a = movie_id),
labels AS (SELECT movie_id, min(origin) AS component_id FROM reach GROUP BY 1),
members AS (
    SELECT 'movie' AS side, movie_id AS member_id, component_id FROM labels
    UNION ALL
    SELECT 'rater', rater_id, component_id FROM firsts JOIN labels ON movie_id = first_movie)
SELECT *, count(*) FILTER (side = 'rater') OVER component AS n_raters,
    count(*) FILTER (side = 'movie') OVER component AS n_movies
FROM members WINDOW component AS (PARTITION BY component_id)"""
