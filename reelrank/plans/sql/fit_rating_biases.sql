-- Damped user and movie means. Odd steps set the movie biases, even steps the user biases.
WITH RECURSIVE rated AS (
    SELECT *, avg(rating) OVER () AS mean FROM ratings WHERE rating IS NOT NULL
),
links AS (
    SELECT 'user' AS kind, user_id AS entity_id, 'movie' AS other_kind, movie_id AS other_id, rating, mean FROM rated
    UNION ALL SELECT 'movie', movie_id, 'user', user_id, rating, mean FROM rated
),
biases (step, kind, entity_id, n_ratings, bias) AS (
    SELECT 0, 'user', user_id, count(*), 0::DOUBLE FROM rated GROUP BY user_id
    UNION ALL
    SELECT step + 1, other_kind, other_id, count(*), sum(rating - mean - bias) / (count(*) + 10)
    FROM biases JOIN links USING (kind, entity_id) WHERE step < 20 GROUP BY step, other_kind, other_id
)
SELECT kind, entity_id, n_ratings, (SELECT avg(rating) FROM rated) + bias AS adjusted_mean
FROM biases WHERE step >= 19
