-- Per-movie counts and means over stored and delivered ratings, counted from scratch.
WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::INT AS rating, f[4]::BIGINT AS epoch_seconds
    FROM (SELECT string_split(raw_line, '::') AS f, * FROM rating_lines)
    WHERE regexp_full_match(raw_line, '[0-9]{1,18}::[0-9]{1,18}::[1-5]::[0-9]{1,10}')
),
all_ratings AS (
    SELECT movie_id, rating, true AS is_stored FROM ratings
    UNION ALL SELECT movie_id, rating, false FROM delivered
)
SELECT movie_id, count(*) FILTER (is_stored) AS n_before, count(*) AS n_after, avg(rating) AS avg_rating,
       n_before <= 50 AND n_after > 50 AS became_popular
FROM all_ratings GROUP BY movie_id
