-- Each user's latest rating of each movie, among stored and delivered ones.
WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::INT AS rating, f[4]::BIGINT AS epoch_seconds
    FROM (SELECT string_split(raw_line, '::') AS f, * FROM rating_lines)
    WHERE regexp_full_match(raw_line, '[0-9]{1,18}::[0-9]{1,18}::[1-5]::[0-9]{1,10}')
),
earlier AS (
    SELECT * FROM ratings WHERE rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC NULLS LAST, rating DESC) = 1
),
merged AS (
    SELECT * FROM (SELECT * FROM earlier UNION ALL BY NAME SELECT * FROM delivered)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC NULLS LAST, rating DESC) = 1
)
SELECT user_id, movie_id, m.rating, m.epoch_seconds,
       CASE WHEN e.rating IS NULL THEN 'inserted'
            WHEN e.rating = m.rating AND e.epoch_seconds IS NOT DISTINCT FROM m.epoch_seconds THEN 'kept'
            ELSE 'updated' END AS outcome
FROM merged m LEFT JOIN earlier e USING (user_id, movie_id)
