-- The valid rating lines, typed.
WITH delivered AS (
    SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, f[3]::INT AS rating, f[4]::BIGINT AS epoch_seconds
    FROM (SELECT string_split(raw_line, '::') AS f, * FROM rating_lines)
    WHERE regexp_full_match(raw_line, '[0-9]{1,18}::[0-9]{1,18}::[1-5]::[0-9]{1,10}')
)
SELECT user_id, movie_id, rating, make_timestamp(epoch_seconds * 1000000) AS rated_at FROM delivered
