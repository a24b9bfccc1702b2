-- Whether each distinct request can be served, and if not, why.
WITH movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
),
raters AS (
    SELECT user_id FROM ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL
)
SELECT 'known_user' AS kind, request_id,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN user_id IN (SELECT user_id FROM raters) THEN 'ok'
            WHEN user_id IN (SELECT user_id FROM users) THEN 'no_history'
            ELSE 'unknown_user' END AS status
FROM known_user_requests
UNION
SELECT 'new_user', request_id,
       CASE WHEN age IS NULL THEN 'bad_age'
            WHEN gender IS NULL OR gender NOT IN ('M', 'F') THEN 'bad_gender'
            WHEN occupation IS NULL OR occupation NOT BETWEEN 0 AND 20 THEN 'bad_occupation'
            ELSE 'ok' END
FROM new_user_requests
UNION
SELECT 'new_movie', request_id,
       CASE WHEN genres IS NULL THEN 'no_genres'
            WHEN list_has_any(string_split(genres, '|'), (SELECT list(DISTINCT genre) FROM movie_genres)) THEN 'ok'
            ELSE 'unknown_genres' END
FROM new_movie_requests
