-- The genres of the movies that each user liked.
WITH movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
),
liked_genres AS (
    SELECT DISTINCT user_id, genre FROM ratings JOIN movie_genres USING (movie_id) WHERE rating >= 4
)
SELECT user_id, list(genre ORDER BY genre) AS preferred_genres FROM liked_genres GROUP BY user_id
