-- How often, and when last, each user liked each genre.
WITH movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
)
SELECT user_id, genre, count(*) AS n_liked, max(epoch_seconds) AS last_epoch_seconds
FROM ratings JOIN movie_genres USING (movie_id) WHERE rating >= 4 GROUP BY ALL
