-- Distinct rating rows per day and genre.
WITH movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
)
SELECT make_timestamp(epoch_seconds * 1000000)::DATE AS rated_on, genre, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM (SELECT DISTINCT * FROM ratings) JOIN movie_genres USING (movie_id)
WHERE rating IS NOT NULL AND epoch_seconds BETWEEN 1 AND 4102444799 GROUP BY ALL
