-- The popular movies with their distinct genres.
WITH popular AS (
    SELECT movie_id, title, genres, count(*) AS n_ratings
    FROM ratings JOIN movies USING (movie_id) GROUP BY ALL HAVING count(*) > 50
)
SELECT movie_id, title, n_ratings, list_sort(list_distinct(string_split(genres, '|'))) AS basket FROM popular
