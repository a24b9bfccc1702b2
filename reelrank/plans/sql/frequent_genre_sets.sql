-- The genre sets of at least 5% of the popular movies, by listing every subset.
WITH RECURSIVE movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
),
popular AS (
    SELECT movie_id, title, genres, count(*) AS n_ratings
    FROM ratings JOIN movies USING (movie_id) GROUP BY ALL HAVING count(*) > 50
),
members AS (
    SELECT movie_id AS basket_id, genre FROM movie_genres JOIN popular USING (movie_id)
),
total AS (
    SELECT count(DISTINCT basket_id) AS n_baskets FROM members
),
subsets (basket_id, genres) AS (
    SELECT basket_id, [genre] FROM members
    UNION ALL
    SELECT basket_id, list_append(genres, genre)
    FROM subsets JOIN members USING (basket_id) WHERE genre > genres[-1]
),
frequent AS (
    SELECT genres, count(*) AS n, count(*) / n_baskets AS support
    FROM subsets, total GROUP BY genres, n_baskets HAVING count(*) * 20 >= n_baskets
)
SELECT array_to_string(genres, '|') AS genre_set, len(genres)::INT AS n_genres, n AS n_movies, support
FROM frequent
