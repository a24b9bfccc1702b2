-- Association rules among the genres of popular movies.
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
),
rules AS (
    SELECT part.genres AS antecedent, consequent, whole.n, whole.support,
           whole.n / part.n AS confidence, confidence / single.support AS lift
    FROM (
        SELECT *, [genre FOR genre IN genres IF genre <> consequent] AS others
        FROM (SELECT *, unnest(genres) AS consequent FROM frequent)
    ) whole
    JOIN frequent part ON part.genres = others
    JOIN frequent single ON single.genres = [consequent]
    WHERE whole.n * 5 >= part.n * 4
)
SELECT array_to_string(antecedent, '|') AS antecedent, consequent, n AS n_movies, support, confidence, lift
FROM rules
