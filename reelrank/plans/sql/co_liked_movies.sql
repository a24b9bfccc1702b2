-- For each popular movie, the ten popular movies with the most similar fans.
WITH popular AS (
    SELECT movie_id, title, genres, count(*) AS n_ratings
    FROM ratings JOIN movies USING (movie_id) GROUP BY ALL HAVING count(*) > 50
),
likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings JOIN popular USING (movie_id) WHERE rating >= 4)
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_both,
           count(*) / sqrt(any_value(a.n_fans * b.n_fans)) AS similarity
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_movie_id))::INT AS rank,
       other_movie_id, n_both, similarity
FROM pairs QUALIFY rank <= 10
