-- Each requested user's five closest unseen movies, by comparing them with all movies.
WITH pieces AS (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre, len(string_split(genres, '|')) AS n_pieces
    FROM movies
),
weights AS (
    SELECT user_id, genre, sum(1 / n_pieces) AS weight FROM ratings JOIN pieces USING (movie_id) GROUP BY ALL
),
tastes AS (
    SELECT user_id, genre, weight / sqrt(sum(weight * weight) OVER (PARTITION BY user_id)) AS taste FROM weights
),
directions AS (
    SELECT movie_id, genre, n / sqrt(sum(n * n) OVER (PARTITION BY movie_id)) AS direction
    FROM (SELECT movie_id, genre, count(*) AS n FROM pieces GROUP BY ALL)
),
cosines AS (
    SELECT user_id, movie_id, sum(direction * taste) AS similarity
    FROM tastes JOIN directions USING (genre)
    WHERE user_id IN (SELECT user_id FROM known_user_requests) GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, movie_id))::INT AS rank,
       movie_id, title, similarity
FROM cosines ANTI JOIN ratings USING (user_id, movie_id) JOIN movies USING (movie_id)
QUALIFY rank <= 5
