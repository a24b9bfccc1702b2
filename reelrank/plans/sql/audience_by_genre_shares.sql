-- Each new movie's ten closest users, by comparing it with all of them.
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
wanted AS (
    SELECT DISTINCT genres FROM new_movie_requests WHERE genres IS NOT NULL
),
counts AS (
    SELECT genres, genre, count(*) AS n
    FROM (SELECT genres, unnest(string_split(genres, '|')) AS genre FROM wanted)
    WHERE genre IN (SELECT genre FROM pieces) GROUP BY ALL
),
directions AS (
    SELECT genres, genre, n / sqrt(sum(n * n) OVER (PARTITION BY genres)) AS direction FROM counts
),
cosines AS (
    SELECT genres, user_id, sum(direction * taste) AS cosine FROM directions JOIN tastes USING (genre) GROUP BY ALL
),
audiences AS (
    SELECT genres, user_id, coalesce(cosine, 0) AS similarity,
           (row_number() OVER (PARTITION BY genres ORDER BY round(similarity, 9) DESC, user_id))::INT AS rank
    FROM wanted CROSS JOIN (SELECT DISTINCT user_id FROM tastes) LEFT JOIN cosines USING (genres, user_id)
    QUALIFY rank <= 10
)
SELECT request_id, rank, user_id, similarity FROM new_movie_requests JOIN audiences USING (genres)
