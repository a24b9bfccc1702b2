-- Each genre's share of what a user rated.
WITH pieces AS (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre, len(string_split(genres, '|')) AS n_pieces
    FROM movies
),
weights AS (
    SELECT user_id, genre, sum(1 / n_pieces) AS weight FROM ratings JOIN pieces USING (movie_id) GROUP BY ALL
)
SELECT user_id, genre, weight / sum(weight) OVER (PARTITION BY user_id) AS genre_share FROM weights
