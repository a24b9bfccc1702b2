-- Each user's leading genre and its share.
WITH pieces AS (
    SELECT movie_id, unnest(string_split(genres, '|')) AS genre, len(string_split(genres, '|')) AS n_pieces
    FROM movies
),
weights AS (
    SELECT user_id, genre, sum(1 / n_pieces) AS weight FROM ratings JOIN pieces USING (movie_id) GROUP BY ALL
),
shares AS (
    SELECT user_id, round(sum(weight) OVER own)::BIGINT AS n_ratings, (count(*) OVER own)::INT AS n_genres,
           genre, weight / sum(weight) OVER own AS genre_share
    FROM weights WINDOW own AS (PARTITION BY user_id)
)
SELECT user_id, n_ratings, n_genres, genre AS top_genre, genre_share AS top_share
FROM shares QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(genre_share, 9) DESC, genre) = 1
