-- Each request's ten best candidates by the blend of score and genre similarity.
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
usable AS (
    SELECT request_id, movie_id, string_split(genres, '|') AS genre_list, max(score) AS score
    FROM rerank_candidates JOIN movies USING (movie_id) WHERE isfinite(score) GROUP BY ALL
),
blended AS (
    SELECT request_id, movie_id, genre_list, score, coalesce(sum(direction * taste), 0) AS similarity,
           0.7 * score + 0.3 * similarity AS hybrid_score
    FROM usable JOIN rerank_requests USING (request_id)
    LEFT JOIN directions USING (movie_id) LEFT JOIN tastes USING (user_id, genre)
    GROUP BY request_id, movie_id, genre_list, score
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(hybrid_score, 9) DESC, movie_id))::INT AS rank,
       movie_id, score, similarity, hybrid_score
FROM blended QUALIFY rank <= 10
