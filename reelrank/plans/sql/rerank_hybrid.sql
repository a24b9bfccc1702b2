-- Five greedy picks per request from the candidates with the best blended score.
WITH RECURSIVE pieces AS (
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
),
pools AS (
    SELECT request_id, movie_id, genre_list, hybrid_score AS score,
           row_number() OVER (PARTITION BY request_id ORDER BY round(hybrid_score, 9) DESC, movie_id) AS place
    FROM blended QUALIFY place <= 10
),
picks (weight, request_id, rank, movie_id, score, novelty, places, genre_lists) AS (
    SELECT unnest([0.3])::DOUBLE, request_id, 1, movie_id, score, NULL::DOUBLE, [place], [genre_list]
    FROM pools WHERE place = 1
    UNION ALL
    SELECT weight, request_id, rank + 1, c.movie_id, c.score,
           coalesce(1 - coalesce(list_max([len(list_intersect(genre_list, g)) FOR g IN genre_lists]), 0)
                        / len(genre_list), 0) AS newness,
           list_append(places, place), list_append(genre_lists, genre_list)
    FROM picks JOIN pools c USING (request_id)
    WHERE rank < 5 AND NOT list_contains(places, place)
    QUALIFY row_number() OVER (
        PARTITION BY weight, request_id ORDER BY round((1 - weight) * c.score + weight * newness, 9) DESC, place
    ) = 1
)
SELECT request_id, rank, movie_id, title, score AS hybrid_score FROM picks JOIN movies USING (movie_id)
