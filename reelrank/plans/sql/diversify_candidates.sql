-- Five greedy picks per request that trade score against genre overlap.
WITH RECURSIVE usable AS (
    SELECT request_id, movie_id, string_split(genres, '|') AS genre_list, max(score) AS score
    FROM rerank_candidates JOIN movies USING (movie_id) WHERE isfinite(score) GROUP BY ALL
),
pools AS (
    SELECT request_id, movie_id, genre_list, score,
           row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id) AS place
    FROM usable QUALIFY place <= 10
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
SELECT request_id, rank, movie_id, score, novelty FROM picks
