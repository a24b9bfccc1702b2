-- For each candidate, the user's other liked movies that share a genre, by comparing it with all of them.
WITH offers AS (
    SELECT DISTINCT request_id, user_id, movie_id, string_split(genres, '|') AS genre_list
    FROM rerank_requests JOIN rerank_candidates USING (request_id) JOIN movies USING (movie_id)
),
likes AS (
    SELECT user_id, movie_id, title, string_split(genres, '|') AS genre_list, max(rating) AS best_rating
    FROM ratings JOIN movies USING (movie_id) WHERE rating >= 4 AND title IS NOT NULL GROUP BY ALL
),
matches AS (
    SELECT request_id, o.movie_id, count(title) AS n_matches,
           list(title ORDER BY best_rating DESC, l.movie_id)[1:2] AS titles
    FROM offers o LEFT JOIN likes l
      ON l.user_id = o.user_id AND l.movie_id <> o.movie_id AND list_has_any(l.genre_list, o.genre_list)
    GROUP BY request_id, o.movie_id
)
SELECT request_id, movie_id, n_matches,
       CASE WHEN n_matches = 0 THEN 'based on your general preferences'
            ELSE 'because you liked films such as ' || array_to_string(titles, ', ') || ' in the same genre'
       END AS explanation
FROM matches
