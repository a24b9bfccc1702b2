-- Each requested user's five most rated unseen popular movies in genres they like.
WITH movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
),
liked_genres AS (
    SELECT DISTINCT user_id, genre FROM ratings JOIN movie_genres USING (movie_id) WHERE rating >= 4
),
popular AS (
    SELECT movie_id, title, genres, count(*) AS n_ratings
    FROM ratings JOIN movies USING (movie_id) GROUP BY ALL HAVING count(*) > 50
),
requested AS (
    SELECT user_id, (SELECT list(genre) FROM liked_genres l WHERE l.user_id = r.user_id) AS liked
    FROM (SELECT DISTINCT user_id FROM known_user_requests WHERE user_id IS NOT NULL) r
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, movie_id))::INT AS rank,
       movie_id, title, n_ratings
FROM requested CROSS JOIN popular ANTI JOIN ratings USING (user_id, movie_id)
WHERE liked IS NULL OR list_has_any(liked, string_split(genres, '|'))
QUALIFY rank <= 5
