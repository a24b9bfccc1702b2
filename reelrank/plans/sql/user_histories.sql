-- The ratings of catalogued movies by users who asked for recommendations.
SELECT user_id, movie_id, rating, epoch_seconds, title, genres, coalesce(rating >= 4, false) AS liked
FROM ratings JOIN movies USING (movie_id)
WHERE user_id IN (SELECT user_id FROM known_user_requests)
