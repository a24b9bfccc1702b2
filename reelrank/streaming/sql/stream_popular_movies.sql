-- The popular movies with their counts and mean ratings.
SELECT movie_id, title, count(*) AS n_ratings, count(*) FILTER (rating >= 4) AS n_liked, avg(rating) AS avg_rating
FROM ratings JOIN movies USING (movie_id) GROUP BY ALL HAVING count(*) > 50
