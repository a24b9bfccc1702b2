-- Every catalogued movie's rating rows and distinct raters.
SELECT movie_id, title, count(user_id) AS n_ratings, count(DISTINCT user_id) AS n_users, n_ratings > 50 AS is_popular
FROM movies LEFT JOIN ratings USING (movie_id) GROUP BY movie_id, title
