-- Each movie's mean rating within each age band.
WITH banded AS (
    SELECT *, list_max([code FOR code IN [1, 18, 25, 35, 45, 50, 56] IF code <= age]) AS age_band FROM users
)
SELECT age_band, movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings JOIN banded USING (user_id) JOIN movies USING (movie_id)
WHERE rating IS NOT NULL AND age_band IS NOT NULL GROUP BY ALL
