-- For each request, the five best-rated movies of its age band.
WITH banded AS (
    SELECT *, list_max([code FOR code IN [1, 18, 25, 35, 45, 50, 56] IF code <= age]) AS age_band FROM users
),
means AS (
    SELECT age_band, movie_id, title, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM ratings JOIN banded USING (user_id) JOIN movies USING (movie_id)
    WHERE rating IS NOT NULL AND age_band IS NOT NULL GROUP BY ALL HAVING count(*) >= 5
),
lists AS (
    SELECT *, (row_number() OVER (PARTITION BY age_band ORDER BY avg_rating DESC, movie_id))::INT AS rank
    FROM means QUALIFY rank <= 5
),
requests AS (
    SELECT DISTINCT request_id,
           list_max([code FOR code IN [1, 18, 25, 35, 45, 50, 56] IF code <= age]) AS age_band
    FROM new_user_requests
)
SELECT request_id, rank, age_band, movie_id, title, avg_rating, n_ratings
FROM requests JOIN lists USING (age_band)
