-- Ratings per genre, gender and age band, with subtotals.
WITH movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
),
banded AS (
    SELECT *, list_max([code FOR code IN [1, 18, 25, 35, 45, 50, 56] IF code <= age]) AS age_band FROM users
)
SELECT genre, coalesce(gender, 'all') AS gender, coalesce(age_band::VARCHAR, 'all') AS age_band,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       avg((rating >= 4)::INT) AS liked_share
FROM ratings JOIN banded USING (user_id) JOIN movie_genres USING (movie_id)
WHERE rating IS NOT NULL AND banded.age_band IS NOT NULL AND banded.gender IN ('M', 'F')
GROUP BY genre, CUBE (banded.gender, banded.age_band)
