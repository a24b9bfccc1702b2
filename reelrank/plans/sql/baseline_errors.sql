-- The held-out error of three plain means.
WITH sides AS (
    SELECT user_id, movie_id, rating, epoch_seconds,
           CASE WHEN ('0x' || left(md5('42:' || user_id || ':' || movie_id), 8))::BIGINT % 100 < 80
                THEN 'train' ELSE 'test' END AS side
    FROM ratings WHERE rating IS NOT NULL
),
user_means AS (
    SELECT user_id, avg(rating) AS user_mean FROM sides WHERE side = 'train' GROUP BY ALL
),
movie_means AS (
    SELECT movie_id, avg(rating) AS movie_mean FROM sides WHERE side = 'train' GROUP BY ALL
),
errors AS (
    SELECT (SELECT avg(rating) FROM sides WHERE side = 'train') - rating AS by_all,
           user_mean - rating AS by_user, movie_mean - rating AS by_movie
    FROM sides JOIN user_means USING (user_id) JOIN movie_means USING (movie_id) WHERE side = 'test'
)
SELECT 'global_mean' AS predictor, count(*) AS n_scored, sqrt(avg(by_all ** 2)) AS rmse, avg(abs(by_all)) AS mae
FROM errors
UNION ALL SELECT 'user_mean', count(*), sqrt(avg(by_user ** 2)), avg(abs(by_user)) FROM errors
UNION ALL SELECT 'movie_mean', count(*), sqrt(avg(by_movie ** 2)), avg(abs(by_movie)) FROM errors
