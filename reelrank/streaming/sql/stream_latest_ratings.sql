-- Each user's latest rating of each movie.
SELECT user_id, movie_id, rating, epoch_seconds FROM ratings WHERE rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC NULLS LAST, rating DESC) = 1
