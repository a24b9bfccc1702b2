-- Movies whose titles differ only in case and spacing.
WITH entries AS (
    SELECT movie_id, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS plain_title,
           (SELECT count(*) FROM ratings WHERE ratings.movie_id = movies.movie_id) AS n_ratings
    FROM movies
)
SELECT movie_id, min(movie_id) OVER same AS first_movie_id, count(*) OVER same AS n_entries, n_ratings,
       (sum(n_ratings) OVER same)::BIGINT AS n_group_ratings
FROM entries WHERE plain_title <> ''
WINDOW same AS (PARTITION BY plain_title)
QUALIFY n_entries > 1
