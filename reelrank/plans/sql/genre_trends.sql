-- Ratings per genre and month.
WITH movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
),
dated AS (
    SELECT movie_id, rating, date_trunc('month', make_timestamp(epoch_seconds * 1000000))::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS n_in_month
    FROM ratings JOIN movies USING (movie_id)
    WHERE rating IS NOT NULL AND epoch_seconds BETWEEN 1 AND 4102444799 AND genres IS NOT NULL
),
monthly AS (
    SELECT genre, month_start, count(*) AS n_ratings, avg(rating) AS avg_rating,
           count(*) / any_value(n_in_month) AS month_share
    FROM dated JOIN movie_genres USING (movie_id) GROUP BY ALL
)
SELECT m.*, coalesce(p.n_ratings, 0) AS n_previous
FROM monthly m LEFT JOIN monthly p ON p.genre = m.genre AND p.month_start + INTERVAL 1 MONTH = m.month_start
