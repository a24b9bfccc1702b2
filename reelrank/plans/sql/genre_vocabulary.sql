-- Each genre as written, how many movies have it, and the standard name it equals but for case and spaces.
WITH standard AS (
    SELECT unnest(['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary', 'Drama',
                   'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                   'Western']) AS standard_name
),
movie_genres AS (
    SELECT movie_id, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM movies
)
SELECT genre, count(*) AS n_movies, standard_name, genre IS NOT DISTINCT FROM standard_name AS is_standard
FROM movie_genres LEFT JOIN standard ON lower(trim(genre, ' ')) = lower(standard_name)
GROUP BY genre, standard_name
