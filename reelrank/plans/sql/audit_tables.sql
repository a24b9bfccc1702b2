-- How many rows break each documented rule.
WITH checked_ratings AS (
    SELECT user_id IN (SELECT user_id FROM users) AS known_user,
           movie_id IN (SELECT movie_id FROM movies) AS known_movie,
           rating BETWEEN 1 AND 5 AS good_rating,
           epoch_seconds BETWEEN 1 AND 4102444799 AS good_time,
           row_number() OVER (PARTITION BY user_id, movie_id) = 1 AS first_of_pair
    FROM ratings
),
checked_users AS (
    SELECT (SELECT count(*) FROM ratings WHERE ratings.user_id = users.user_id) >= 20 AS active,
           gender IN ('M', 'F') AS good_gender,
           age IN (1, 18, 25, 35, 45, 50, 56) AS good_age,
           occupation BETWEEN 0 AND 20 AS good_occupation
    FROM users
),
checked_movies AS (
    SELECT movie_id IN (SELECT movie_id FROM ratings) AS rated,
           regexp_matches(title, '\([0-9]{4}\)') AS has_year,
           list_has_all(['Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary',
                         'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
                         'Thriller', 'War', 'Western'], string_split(genres, '|')) AS good_genres
    FROM movies
),
passed (check_name, n_passed, n_checked) AS (
    SELECT 'unknown_user', count(*) FILTER (known_user), count(*) FROM checked_ratings
    UNION ALL SELECT 'unknown_movie', count(*) FILTER (known_movie), count(*) FROM checked_ratings
    UNION ALL SELECT 'bad_rating', count(*) FILTER (good_rating), count(*) FROM checked_ratings
    UNION ALL SELECT 'bad_time', count(*) FILTER (good_time), count(*) FROM checked_ratings
    UNION ALL SELECT 'repeated_pair', count(*) FILTER (first_of_pair), count(*) FROM checked_ratings
    UNION ALL SELECT 'few_ratings', count(*) FILTER (active), count(*) FROM checked_users
    UNION ALL SELECT 'bad_gender', count(*) FILTER (good_gender), count(*) FROM checked_users
    UNION ALL SELECT 'bad_age', count(*) FILTER (good_age), count(*) FROM checked_users
    UNION ALL SELECT 'bad_occupation', count(*) FILTER (good_occupation), count(*) FROM checked_users
    UNION ALL SELECT 'unrated_movie', count(*) FILTER (rated), count(*) FROM checked_movies
    UNION ALL SELECT 'no_year', count(*) FILTER (has_year), count(*) FROM checked_movies
    UNION ALL SELECT 'bad_genres', count(*) FILTER (good_genres), count(*) FROM checked_movies
)
SELECT check_name, n_checked - n_passed AS n_failed, n_checked FROM passed
