-- Type and null count of each column of the joined ratings.
WITH facts AS (
    SELECT user_id, movie_id, rating, epoch_seconds, gender, age, occupation, zip_code, title,
           string_split(genres, '|') AS genre_list,
           try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS release_year
    FROM ratings JOIN users USING (user_id) JOIN movies USING (movie_id)
),
filled (column_name, data_type, n_filled) AS (
    SELECT 'user_id', 'bigint', count(user_id) FROM facts
    UNION ALL SELECT 'movie_id', 'bigint', count(movie_id) FROM facts
    UNION ALL SELECT 'rating', 'int', count(rating) FROM facts
    UNION ALL SELECT 'epoch_seconds', 'bigint', count(epoch_seconds) FROM facts
    UNION ALL SELECT 'gender', 'string', count(gender) FROM facts
    UNION ALL SELECT 'age', 'int', count(age) FROM facts
    UNION ALL SELECT 'occupation', 'int', count(occupation) FROM facts
    UNION ALL SELECT 'zip_code', 'string', count(zip_code) FROM facts
    UNION ALL SELECT 'title', 'string', count(title) FROM facts
    UNION ALL SELECT 'genre_list', 'array<string>', count(genre_list) FROM facts
    UNION ALL SELECT 'release_year', 'int', count(release_year) FROM facts
)
SELECT column_name, data_type, (SELECT count(*) FROM facts) - n_filled AS n_null,
       (SELECT count(*) FROM facts) AS n_rows, 11 AS n_columns
FROM filled
