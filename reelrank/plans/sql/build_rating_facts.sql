-- Ratings joined with their users and movies.
SELECT user_id, movie_id, rating, epoch_seconds, gender, age, occupation, zip_code, title,
       string_split(genres, '|') AS genre_list,
       try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INT) AS release_year
FROM ratings JOIN users USING (user_id) JOIN movies USING (movie_id)
